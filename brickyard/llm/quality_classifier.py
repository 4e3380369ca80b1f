"""A text quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed sparse random vector; a word's meaning
vector is the sum of its neighbours' random vectors over the whole corpus.
Words are numbered by hash, so the table of vectors has a fixed size and is
summed up in parallel. Each word counts twice, by its letters and by its shape
("Aa", "A!!", "a%%%", or "again" after itself), because noise often
shows in the form of a text. A document is the mean of its vectors.

A network with one hidden layer turns that into a score. It learns from a
bounded sample of labelled documents, a part of which sets the temperature that
makes its scores read as probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import map_texts, read_table

BUCKETS = 1 << 13  # numbers for words, and as many again for shapes
DIMENSIONS = 32
NONZERO = 4  # entries of a random vector, each 1 or -1
NEIGHBOURS = (1, 2)  # distances at which words count as neighbours
CHUNK = 256  # buckets that are summed up together
MAX_LABELLED = 20_000  # labelled documents to learn from
HIDDEN = 16
THRESHOLD = 0.3
ADD_WORDS = 500_000  # about as many are added up at once
MAX_WORDS = 1_000_000  # word numbers remembered by a worker

_GAP = 2 * BUCKETS
_AGAIN = BUCKETS + zlib.crc32(b"again") % BUCKETS
_LETTERS = re.compile(r"[^\W\d_]+")


def _numbers(word: str) -> int:
    """A word's two numbers in one: by lower-cased letters and digits, and by shape."""
    plain = re.sub(r"[\W_]+", "", word).lower() or word
    shape = _LETTERS.sub(lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "Aa" if m[0][0].isupper() else "a", word)
    shape = re.sub(r"\d+", "9", shape)
    return (zlib.crc32(plain.encode()) % BUCKETS) * BUCKETS + zlib.crc32(shape.encode()) % BUCKETS


class WordNumbers:
    """Texts as arrays of word and shape numbers."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = (text or "").split()
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        for word in set(words):
            if word not in self.known:
                self.known[word] = _numbers(word)
        both = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        plain, shape = both // BUCKETS, both % BUCKETS + BUCKETS
        shape[1:][plain[1:] == plain[:-1]] = _AGAIN
        return plain, shape


_WORD_NUMBERS = WordNumbers()  # one per worker process, so that later tasks find its words known


def random_vectors() -> np.ndarray:
    """The random vector of each number, and zeros for the gap between texts."""
    rng = np.random.default_rng(7)
    places, signs = rng.integers(0, DIMENSIONS, (2 * BUCKETS, NONZERO)), rng.choice([-1, 1], (2 * BUCKETS, NONZERO))
    vectors = np.zeros((_GAP + 1, DIMENSIONS), np.int8)
    np.add.at(vectors, (np.arange(2 * BUCKETS)[:, None], places), signs.astype(np.int8))
    return vectors


def add_neighbours(sums: np.ndarray, streams: list[np.ndarray], vectors: np.ndarray) -> None:
    """Add to each number's row of ``sums`` the random vectors of its neighbours in the streams."""
    reach = max(NEIGHBOURS)
    gap = np.full(reach, _GAP)
    words = np.concatenate([gap, *(part for stream in streams for part in (stream, gap))]).astype(np.uint16)
    for start in range(0, len(words) - 2 * reach, ADD_WORDS):
        piece = words[start : start + ADD_WORDS + 2 * reach]
        n, around = len(piece) - 2 * reach, vectors[piece]
        near = sum(around[reach + d : reach + d + n] for g in NEIGHBOURS for d in (-g, g))
        order = np.argsort(piece[reach:-reach], kind="stable")
        found, first = np.unique(piece[reach:-reach][order], return_index=True)
        sums[found] += np.add.reduceat(near[order], first, axis=0, dtype=np.int32)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector of unit length for each number, from all texts. Of each task only the sums travel."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = random_vectors()
        sums = np.zeros((_GAP + 1, DIMENSIONS))
        held: list[np.ndarray] = []
        for batch in batches:
            for text in batch.column(0):
                held += _WORD_NUMBERS(text.as_py())
                if len(held) >= 2_000 or len(held[-1]) > ADD_WORDS // 100 and sum(map(len, held)) > ADD_WORDS:
                    add_neighbours(sums, held, vectors)
                    held = []
        if held:
            add_neighbours(sums, held, vectors)
        yield from _chunks({i: c for i, c in enumerate(sums[:_GAP].reshape(-1, CHUNK * DIMENSIONS)) if c.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(data)
        yield from _chunks(sums)

    chunks = docs.select(text).mapInArrow(add_up, "chunk int, sums binary")
    merged = chunks.repartition(2 * BUCKETS // CHUNK, "chunk").mapInArrow(merge, "chunk int, sums binary")
    vectors = np.zeros((2 * BUCKETS // CHUNK, CHUNK * DIMENSIONS))
    for row in merged.collect():  # a table of fixed size
        vectors[row.chunk] = np.frombuffer(row.sums)
    vectors = vectors.reshape(-1, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _chunks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    columns = [pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["chunk", "sums"])


def pooler(vectors: np.ndarray) -> Callable[[list[str | None]], np.ndarray]:
    """Function from texts to one row each: the mean vectors of its words and of its shapes."""

    def pool(texts: list[str | None]) -> np.ndarray:
        rows = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        for row, text in zip(rows, texts):
            plain, shape = _WORD_NUMBERS(text)
            if len(plain):
                row[:] = np.concatenate([vectors.take(x, axis=0).mean(axis=0) for x in (plain, shape)])
        return rows

    return pool


class Network(NamedTuple):
    """One hidden layer; the temperature divides the last layer's output."""

    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.w1 + self.b1) @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-3) -> Network:
    """Fit on four fifths of the rows (Adam, all rows a step) and calibrate on the rest."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(y))
    fit, rest = order[len(y) // 5 :], order[: len(y) // 5]
    mean, spread = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-4
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.25, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    z = (x[fit] - mean) / spread
    for step in range(1, steps + 1):
        hidden = np.tanh(z @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[fit]) / len(fit)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [z.T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ error + decay * weights[2], error.sum(keepdims=True)]
        for w, g, (m, v) in zip(weights, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, spread, *weights)

    def loss(temperature: float) -> float:
        p = np.clip(network._replace(temperature=temperature).score(x[rest]), 1e-9, 1 - 1e-9)
        return -np.mean(y[rest] * np.log(p) + (1 - y[rest]) * np.log(1 - p))

    return network._replace(temperature=min(np.geomspace(0.25, 8, 60), key=loss)) if len(rest) else network


def score_quality(
    docs: DataFrame, labelled: DataFrame, keep: list[str], text: str = "text", max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """The columns ``keep`` and each text's ``score``, the probability of label 1.

    ``labelled`` has texts in ``text`` and 0 or 1 in ``label``; at most
    ``max_labelled`` of them, picked by hash, are learnt from, and those with a
    NULL label never. With labels of one kind or none, every score is their
    mean or one half. NULL and empty texts get the score of a text without words.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, text))

    def pool():
        pooled = pooler(vectors.value)
        return lambda texts: [pooled(texts).tolist()]

    sample = map_texts(labelled.filter("label is not null"), ["label"], text, pool, "features array<float>")
    rows = sample.limit(max_labelled).collect()
    y = np.array([r.label for r in rows], np.float64)
    network = train(np.array([r.features for r in rows]), y) if 0 < y.sum() < len(y) else None
    constant = float(y.mean()) if len(y) else 0.5

    def start():
        pooled = pooler(vectors.value)
        return lambda texts: [network.score(pooled(texts)).tolist() if network else [constant] * len(texts)]

    return map_texts(docs, keep, text, start, "score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    known = labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")).filter("label is not null")
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "label").limit(MAX_LABELLED))
    scored = score_quality(docs, docs.select("doc_id", "text").join(sample, "doc_id"), ["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
