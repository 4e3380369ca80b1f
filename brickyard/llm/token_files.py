"""Token ids in compressed binary files that open quickly at any document.

Each document's ids are compressed on their own with zstandard. Short texts
compress badly alone, so all share a dictionary trained on the id arrays of a
sample. A folder holds ``dictionary`` and files of consecutive documents::

    frames      one zstandard frame per document: its ids, little-endian unsigned, 2 or 4 bytes each
    index       per document its id, the end of its frame and its number of tokens (three int64)
    tail        SHA-256 of the dictionary, bytes per id and number of documents (two int64), and a magic word

The index lets a reader fetch one document with two small reads. Files are
named by the task attempt that wrote them and count only once Spark has
committed their row of the manifest, so repeated attempts do no harm.
"""

from __future__ import annotations

import hashlib
import os
import string
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ..sources.storage import filesystem, fresh_dir, written
from .texts import map_texts, read_table, tokenizer_file

END_ID = 2
SAMPLE_TEXTS = 1_000  # for the dictionary, each up to SAMPLE_CHARS characters
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 65_536
FILE_BYTES = 32_000_000
MAX_WORDS = 1_000_000  # encodings remembered by a worker

MAGIC = b"TOKFILE1"
TAIL_BYTES = 32 + 16 + len(MAGIC)
NO_ID = -(2**63)  # stands for a NULL document id

MANIFEST = "file string, part int, documents long, tokens long"


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space and case; words are remembered.

    The tokenizer must also part a letter or digit from punctuation behind it.
    """

    # ASCII punctuation; an apostrophe can belong to letters on both sides
    _marks = string.punctuation.replace("'", "").encode()

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # small ASCII letters pass normalization and splitting unchanged, which take most of the time
        self.for_letters = Tokenizer.from_file(path)
        self.for_letters.normalizer = normalizers.Sequence([])
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence([])
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes], tokenizer: Tokenizer) -> None:
        """Remember the ids of ``words``, all encoded in one call."""
        encoding = tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids, size = np.array(encoding.ids, self.dtype).tobytes(), self.dtype.itemsize
        cuts = (np.searchsorted(np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)) * size).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids and the end id, serialized."""
        # special tokens are written "<|...|>", and only in small letters
        split = [(t.encode() if "<|" in t else t.encode().lower()).split() if t else [] for t in texts]
        known = self.known
        if len(known) > MAX_WORDS:
            known.clear()
        new = set().union(*split).difference(known)
        # a word with marks behind it has the ids of both parts
        parts = {
            w: (stem, w[len(stem) :])
            for w in new
            if (stem := w.rstrip(self._marks)) != w and stem[-1:].isalnum() and b"<|" not in w
        }
        if alone := (new - parts.keys()).union(*parts.values()).difference(known):
            letters = {w for w in alone if w.isalpha() and w.islower()}
            self._learn(list(letters), self.for_letters)
            self._learn(list(alone - letters), self.tokenizer)
        known.update((w, known[stem] + known[marks]) for w, (stem, marks) in parts.items())
        end = np.array([END_ID], self.dtype).tobytes()
        return [b"".join([*map(known.__getitem__, words), end]) for words in split]


def train_dictionary(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text: str = "text") -> bytes:
    """A dictionary for the id arrays, from at most SAMPLE_TEXTS texts picked by a hash of their ids."""
    picked = F.xxhash64(id_column)
    # only hashes are compared across the corpus; texts are read for those picked
    highest = docs.select(picked.alias("h")).orderBy("h").limit(SAMPLE_TEXTS).agg(F.max("h")).first()[0]
    starts = docs.filter(picked <= F.lit(highest)).select(F.substring(F.coalesce(text, F.lit("")), 1, SAMPLE_CHARS).alias("t"))
    sample = starts.limit(SAMPLE_TEXTS).collect()
    arrays = WordEncoder(tokenizer_path).encode([r.t for r in sample])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too little to train on: frames can refer to the arrays themselves
        return b"".join(arrays)[-DICTIONARY_BYTES:]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all texts to ``folder`` in ascending order of document id; the manifest of files.

    NULL texts count as empty and hold only the end id. NULL ids come first.
    Repeated rows are each written.
    """
    dictionary = train_dictionary(docs, tokenizer_path, id_column, text)
    fs, at = filesystem(folder)
    fs.create_dir(at)
    with fs.open_output_stream(f"{at}/dictionary") as out:
        out.write(dictionary)

    def start():
        encoder = _encoder(tokenizer_path)
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress

        def work(texts):
            arrays = encoder.encode(texts)
            return [[len(a) // encoder.dtype.itemsize for a in arrays], [pack(a) for a in arrays]]

        return work

    numbered = docs.select(F.col(id_column).cast("long").alias("id"), text)
    frames = written(map_texts(numbered, ["id"], text, start, "tokens long, frame binary"), "token-frames")
    size = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    width = WordEncoder(tokenizer_path).dtype.itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        if (batch := next(batches, None)) is None:
            return
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.tokens"
        fs, at = filesystem(folder)
        index, end = [], 0
        with fs.open_output_stream(f"{at}/{name}") as out:
            while batch is not None:
                for i, tokens, frame in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(frame)
                    end += len(frame)
                    index.append((NO_ID if i is None else i, end, tokens))
                batch = next(batches, None)
            out.write(np.array(index, "<i8").tobytes())
            out.write(hashlib.sha256(dictionary).digest() + np.array([width, len(index)], "<i8").tobytes() + MAGIC)
        row = [[name], [part], [len(index)], [sum(t for *_, t in index)]]
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], ["file", "part", "documents", "tokens"])

    in_order = frames.repartitionByRange(1 + size // FILE_BYTES, "id", "tokens").sortWithinPartitions("id")
    return written(in_order.mapInArrow(write, MANIFEST), "token-manifest")


class TokenFile:
    """Reads one file; ``ids(i)`` gives the token ids of its i-th document."""

    def __init__(self, folder: str, name: str):
        fs, at = filesystem(folder)
        with fs.open_input_stream(f"{at}/dictionary") as source:
            dictionary = source.read()
        self.source = fs.open_input_file(f"{at}/{name}")
        size = self.source.size()
        tail = self.source.read_at(TAIL_BYTES, size - TAIL_BYTES)
        if tail[-len(MAGIC) :] != MAGIC or tail[:32] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is no token file or belongs to another dictionary")
        width, count = np.frombuffer(tail, "<i8", 2, 32).tolist()
        self.dtype = np.dtype(f"<u{width}")
        index = self.source.read_at(24 * count, size - TAIL_BYTES - 24 * count)
        self.doc_ids, self.ends, self.tokens = np.frombuffer(index, "<i8").reshape(-1, 3).T
        self._unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def ids(self, i: int) -> np.ndarray:
        start = int(self.ends[i - 1]) if i else 0
        return np.frombuffer(self._unpack(self.source.read_at(int(self.ends[i]) - start, start)), self.dtype)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` is the number of ids in all documents before it, and the checksum
    is taken over the ids as little-endian unsigned 32-bit integers.
    """
    # one row per file
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("file", before.alias("start")).repartition(max(1, manifest.count()), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(folder, name)
                arrays = [file.ids(i) for i in range(len(file.ends))]
                counts = np.array([len(a) for a in arrays], np.int64)
                checks = [zlib.crc32(a.astype("<u4").tobytes()) for a in arrays]
                doc_ids = pa.array(file.doc_ids, mask=file.doc_ids == NO_ID)
                columns = [doc_ids, pa.array(start + np.cumsum(counts) - counts), pa.array(counts), pa.array(checks, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words known."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write all documents as token files, read them back, and say where each document lies and what it holds."""
    target = fresh_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, folder, "documents"), target, tokenizer_file(tokenizer))
    return read_token_files(manifest, target).withColumnRenamed("id", "doc_id")
