"""Ranked lexical search: the best documents for each query, by the words they share.

Documents are read once and reduced to the words that queries use, with their
counts. Which words those are is told by a bit map of fixed size, so however
many queries there are, no task or driver holds their vocabulary. Tasks then
turn the reduced documents into inverted indexes of bounded size and run every
query against each, loading the queries in blocks; the best of all indexes win.

Within an index a query is answered term at a time where its lists are short
and document at a time where they are long. The short lists are added up into
accumulators, which then count as one more list. All lists are sorted by
document and know the highest score they can give. Documents are visited in
windows: once some lists cannot lift a document into the results together,
only the others propose candidates, and the weak ones are merely looked up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import filesystem, fresh_dir, written
from .decontaminate import normalised_words
from .texts import map_texts, read_table

TOP = 10
#: Bits of the map of query words; more words only let more other words through.
MAP_BITS = 2**24
#: Entries of one inverted index.
INDEX_ENTRIES = 4_000_000
#: Lists up to this share of an index's documents are added up before the search.
SHORT_SHARE = 1 / 64
#: Queries that a task holds at once.
BLOCK = 1_000
FIRST_WINDOW = 256


def _query_words(queries: DataFrame, item_id: str, text: str) -> DataFrame:
    """``id, term``: the distinct words of each query; texts that share an id are one query."""

    def start():
        return lambda texts: [[sorted(set(normalised_words(t))) for t in texts]]

    return map_texts(queries, [item_id], text, start, "__terms array<string>").select(
        F.col(item_id).alias("id"), F.explode("__terms").alias("term")
    ).distinct()


def _word_map(words: DataFrame) -> bytes:
    """A bit for each word's hash, ``MAP_BITS`` in all."""
    slot = F.pmod(F.xxhash64("term"), F.lit(MAP_BITS)) + 1
    blocks = words.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    found = {r.block: bytes(r.bits) for r in blocks.collect()}  # MAP_BITS / 8 bytes at most
    size = 4096
    return b"".join(found.get(b, bytes(size)) for b in range(1, MAP_BITS // (8 * size) + 1))


def _word_counts(docs: DataFrame, doc_id: str, text: str, word_map: bytes) -> DataFrame:
    """``id, n_words, terms, counts`` for documents with words; terms are those in the map."""
    shared = docs.sparkSession.sparkContext.broadcast(word_map)

    def start():
        bits, known = shared.value, {}

        def wanted(word: bytes) -> bool:
            slot = xxhash.xxh64_intdigest(word, 42) % MAP_BITS
            known[word] = bool(bits[slot >> 3] >> (slot & 7) & 1)
            return known[word]

        def count(texts):
            if len(known) > 1_000_000:
                known.clear()
            sizes, terms, counts = [], [], []
            for t in texts:
                words = normalised_words(t)
                found = [(w, n) for w, n in Counter(words).items() if (known[w] if w in known else wanted(w))]
                sizes.append(len(words))
                terms.append([w for w, _ in found])
                counts.append([n for _, n in found])
            return sizes, terms, counts

        return count

    new = "__n_words long, __terms array<string>, __counts array<int>"
    return map_texts(docs, [doc_id], text, start, new).filter("__n_words > 0").toDF("id", "n_words", "terms", "counts")


class Posting(NamedTuple):
    """The documents of a term (or of several added up) in ascending order, their scores and the highest one."""

    docs: np.ndarray
    scores: np.ndarray
    bound: int


def accumulated(lists: list[Posting], n_docs: int) -> list[Posting]:
    """The short lists added up into one, and the long ones as they are."""
    short = [p for p in lists if len(p.docs) <= n_docs * SHORT_SHARE]
    if len(short) < 2:
        return lists
    docs, where = np.unique(np.concatenate([p.docs for p in short]), return_inverse=True)
    scores = np.zeros(len(docs), np.int64)
    np.add.at(scores, where, np.concatenate([p.scores for p in short]))
    return [Posting(docs, scores, int(scores.max())), *(p for p in lists if len(p.docs) > n_docs * SHORT_SHARE)]


def best_documents(lists: list[Posting], n_docs: int, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents with the highest sums above 0 and those sums; of equal sums the first documents."""
    lists = sorted(accumulated(lists, n_docs), key=lambda p: p.bound)
    # together[i]: the most that the i weakest lists can give one document
    together = np.concatenate(([0], np.cumsum([p.bound for p in lists], dtype=np.int64)))
    docs = scores = np.zeros(0, np.int64)
    start, width, least = 0, FIRST_WINDOW, 0
    while start < n_docs:
        # later documents must exceed the least result so far, as ties go to earlier ones
        weak = int(np.searchsorted(together[1:], least, side="right"))
        if weak == len(lists):
            break
        end = min(start + width, n_docs)
        sums = np.zeros(end - start, np.int64)
        for p in lists[weak:]:
            a, b = np.searchsorted(p.docs, (start, end))
            sums[p.docs[a:b] - start] += p.scores[a:b]
        found = np.flatnonzero(sums)
        for i in range(weak - 1, -1, -1):
            found = found[sums[found] + together[i + 1] > least]
            p = lists[i]
            at = np.minimum(np.searchsorted(p.docs, found + start), len(p.docs) - 1)
            has = p.docs[at] == found + start
            sums[found[has]] += p.scores[at[has]]
        found = found[sums[found] > least]
        docs, scores = np.concatenate((docs, found + start)), np.concatenate((scores, sums[found]))
        order = np.lexsort((docs, -scores))[:top]
        docs, scores = docs[order], scores[order]
        least = int(scores[-1]) if len(scores) == top else 0
        start, width = end, 2 * width
    return docs, scores


class Index:
    """An inverted index of documents given by ``id, n_words, terms, counts``."""

    def __init__(self, rows: pa.Table, n_all: int, words_all: int):
        rows = rows.take(pc.sort_indices(rows, [("id", "ascending")], null_placement="at_end")).combine_chunks()
        self.ids = rows["id"]
        terms, counts = (rows[c].combine_chunks() for c in ("terms", "counts"))
        words = pc.dictionary_encode(terms.flatten())
        words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
        self.terms = words.dictionary
        code = words.indices.to_numpy(zero_copy_only=False)
        doc = np.repeat(np.arange(len(rows)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        times = counts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        length = 10 + 90 * rows["n_words"].to_numpy() * n_all // words_all
        part = 1_000_000_000 * times // (1_000 * times + 8 * length[doc])
        order = np.argsort(code, kind="stable")
        self.docs, self.parts = doc[order], part[order]
        self.starts = np.searchsorted(code[order], np.arange(len(self.terms) + 1))
        self.most = np.maximum.reduceat(self.parts, self.starts[:-1]) if len(self.terms) else self.parts

    def search(self, queries: pa.RecordBatch, top: int) -> pa.RecordBatch:
        """``item, doc, score`` of the best documents here for each of the queries ``id, terms, weights``."""
        terms = queries.column("terms")
        codes = pc.index_in(terms.flatten(), value_set=self.terms)
        known = codes.is_valid().to_numpy(zero_copy_only=False)
        codes = codes.fill_null(0).to_numpy(zero_copy_only=False)
        weights = queries.column("weights").flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        items, docs, scores = [], [], []
        for i, end in enumerate(ends):
            lists = []
            for j in range(ends[i - 1] if i else 0, end):
                if known[j] and weights[j]:
                    span, w = slice(self.starts[codes[j]], self.starts[codes[j] + 1]), int(weights[j])
                    lists.append(Posting(self.docs[span], self.parts[span] * w, int(self.most[codes[j]]) * w))
            if lists:
                d, s = best_documents(lists, len(self.ids), top)
                items.append(np.full(len(d), i)), docs.append(d), scores.append(s)
        take = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (items, docs, scores)]
        found = self.ids.take(pa.array(take[1]))
        found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
        return pa.RecordBatch.from_arrays([queries.column("id").take(pa.array(take[0])), found, pa.array(take[2])], ["item", "doc", "score"])


def _query_blocks(path: str) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    files, base = filesystem(path)
    for info in files.get_file_info(fs.FileSelector(base)):
        if info.path.endswith(".parquet"):
            with files.open_input_file(info.path) as f:
                yield from pq.ParquetFile(f).iter_batches(BLOCK)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    top: int = TOP,
) -> DataFrame:
    """``item, rank, doc, score``: the ``top`` documents with the highest score above 0 for each query.

    Words are runs of digits, ASCII letters and characters outside ASCII;
    only A to Z are lower-cased. A score adds up, over a query's distinct
    words, the word's weight (rare words weigh more) times its share of the
    document, damped for long documents; all in integers, so results do not
    depend on how the documents are dealt out. Of equal scores the smaller id
    ranks first, and rows without an id last.

    NULL texts have no words and are never found; a query without words, or
    with none that a document has, gets no rows. Queries that share an id
    count as one, also those without an id. Repeated document rows are ranked
    one by one.
    """
    words = written(_query_words(queries, item_id, item_text), "search-words")
    counted = written(_word_counts(docs, doc_id, text, _word_map(words)), "search-documents")
    n_all, words_all, entries = counted.agg(F.count(F.lit(1)), F.sum("n_words"), F.sum(F.size("terms"))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_all + 2) / (2 * F.col("df") + 1))).alias("weight")
    weighed = words.join(holding, "term").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", weight))).alias("t"))
    path = fresh_dir(docs.sparkSession, "search-queries")
    weighed.select("id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")).write.parquet(path)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def answers():
            index = Index(pa.Table.from_batches(held), n_all, words_all)
            for block in _query_blocks(path):
                yield index.search(block, top)

        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > INDEX_ENTRIES:
                yield from answers()
                held, size = [], 0
        if held:
            yield from answers()

    kinds = dict(weighed.dtypes)["id"], dict(counted.dtypes)["id"]
    found = counted.coalesce(1 + (entries or 0) // INDEX_ENTRIES).mapInArrow(search, f"item {kinds[0]}, doc {kinds[1]}, score long")
    best_first = [F.col("score").desc(), F.col("doc").asc_nulls_last()]
    # first among some of the indexes, so that no task gets the results of all
    some = Window.partitionBy("item", F.pmod(F.xxhash64("doc"), F.lit(64))).orderBy(*best_first)
    few = found.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*best_first)))
    return ranked.filter(F.col("rank") <= top).select("item", "rank", "doc", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item in wording."""
    found = rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
