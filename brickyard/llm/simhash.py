"""Near-duplicate detection on 64-bit SimHash fingerprints.

A fingerprint has eight bytes. When two fingerprints differ in at most four
bits, at least four bytes at equal positions are the same, so each linked pair
meets in an inverted index over positional bytes. One byte alone is far too
common a key; the index therefore uses triples of positions, chosen so that
any four shared positions include one of the triples. Within a posting list
the shared positional bytes of each pair are tallied, pairs with fewer than
four are dropped, and the bit distance of the rest is checked.

Only distinct fingerprints enter the index, so exact copies cost nothing. A
posting list that is long all the same (thousands of slightly different copies
of one text) is not compared pair by pair: two fingerprints at distance four
or less have a common neighbour at distance two or less from both, so linking
each fingerprint to its neighbours finds the same groups in linear time.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..sources.storage import written
from .texts import map_texts, read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Posting lists up to this length are compared pair by pair.
LONG_LIST = 2_000

# Three groups of byte positions. Four positions always include three of one
# group, or two of one and one of the next: 20 triples instead of all 56.
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def position_triples() -> list[tuple[int, ...]]:
    group = {p: g for g, members in enumerate(_GROUPS) for p in members}

    def chosen(triple: tuple[int, ...]) -> bool:
        of = [group[p] for p in triple]
        return len(set(of)) == 1 or any(of.count(g) == 2 and (g + 1) % 3 in of for g in range(3))

    return [t for t in combinations(range(8), 3) if chosen(t)]


def _byte_mask(positions: tuple[int, ...]) -> int:
    """The bits of the given byte positions as a signed 64-bit number."""
    mask = sum(0xFF << (8 * p) for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: max(1, len(words) - width + 1)].tolist(), ends[min(width, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans])
    per_bit = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * per_bit > len(hashes) // 8).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` and each text's ``fingerprint`` (long)."""
    return map_texts(docs, keep, text, lambda: lambda texts: [[fingerprint(t, width) for t in texts]], "fingerprint long")


def linked_neighbours(lists: np.ndarray, offsets: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each posting list: every member of a group with the group's first member."""
    where = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    root = np.arange(len(lists))
    for gap in range(1, int(np.diff(offsets).max(initial=0))):
        left = np.flatnonzero(where[:-gap] == where[gap:])
        differing = lists[left] ^ lists[left + gap]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        left = left[shared >= 8 - max_bits]
        left = left[np.bitwise_count(lists[left] ^ lists[left + gap]) <= max_bits]
        _join(root, left, left + gap)
    _settle(root)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return lists[linked], lists[root[linked]]


def _settle(root: np.ndarray) -> None:
    while not np.array_equal(up := root[root], root):
        root[:] = up


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put each a[i] and b[i] into one group; a group is named by its first member."""
    while len(a):
        _settle(root)
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))


def _links_in_lists(postings: DataFrame, max_bits: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            column = batch.column(0)
            members = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            u, v = linked_neighbours(members, column.offsets.to_numpy() - column.offsets[0].as_py(), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    return postings.select("members").mapInArrow(run, "u long, v long")


def _near_points(value: Column, free_bits: Column) -> Column:
    """``value`` with at most two of the given single-bit masks flipped."""
    one = F.transform(free_bits, lambda a: value.bitwiseXOR(a))
    two = F.flatten(
        F.transform(
            free_bits, lambda a: F.transform(F.filter(free_bits, lambda b: b > a), lambda b: value.bitwiseXOR(a).bitwiseXOR(b))
        )
    )
    return F.concat(F.array(value), one, two)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``u, v``: links that join every group of fingerprints at four or fewer differing bits.

    ``distinct`` has one row for each ``fingerprint``. Not every link inside
    a dense group is listed, but each group stays connected.
    """
    masks = [_byte_mask(t) for t in position_triples()]
    keys = F.array(*[F.struct(F.lit(i).alias("triple"), F.lit(m).alias("mask")) for i, m in enumerate(masks)])
    index = distinct.select("fingerprint", F.explode(keys).alias("k")).select(
        F.col("k.triple").alias("triple"), F.col("fingerprint").bitwiseAND(F.col("k.mask")).alias("shared"), "fingerprint"
    )
    sizes = index.groupBy("triple", "shared").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    crowded = written(index.join(sizes, ["triple", "shared"]), "simhash-index")

    postings = crowded.filter(F.col("size") <= LONG_LIST).groupBy("triple", "shared")
    short = _links_in_lists(postings.agg(F.collect_list("fingerprint").alias("members")), MAX_BITS)

    bits = [[b - (1 << 64) if b >> 63 else b for b in (1 << i for i in range(64)) if not b & m] for m in masks]
    free = F.element_at(F.array(*[F.array(*map(F.lit, b)) for b in bits]), F.col("triple") + 1)
    near = crowded.filter(F.col("size") > LONG_LIST).select(
        "triple", "fingerprint", F.explode(_near_points(F.col("fingerprint"), free)).alias("point")
    )
    # a point and its bytes at the triple's positions say which list it belongs to
    first = near.groupBy("triple", "point").agg(F.min("fingerprint").alias("v"), F.count(F.lit(1)).alias("n"))
    long = near.join(first.filter("n > 1"), ["triple", "point"]).filter("fingerprint > v")
    return short.union(long.select(F.col("fingerprint").alias("u"), "v").distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its group.

    A group holds all documents that links of at most four differing bits
    connect, at any distance. NULL and empty texts have fingerprint zero and
    are linked like any other. A NULL id never names a group unless the group has
    no other id. Repeated rows are returned as often as they come.
    """
    sketched = written(fingerprints(docs, [id_column], text), "simhash")
    distinct = written(sketched.groupBy("fingerprint").agg(F.min(id_column).alias("first")), "simhash-distinct")
    roots = component_roots(fingerprint_links(distinct)).withColumnRenamed("u", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("v", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return sketched.join(named, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of several rows with that id one stays; rows without an id form a group
    like others and lose to any row with one.
    """
    numbered = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "simhash-rows")
    # ids may repeat or be NULL, so groups are formed over (id, row) pairs
    who = F.struct(F.col("doc.doc_id").isNull().alias("none"), "doc.doc_id", "row").alias("who")
    groups = near_duplicate_groups(numbered.select(who, "doc.text"), "who")
    chosen = groups.filter("who = component_id").select("who.row")
    return numbered.join(chosen, "row", "left_semi").select("doc.*")
