"""Removing long byte strings that occur more than once in a corpus.

A byte goes when a string of 200 bytes covers it that also starts anywhere
else. Sorting all suffixes of a corpus would move every byte many times, so
the sorting is confined to where texts begin or cease to agree:

1. Bucket numbers of all 200-byte windows are refined from those of short
   strings: the number of a string of 2n bytes follows from the numbers of its
   halves, so each step reuses the last. The smallest number of a 64-byte string
   inside a window is the window's anchor; equal windows have equal anchors.
   Neighbouring windows with one anchor form a segment, about 70 windows long.
2. Segments meet by anchor. Those found twice, by a 128-bit digest of all their
   bytes, are repeated as a whole.
3. The few that share an anchor but differ somewhere are sorted by
   bucket-pointer refinement: buckets of equal 8-byte strings are split by the
   buckets found at later offsets, twice as far in each round, until strings of
   200 bytes remain together. This part compares the bytes themselves.
4. Where a passage begins that very many texts share, one anchor has too many
   different segments to sort together. Their windows are counted by 128-bit
   digest instead, which Spark adds up before it moves them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import written
from .texts import map_texts, read_table

WINDOW = 200
ANCHOR = 64
GRAM = 8
SORT_BYTES = 8_000_000  # sorted together, if anchors allow
MANY_SEGMENTS = 20_000  # with one anchor; more are not sorted together

_MIX_1, _MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _grams(data: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as one number."""
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
    return grams


def _joined(buckets: np.ndarray, later: int) -> np.ndarray:
    """Bucket numbers of longer strings, from those of the string at each place and of the one ``later`` bytes on."""
    here, there = buckets[:-later], buckets[later:]
    mixed = ((here * _MIX_1) ^ (there + (here >> np.uint64(29)))) * _MIX_2
    return mixed ^ (mixed >> np.uint64(32))


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` neighbouring values."""
    width = 1
    while 2 * width <= span:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (span - width)], values[span - width :])


def _holds_twice(buckets: np.ndarray, first: np.ndarray, size: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether each segment has its anchor more than once; only then can two of its own windows be equal."""
    reach = WINDOW + WINDOW - ANCHOR
    padded = np.append(buckets, np.zeros(reach, np.uint64))
    twice = np.zeros(len(first), bool)
    for at in range(0, len(first), 4096):
        part = slice(at, at + 4096)
        places = np.lib.stride_tricks.sliding_window_view(padded, reach)[first[part]] == anchor[part, None]
        places &= np.arange(reach) < (size[part, None] + WINDOW - ANCHOR)
        twice[part] = places.sum(axis=1) > 1
    return twice


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """For each segment its first window, number of windows, anchor, digest in two halves and whether it may repeat itself."""
    if len(text) < WINDOW:
        return (np.zeros(0, np.int64),) * 5 + (np.zeros(0, bool),)
    buckets = _grams(np.frombuffer(text, np.uint8))
    for width in (8, 16, 32):
        buckets = _joined(buckets, width)
    anchor = _smallest(buckets, WINDOW - ANCHOR + 1)
    first = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
    size = np.diff(first, append=len(anchor))
    if size.max() > WINDOW:  # the text repeats within a window; shorter segments do as well
        first = np.concatenate([np.arange(a, a + n, WINDOW) for a, n in zip(first, size)])
        size = np.diff(first, append=len(anchor))
    spans = zip(first.tolist(), (first + size + WINDOW - 1).tolist())
    digests = b"".join([blake2b(text[a:b], digest_size=16).digest() for a, b in spans])
    content = np.frombuffer(digests, np.int64).reshape(-1, 2)
    loops = _holds_twice(buckets, first, size, anchor[first])
    return first, size, anchor[first].view(np.int64), content[:, 0], content[:, 1], loops


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int = WINDOW) -> np.ndarray:
    """For each of ``starts`` whether the string of ``length`` bytes there equals that at another one.

    Bucket-pointer refinement; ``data`` must reach ``length`` bytes beyond each start.
    """
    bucket = np.unique(_grams(data), return_inverse=True)[1]
    width = GRAM
    while width < length:
        step = min(width, length - width)
        pairs = bucket[:-step].astype(np.int64) * (int(bucket.max()) + 1) + bucket[step:]
        bucket, width = np.unique(pairs, return_inverse=True)[1], width + step
    return np.bincount(bucket[starts], minlength=len(bucket))[bucket[starts]] > 1


def _groups(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.Table]:
    """Sorted batches again, cut only where the first column changes, with ``enough`` rows or bytes if possible."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        if held and sum(b.nbytes for b in held) >= enough:
            last = held[-1].column(0)[-1].as_py()
            cut = int(np.searchsorted(keys != last, True))
            if cut < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _compare_segments(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Segments found twice (``whole``), and one of each content that parts of others or of itself may equal (``open``).

    ``many`` marks open ones whose anchor has more than ``limit`` of them.
    """
    for table in _groups(batches, SORT_BYTES):
        anchor, content, rest = (table.column(i).to_numpy() for i in (0, 1, 2))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_content = new_anchor | np.append(True, (content[1:] != content[:-1]) | (rest[1:] != rest[:-1]))
        of_content, of_anchor = np.cumsum(new_content) - 1, np.cumsum(new_anchor) - 1
        whole = np.bincount(of_content)[of_content] > 1
        loops = table.column("loops").to_numpy()
        is_open = new_content & (loops | (np.bincount(of_anchor, new_content)[of_anchor] > 1))
        many = is_open & (np.bincount(of_anchor, is_open)[of_anchor] > limit)
        found = table.append_column("whole", pa.array(whole)).append_column("open", pa.array(is_open))
        found = found.append_column("many", pa.array(many))
        yield from found.filter(pa.array(whole | is_open)).drop_columns(["content", "rest", "loops"]).combine_chunks().to_batches()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in batches:
        for key, text, listed in zip(*(batch.column(i) for i in range(3))):
            data, rows = text.as_py().encode(), listed.as_py()
            values = {
                "anchor": pa.array([r["anchor"] for r in rows], pa.int64()),
                "key": pa.array([key.as_py()] * len(rows), pa.int64()),
                "first": pa.array([r["first"] for r in rows], pa.int32()),
                "whole": pa.array([r["whole"] for r in rows], pa.bool_()),
                "bytes": pa.array([data[r["first"] : r["first"] + r["size"] + WINDOW - 1] for r in rows], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(values)


def _sort_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows inside segments that differ from all others."""
    for table in _groups(batches, SORT_BYTES):
        parts = table.column("bytes").to_pylist()
        data = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.array([len(p) for p in parts])
        owner = np.repeat(np.arange(len(parts)), sizes - WINDOW + 1)
        begins = np.cumsum(sizes) - sizes
        windows_before = np.cumsum(sizes - WINDOW + 1) - (sizes - WINDOW + 1)
        inside = np.arange(len(owner)) - windows_before[owner]
        repeated = repeated_windows(data, begins[owner] + inside) & ~table.column("whole").to_numpy()[owner]
        starts = np.flatnonzero(repeated & ~(np.append(False, repeated[:-1]) & (inside > 0)))
        ends = np.flatnonzero(repeated & ~(np.append(repeated[1:], False) & np.append(inside[1:] > 0, False)))
        key, first = (table.column(c).to_numpy()[owner[starts]] for c in ("key", "first"))
        columns = [pa.array(key), pa.array((first + inside[starts]).astype(np.int32)), pa.array((ends - starts + 1).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "first", "size"])


def _digest_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the given segments by its digest."""
    for whole_batch in batches:
        for at in range(0, whole_batch.num_rows, 1_000):
            rows = whole_batch.slice(at, 1_000).to_pylist()
            windows = [
                (r["key"], r["first"] + i, r["whole"], blake2b(r["bytes"][i : i + WINDOW], digest_size=16).digest())
                for r in rows
                for i in range(len(r["bytes"]) - WINDOW + 1)
            ]
            kinds = {"key": pa.int64(), "first": pa.int32(), "whole": pa.bool_(), "digest": pa.binary()}
            columns = [pa.array(values, kind) for values, kind in zip(zip(*windows), kinds.values())]
            yield pa.RecordBatch.from_arrays(columns, list(kinds))


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """``key, first, size``: runs of windows that start elsewhere too, from the columns ``key`` and ``text``."""

    def start():
        def work(texts):
            found = [segments((t or "").encode()) for t in texts]
            return [[f[i] for f in found] for i in range(6)]

        return work

    columns = "first array<int>, size array<int>, anchor array<long>, content array<long>, rest array<long>, loops array<boolean>"
    listed = map_texts(keyed, ["key"], "text", start, columns)
    each = listed.select("key", F.explode(F.arrays_zip("anchor", "content", "rest", "first", "size", "loops")).alias("s"))
    rows = each.select("s.anchor", "s.content", "s.rest", "key", "s.first", "s.size", "s.loops")
    by_anchor = rows.repartition("anchor").sortWithinPartitions("anchor", "content", "rest")
    schema = "anchor long, key long, first int, size int, whole boolean, open boolean, many boolean"
    compare = partial(_compare_segments, limit=MANY_SEGMENTS)
    compared = written(by_anchor.mapInArrow(compare, schema), "repeated-segments")

    def cut(which: str) -> DataFrame:
        segment = F.struct("anchor", "first", "size", "whole")
        unsettled = compared.filter(which).groupBy("key").agg(F.collect_list(segment).alias("listed"))
        return keyed.join(unsettled, "key").select("key", "text", "listed").mapInArrow(
            _cut_out, "anchor long, key long, first int, whole boolean, bytes binary"
        )

    in_order = cut("open and not many").repartition("anchor").sortWithinPartitions("anchor")
    partly = in_order.mapInArrow(_sort_open, "key long, first int, size int")
    spans = compared.filter("whole").select("key", "first", "size").union(partly)
    if not compared.filter("many").head(1):
        return spans
    windows = written(cut("many").mapInArrow(_digest_windows, "key long, first int, whole boolean, digest binary"), "shared-windows")
    twice = windows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return spans.union(windows.filter("not whole").join(twice, "digest").select("key", "first", F.lit(1)))


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes that the windows ``(first, number)`` cover, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for first, size in sorted(spans):
        if first > at or not runs:
            kept.append(text[at:first])
            runs += 1
        at = max(at, first + size - 1 + WINDOW)
    return b"".join(kept) + text[at:], runs


def remove_repeated_bytes(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Each text's ``n_bytes``, what is ``left`` of it as bytes, and ``n_spans``, the runs removed.

    Strings are judged on the input: of several copies none stays. NULL and
    empty texts have no bytes, and texts under 200 bytes lose none. Repeated
    rows are copies of each other. Texts are told apart by a 64-bit hash of ``keep``
    and text.
    """
    keyed = docs.select(F.xxhash64(*keep, text).alias("key"), *keep, F.coalesce(text, F.lit("")).alias("text"))
    spans = repeated_spans(keyed.select("key", "text")).groupBy("key").agg(F.collect_list(F.struct("first", "size")).alias("spans"))
    joined = keyed.join(spans, "key", "left").select(*keep, "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t.encode() for t in batch.column("text").to_pylist()]
                listed = [[(s["first"], s["size"]) for s in x or []] for x in batch.column("spans").to_pylist()]
                left, runs = zip(*map(without_spans, texts, listed))
                new = [pa.array(map(len, texts), pa.int64()), pa.array(left, pa.binary()), pa.array(runs, pa.int64())]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *new], [*keep, "n_bytes", "left", "n_spans"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return joined.mapInArrow(cut, f"{kinds}, n_bytes long, left binary, n_spans long")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    cleaned = remove_repeated_bytes(read_table(spark, folder, "documents"), ["doc_id"])
    removed = F.col("n_bytes") - F.octet_length("left")
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("left", 256).alias("kept_sha256"))
