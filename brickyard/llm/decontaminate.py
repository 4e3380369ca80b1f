"""Finding benchmark questions and answers inside documents.

The benchmark's texts are cut into windows of ten words. One Aho-Corasick
automaton over all windows reads each normalised document once, word by word,
and what it finds is mapped back to character positions of the original text.

The benchmark is written to the shared work folder, and every task builds the
automaton from there; the driver holds none of it. A benchmark of more than
``AUTOMATON_WORDS`` words is split over several automata that read the
documents one after the other; the results do not depend on the split.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import filesystem, fresh_dir
from .texts import map_texts, read_table

WINDOW_WORDS = 10
AUTOMATON_WORDS = 500_000

# Words are runs of digits, ASCII letters and everything outside ASCII.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if WORD.match(bytes([b])) else 32 for b in range(256))

FOUND = {"hit_words": "array<int>", "starts": "array<int>", "ends": "array<int>", "items": "array<string>"}


def normalised_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text. Bytes above 127 belong to words, so UTF-8 can be folded bytewise."""
    return (text or "").encode().translate(_FOLD).split()


class BenchmarkAutomaton:
    """All windows of the given ``(id, text)`` items; a text shorter than a window is one window."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], width: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normalised_words(text)]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + width]), set()).update([] if name is None else [name])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in owners.items():
            self.automaton.add_word(window, (len(window), names))
        if owners:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[int], list[int], list[int], list[str]]:
        """Word count, positions of words inside windows, their runs by character of ``text``, and the items."""
        words = normalised_words(text)
        if not self.numbers or not words:
            return len(words), [], [], [], []
        # a word that the benchmark lacks is number 0, which no window holds
        sequence = tuple([self.numbers.get(w, 0) for w in words])
        hit, items = set(), set()
        for end, (length, names) in self.automaton.iter(sequence):
            hit.update(range(end - length + 1, end + 1))
            items |= names
        if not hit:
            return len(words), [], [], [], []
        raw = text.encode()
        places = [m.span() for m in WORD.finditer(raw)]
        first = [places[i][0] for i in sorted(hit) if i - 1 not in hit]
        last = [places[i][1] for i in sorted(hit) if i + 1 not in hit]
        starts, ends = ([len(raw[:i].decode()) for i in at] for at in (first, last))
        return len(words), sorted(hit), starts, ends, sorted(items)


def _written_parts(benchmark: DataFrame, item_id: str, text: str) -> list[str]:
    """Folders with the benchmark's items, each small enough for one automaton."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")).cast("long"))).first()[0] or 0
    n, path = 1 + words // AUTOMATON_WORDS, fresh_dir(benchmark.sparkSession, "benchmark")
    items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(n))).write.partitionBy("part").parquet(path)
    return [f"{path}/part={i}" for i in range(n)]


def _items(path: str) -> Iterator[tuple[str | None, str | None]]:
    """The items of one folder; none if no item fell into it."""
    from pyarrow import fs

    files, base = filesystem(path)
    for info in files.get_file_info(fs.FileSelector(base, allow_not_found=True)):
        if info.path.endswith(".parquet"):
            with files.open_input_file(info.path) as f:
                for batch in pq.ParquetFile(f).iter_batches(columns=["id", "text"]):
                    yield from zip(*(c.to_pylist() for c in batch.columns))


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Where each document repeats the benchmark.

    The result has the columns ``keep``, which must not bear the new names, and

    - ``n_words``: the document's words,
    - ``hit_words``: positions of the words that lie inside a benchmark window,
    - ``starts`` and ``ends``: the runs of such words by character of the original text,
    - ``items``: ids of the items found, sorted as text.

    A NULL text has no words. Items without words are never found; items
    without an id count as hits but are not listed. Repeated rows are each
    judged alike, repeated items count once.
    """
    found, earlier = docs, []
    parts = _written_parts(benchmark, item_id, item_text)
    for i, part in enumerate(parts):

        def start(part=part):
            automaton = BenchmarkAutomaton(_items(part))
            return lambda texts: list(zip(*map(automaton.find, texts)))

        carried = [*keep, *earlier] if i == len(parts) - 1 else [*dict.fromkeys([*keep, text]), *earlier]
        new = {f"__{name}_{i}": kind for name, kind in {"n_words": "long", **FOUND}.items()}
        found = map_texts(found, carried, text, start, ", ".join(f"{n} {k}" for n, k in new.items()))
        earlier += new
    together = {
        name: F.array_sort(F.array_distinct(F.flatten(F.array(*[f"__{name}_{i}" for i in range(len(parts))]))))
        for name in FOUND
    }
    return found.select(*keep, F.col("__n_words_0").alias("n_words"), *[c.alias(n) for n, c in together.items()])


def decontaminate(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return find_benchmark_text(docs, benchmark, ["doc_id"]).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def _telling_items(benchmark: DataFrame) -> DataFrame:
    """The benchmark without short answers: texts under a window's length that share their id with a longer one.

    "Yes" or "Paris" tells something only beside its question, and a document
    with the question is found by that alone.
    """
    n_words = F.size(F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
    items = benchmark.select("item_id", "text", n_words.alias("n"))
    longest = items.groupBy("item_id").agg(F.max("n").alias("longest")).filter("item_id is not null")
    alone = F.col("longest").isNull() | (F.col("n") == F.col("longest"))
    return items.join(longest, "item_id", "left").filter((F.col("n") >= WINDOW_WORDS) | alone).select("item_id", "text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, as they were; short answers count only with their question."""
    packed = docs.select(F.struct("*").alias("doc"), "text")  # so that no column can clash with what is found
    found = find_benchmark_text(packed, _telling_items(benchmark), ["doc"])
    return found.filter(F.size("hit_words") == 0).select("doc.*")
