"""Exact duplicates by merging sorted runs of digests in a tree.

Every partition of the documents is one run: an entry per row with the
SHA-256 digest of its whole text. Runs are merged sixteen at a time, round
after round, until one logical run is left. Spark sorts the entries of each
merge by digest and folds equal neighbours into one, which keeps the id that
stays and the number of rows behind it. A text with any number of copies thus
enters each merge with at most sixteen entries, and no round gathers a group in
one task.

The verdicts then go down the same tree, from the last merge to the runs, so
that the copies of one text are never joined to it by digest alone either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import written
from .texts import read_table

#: Runs that one round merges into one, as a power of two.
MERGE_BITS = 4

# A digest together with the text's length and an unrelated hash: texts that
# differ in any of the three are different, whatever the others say.
_TEXT_KEY = ["digest", "length", "check"]


def _runs(rows: DataFrame) -> DataFrame:
    """``who, text`` as entries of runs; the rows of one partition form one run."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return rows.select(
        "who",
        F.spark_partition_id().alias("run"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("length"),
        F.xxhash64(text).alias("check"),
    )


def _merged(entries: DataFrame, largest: bool) -> DataFrame:
    """Each sixteen runs merged into one, with one entry a text."""
    best = F.max("who") if largest else F.min("who")
    return entries.groupBy(F.shiftright("run", MERGE_BITS).alias("run"), *_TEXT_KEY).agg(
        best.alias("who"), F.sum("size").alias("size")
    )


def _judged(docs: DataFrame, id_column: str, text: str, keep: str) -> DataFrame:
    """``who, stays, size, digest`` for each row of ``docs``; ``who`` names a row, ``stays`` the one kept of its text."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    # ids may repeat or be NULL: a row without an id loses to any other, then the row number decides
    known = F.col(f"doc.`{id_column}`").isNotNull() == F.lit(largest)
    who = F.struct(known.alias("known"), F.col(f"doc.`{id_column}`").alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = docs.select(F.struct("*").alias("doc")).select(who.alias("who"), F.col(f"doc.`{text}`").alias("text"))
    levels = [written(_runs(rows), "digest-runs").withColumn("size", F.lit(1).cast("long"))]
    last = levels[0].agg(F.max("run")).first()[0] or 0
    while last or len(levels) == 1:
        levels.append(written(_merged(levels[-1], largest), "digest-runs"))
        last >>= MERGE_BITS
    verdict = levels.pop().filter("size > 1").withColumnRenamed("who", "stays")
    while levels:
        above = verdict.select(F.col("run").alias("above"), *_TEXT_KEY, "stays", F.col("size").alias("copies"))
        entries = levels.pop().withColumn("above", F.shiftright("run", MERGE_BITS))
        verdict = entries.join(above, ["above", *_TEXT_KEY], "inner" if levels else "left").select(
            "run", *_TEXT_KEY, "who", "stays", F.col("copies").alias("size")
        )
        if levels:
            verdict = verdict.drop("who")
    return verdict.select("who", F.coalesce("stays", "who").alias("stays"), F.coalesce("size", F.lit(1)).alias("size"), "digest")


def exact_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """For each row its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same byte for byte; NULL counts as the
    empty text. Of equal texts the row with the smallest or largest id stays,
    as ``keep`` says. Exactly one row of a group is kept, also where ids
    repeat; a row without an id stays only in a group without ids. An empty
    table gives an empty result.
    """
    return _judged(docs, id_column, text, keep).select(
        F.col("who.id").alias(id_column),
        F.col("stays.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("who.row") == F.col("stays.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text; the newest of them, by id, stays."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"), keep="largest")
