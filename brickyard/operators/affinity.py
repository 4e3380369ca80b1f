"""Part co-occurrence across sets.

A pair of parts can only be in ``min_share`` of all sets if each part is, so
only frequent parts take part; their number is at most (average distinct parts
per set) / ``min_share``, a bound that does not grow with the catalog. Pair
counts are then a Gram matrix: each partition multiplies its slice of the
set-by-frequent-part incidence matrix with itself (numpy) and emits one row per
non-zero cell, so no partition ever lists the pairs of a set one by one and the
shuffle carries at most ``F * F`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import written
from .joins import set_lines


def parts_of_sets(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """``set_num, parts``: a set contains a part when any inventory lists it.

    Lines are dealt out by set before they are gathered, so a task holds the parts of its own sets only.
    """
    named = lines.filter(F.col("part_num").isNotNull())
    used = set_lines(sets, inventories, named, ["set_num"], ["part_num"]).select("set_num", "part_num")
    return used.repartition("set_num").groupBy("set_num").agg(F.collect_set("part_num").alias("parts"))


def frequent_part_pairs(
    sets: DataFrame, inventories: DataFrame, lines: DataFrame, min_share: float = 0.05
) -> DataFrame:
    held = written(parts_of_sets(sets, inventories, lines), "set-parts")
    n_sets = held.count()
    threshold = min_share * n_sets
    part_support = held.select(F.explode("parts").alias("part_num")).groupBy("part_num").agg(F.count(F.lit(1)).alias("support"))
    # at most (average distinct parts per set / min_share) parts are frequent: number them on one small window
    frequent = written(
        part_support.filter(F.col("support") >= threshold)
        .withColumn("idx", (F.row_number().over(Window.orderBy("part_num")) - 1).cast("int"))
        .select("part_num", "idx"),
        "frequent-parts",
    )
    names = pd.Index([r.part_num for r in frequent.orderBy("idx").collect()], dtype=object)
    n_freq = len(names)
    if n_freq < 2:
        return held.sparkSession.createDataFrame([], "part_a string, part_b string, support bigint, share double")

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((n_freq, n_freq), dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            rows = np.repeat(np.arange(len(pdf)), pdf["parts"].map(len))
            cols = names.get_indexer(np.concatenate(pdf["parts"].to_numpy()))  # -1 for parts that are not frequent
            m = np.zeros((len(pdf), n_freq), dtype=np.float32)
            m[rows[cols >= 0], cols[cols >= 0]] = 1.0
            counts += (m.T @ m).astype(np.int64)
        i, j = np.nonzero(np.triu(counts, 1))
        if len(i):
            yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "c": counts[i, j]})

    cells = held.select("parts").mapInPandas(gram, "i int, j int, c long")
    pairs = cells.groupBy("i", "j").agg(F.sum("c").alias("support")).filter(F.col("support") >= threshold)
    fa = frequent.select(F.col("idx").alias("i"), F.col("part_num").alias("part_a"))
    fb = frequent.select(F.col("idx").alias("j"), F.col("part_num").alias("part_b"))
    return pairs.join(fa, "i").join(fb, "j").select(
        "part_a", "part_b", F.col("support").cast("bigint"), (F.col("support") / F.lit(float(n_sets))).alias("share")
    )
