"""Cleaning the raw inventory lines: repaired keys, no repeated deliveries, a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_spare, not_spare
from ..sources.storage import written
from .joins import bounded_broadcast

#: Part numbers in need of repair, and missing inventories, that are broadcast; more are joined by shuffling.
BROADCAST_REPAIRS = 100_000
#: Digests of repeated lines that are broadcast; with more, all lines are shuffled.
BROADCAST_REPEATS = 2_000_000


def key_repairs(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """``part_num, repaired`` for the part numbers of lines that the catalog lacks.

    ``repaired`` is the catalog's key without the white space around it, NULL if that is no key either.
    """
    known = parts.select("part_num").distinct()
    lacking = lines.select("part_num").distinct().join(known, "part_num", "left_anti")
    trimmed = lacking.withColumn("trimmed", F.regexp_replace("part_num", r"^\s+|\s+$", ""))
    catalog = known.select(F.col("part_num").alias("repaired"))
    return trimmed.join(catalog, F.col("trimmed") == F.col("repaired"), "left").select("part_num", "repaired")


def check_lines(lines: DataFrame, inventories: DataFrame, parts: DataFrame) -> DataFrame:
    """The distinct lines as stored, each with its ``repaired`` part number and all ``reasons`` to reject it.

    Only part numbers missing from the catalog and missing inventories are looked
    up. These are few, so lines stay where they are read.
    """
    stored, unique = lines.columns, distinct_lines(lines)
    known = inventories.select(F.col("id").alias("inventory_id"))
    missing = lines.select("inventory_id").distinct().join(known, "inventory_id", "left_anti")
    repairs = key_repairs(lines, parts).select(F.col("part_num").alias("lacking"), "repaired")
    missing, repairs = (
        bounded_broadcast(written(found, "line-faults"), BROADCAST_REPAIRS)
        for found in (missing.select(F.col("inventory_id").alias("no_inventory"), F.lit(True).alias("astray")), repairs)
    )
    looked_up = unique.join(missing, F.col("inventory_id").eqNullSafe(F.col("no_inventory")), "left").join(
        repairs, F.col("part_num").eqNullSafe(F.col("lacking")), "left"
    )
    in_catalog = F.col("part_num").isNotNull() & F.col("lacking").isNull()
    reasons = F.array_compact(
        F.array(
            F.when(F.col("astray"), "unknown_inventory"),
            F.when(~in_catalog & F.col("repaired").isNull(), "unknown_part"),
            F.when(F.col("quantity").isNull(), "null_quantity"),
            F.when(F.col("quantity") < 1, "quantity_below_1"),
        )
    )
    return looked_up.select(*stored, F.coalesce("repaired", "part_num").alias("repaired"), reasons.alias("reasons"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The lines without repeated deliveries.

    Few lines come again. Only those whose digest recurs are moved and compared
    in full; all others stay where they are read.
    """
    digest = F.xxhash64(*lines.columns)
    counted = lines.select(digest.alias("digest")).repartition("digest").groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    repeated = written(counted.filter("n > 1").select("digest", F.lit(True).alias("again")), "repeated-lines")
    if repeated.count() > BROADCAST_REPEATS:
        return lines.repartition(*lines.columns).distinct()
    marked = lines.join(F.broadcast(repeated), digest == F.col("digest"), "left")
    once, again = (marked.filter(kind).select(*lines.columns) for kind in ("again is null", "again"))
    return once.union(again.repartition(*lines.columns).distinct())


def clean_inventory_lines(lines: DataFrame, inventories: DataFrame, parts: DataFrame, out: str) -> DataFrame:
    """Write the clean lines to ``out/clean`` and the rejected to ``out/quarantine``; returns the clean table.

    Both are overwritten, so a rerun replaces earlier output.
    """
    spark, stored = lines.sparkSession, lines.columns
    checked = check_lines(lines, inventories, parts)
    spare = F.when(is_spare("is_spare"), True).when(not_spare("is_spare"), False)
    clean = checked.filter(F.size("reasons") == 0).select(
        "inventory_id", F.col("repaired").alias("part_num"), "color_id", "quantity", spare.alias("is_spare"), "img_url"
    )
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    checked.filter(F.size("reasons") > 0).select(*stored, "reasons").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean")
