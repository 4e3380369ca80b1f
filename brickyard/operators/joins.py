"""Shared join paths of the catalog and a size-checked broadcast.

Inventory lines reach their set in two hops: ``inventory_parts.inventory_id ->
inventories.id`` and ``inventories.set_num -> build_sets.set_num``. The two
small tables are joined first, so the large line table is shuffled once, on
``inventory_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Above the bound the plain DataFrame comes back, and the planner (with
    adaptive execution) picks a shuffle join from runtime sizes instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def inventories_of_sets(sets: DataFrame, inventories: DataFrame, set_cols: list[str]) -> DataFrame:
    """Inventories whose ``set_num`` names an existing set, with chosen set columns.

    Returns ``inventory_id`` plus ``set_cols`` (always including ``set_num``).
    """
    cols = ["set_num", *[c for c in set_cols if c != "set_num"]]
    inv = inventories.select(F.col("id").alias("inventory_id"), "set_num")
    return inv.join(sets.select(*cols), "set_num")


def set_lines(
    sets: DataFrame,
    inventories: DataFrame,
    lines: DataFrame,
    set_cols: list[str],
    line_cols: list[str],
) -> DataFrame:
    """Every line of every set: lines of missing inventories or sets drop out.

    Repeated lines stay, and all inventories of a set count.
    """
    inv = inventories_of_sets(sets, inventories, set_cols)
    l = lines.select("inventory_id", *[c for c in line_cols if c != "inventory_id"])
    return l.join(inv, "inventory_id")


def primary_inventories(inventories: DataFrame) -> DataFrame:
    """The primary inventory of each set number: smallest version, NULL versions
    after all others, ties by smaller id. Returns ``set_num, inventory_id``."""
    from pyspark.sql import Window

    w = Window.partitionBy("set_num").orderBy(F.col("version").asc_nulls_last(), F.col("id").asc())
    return (
        inventories.select("set_num", "id", "version")
        .withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select("set_num", F.col("id").alias("inventory_id"))
    )
