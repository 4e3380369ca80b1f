"""Part usage: frequencies, catalog joins, colors, categories and lifespans.

One part number holds a large share of all lines, so every per-part result
aggregates the line table first (partial aggregation on the map side collapses
the hot key) and only then joins the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_spare, name_like, not_spare
from ..sources.catalog import DIMENSION_ROW_BOUND
from ..sources.storage import written
from .joins import bounded_broadcast, set_lines


def part_color_cardinality(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("part_num").alias("DistinctParts"), F.count_distinct("color_id").alias("DistinctColors"))


def part_totals(lines: DataFrame) -> DataFrame:
    """``Part, Frequency``: summed quantity per exact part number."""
    return lines.groupBy(F.col("part_num").alias("Part")).agg(F.sum("quantity").cast("bigint").alias("Frequency"))


def part_frequency(lines: DataFrame) -> DataFrame:
    return part_totals(lines).orderBy(F.col("Frequency").desc_nulls_last(), F.col("Part").asc_nulls_first())


def _named_totals(lines: DataFrame, parts: DataFrame) -> DataFrame:
    totals = part_totals(lines)
    p = parts.select(F.col("part_num").alias("Part"), "name")
    return totals.join(p, "Part").select("Part", "name", "Frequency")


def named_part_frequency(lines: DataFrame, parts: DataFrame) -> DataFrame:
    return _named_totals(lines, parts).orderBy(F.col("Frequency").desc_nulls_last(), F.col("Part").asc_nulls_first())


def most_used_parts(lines: DataFrame, parts: DataFrame, k: int = 1) -> DataFrame:
    return named_part_frequency(lines, parts).limit(k)


def lines_with_parts(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Every line beside its catalogued part (inner join on the exact key).

    This is a row-level join of the two largest tables; adaptive skew-join
    handling splits the hot part's partition instead of salting by hand.
    """
    p = parts.select(F.col("part_num").alias("catalog_part_num"), "name")
    return lines.join(p, lines.part_num == p.catalog_part_num).select(
        *[lines[c] for c in lines.columns], "catalog_part_num", "name"
    )


def part_usage_distribution(lines: DataFrame, parts: DataFrame, buckets: int = 64) -> DataFrame:
    """Parts per usage level and the cumulative share of parts at or below it.

    The running total is a distributed prefix sum: frequency values are cut
    into ranges at approximate quantiles (``buckets`` values brought to the
    driver), each range is summed and ordered on its own, and a table of one
    row per range supplies the offset. No task ever orders all frequencies.
    """
    dist = written(_named_totals(lines, parts).groupBy("Frequency").agg(F.count(F.lit(1)).alias("Parts")), "usage-levels")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(dist.filter(F.col("Frequency").isNotNull()).approxQuantile("Frequency", probs, 0.001)))
    edges = F.array(*[F.lit(int(b)).cast("bigint") for b in bounds]) if bounds else F.array().cast("array<bigint>")
    ranged = dist.withColumn(
        "_range",
        F.when(F.col("Frequency").isNull(), F.lit(-1)).otherwise(F.size(F.filter(edges, lambda b: b < F.col("Frequency")))),
    )
    per_range = ranged.groupBy("_range").agg(F.sum("Parts").alias("_in_range"))
    # one row per range: a window over it is tiny
    offsets = F.broadcast(
        per_range.select(
            "_range",
            F.coalesce(
                F.sum("_in_range").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_offset"),
            F.sum("_in_range").over(Window.partitionBy(F.lit(1))).alias("_total"),
        )
    )
    within = Window.partitionBy("_range").orderBy(F.col("Frequency").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        ranged.withColumn("_cum", F.sum("Parts").over(within))
        .join(offsets, "_range")
        .select(
            "Frequency", "Parts", ((F.col("_offset") + F.col("_cum")) / F.col("_total")).cast("double").alias("CumulativeShare")
        )
        .orderBy(F.col("Frequency").asc_nulls_first())
    )


def parts_matching_name(parts: DataFrame, lines: DataFrame, pattern: str = "%1 x 2%") -> DataFrame:
    matched = parts.filter(name_like("name", pattern)).select("part_num", "name")
    totals = lines.groupBy("part_num").agg(F.sum("quantity").alias("s"))
    return matched.join(totals, "part_num", "left").select(
        "part_num", "name", F.coalesce("s", F.lit(0)).cast("bigint").alias("pieces")
    )


def unused_parts(parts: DataFrame, lines: DataFrame) -> DataFrame:
    used = lines.select("part_num").distinct()  # one row even for the most popular part
    return parts.join(used, "part_num", "left_anti").select("part_num", "name", "part_cat_id")


def part_category_usage(lines: DataFrame, parts: DataFrame, categories: DataFrame) -> DataFrame:
    per_part = lines.groupBy("part_num").agg(F.sum("quantity").alias("s"))
    cats = bounded_broadcast(categories, DIMENSION_ROW_BOUND["part_categories"]).select(
        F.col("id").alias("category_id"), F.col("name").alias("category")
    )
    return (
        per_part.join(parts.select("part_num", F.col("part_cat_id").alias("category_id")), "part_num")
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("parts"), F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("pieces"))
        .join(cats, "category_id", "left")
        .select("category_id", "category", "parts", "pieces")
    )


def color_usage(lines: DataFrame, inventories: DataFrame, colors: DataFrame) -> DataFrame:
    inv = inventories.select(F.col("id").alias("inventory_id"), "set_num")
    # lines are dealt out first: summing where they are read would hold a whole stretch of the file in memory
    dealt = lines.select("inventory_id", "color_id", "quantity").repartition("inventory_id")
    per_inv = dealt.groupBy("color_id", "inventory_id").agg(F.sum("quantity").alias("s"))
    per_color = (
        per_inv.join(inv, "inventory_id", "left")
        .groupBy("color_id")
        .agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("pieces"), F.count_distinct("set_num").alias("sets"))
    )
    c = bounded_broadcast(colors, DIMENSION_ROW_BOUND["colors"]).select(
        F.col("id").alias("color_id"),
        F.col("name").alias("color_name"),
        F.when(F.col("is_trans") == "t", True).when(F.col("is_trans") == "f", False).alias("is_trans"),
    )
    return per_color.join(c, "color_id", "left").select("color_id", "color_name", "is_trans", "pieces", "sets")


def colors_per_year(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    per_inv = lines.select("inventory_id", "color_id").distinct()
    j = set_lines(sets.filter(F.col("year").isNotNull()), inventories, per_inv, ["set_num", "year"], ["color_id"])
    return j.groupBy("year").agg(F.count_distinct("color_id").alias("colors"), F.count_distinct("set_num").alias("sets"))


def spare_parts_share(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    q = F.when(F.col("quantity") > 0, F.col("quantity"))
    per_inv = lines.groupBy("inventory_id").agg(
        F.sum(F.when(is_spare("is_spare"), q)).alias("sp"), F.sum(F.when(not_spare("is_spare"), q)).alias("ot")
    )
    j = set_lines(sets.filter(F.col("year").isNotNull()), inventories, per_inv, ["set_num", "year"], ["sp", "ot"])
    agg = j.groupBy("year").agg(
        F.coalesce(F.sum("sp"), F.lit(0)).cast("bigint").alias("spare_pieces"),
        F.coalesce(F.sum("ot"), F.lit(0)).cast("bigint").alias("other_pieces"),
    )
    tot = F.col("spare_pieces") + F.col("other_pieces")
    return agg.withColumn("share", F.when(tot > 0, F.col("spare_pieces") / tot))


def _part_years(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """(part, color, set, year) of every line; the aggregation that follows drops repeats."""
    return set_lines(sets, inventories, lines, ["set_num", "year"], ["part_num", "color_id"])


def new_parts_per_year(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    j = _part_years(sets.filter(F.col("year").isNotNull()), inventories, lines)
    first = j.groupBy("part_num").agg(F.min("year").alias("year"))
    return first.groupBy("year").agg(F.count(F.lit(1)).alias("new_parts"))


def element_lifespan(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    j = _part_years(sets, inventories, lines)
    return j.groupBy("part_num", "color_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count_distinct("set_num").alias("sets")
    )


def top_parts_per_root_theme(
    sets: DataFrame, themes: DataFrame, inventories: DataFrame, lines: DataFrame, k: int = 5
) -> DataFrame:
    from .releases import set_roots

    per_inv = lines.groupBy("inventory_id", "part_num").agg(F.sum("quantity").alias("q"))
    j = set_lines(sets, inventories, per_inv, ["set_num", "theme_id"], ["part_num", "q"])
    roots = set_roots(sets, themes)
    per_root = (
        j.join(roots, "theme_id", "left")
        .groupBy("root_id", "part_num")
        .agg(F.sum("q").cast("bigint").alias("pieces"))
    )
    w = Window.partitionBy("root_id").orderBy(F.col("pieces").desc_nulls_last(), F.col("part_num"))
    return (
        per_root.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("root_id", F.col("rank").cast("int"), "part_num", "pieces")
    )


def theme_color_palette(
    sets: DataFrame, themes: DataFrame, inventories: DataFrame, lines: DataFrame, colors: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` colors with the most pieces in each top-level theme (NULL root is one group).

    Lines are summed per (inventory, color) before they meet sets and roots.
    """
    from .releases import set_roots

    per_inv = lines.filter(F.col("color_id").isNotNull()).groupBy("inventory_id", "color_id").agg(
        F.sum("quantity").alias("q")
    )
    j = set_lines(sets, inventories, per_inv, ["set_num", "theme_id"], ["color_id", "q"])
    per_root = (
        j.join(set_roots(sets, themes), "theme_id", "left")
        .groupBy("root_id", "color_id")
        .agg(F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("pieces"))
    )
    w = Window.partitionBy("root_id").orderBy(F.col("pieces").desc(), F.col("color_id"))
    names = bounded_broadcast(colors, DIMENSION_ROW_BOUND["colors"]).select(
        F.col("id").alias("color_id"), F.col("name").alias("color_name")
    )
    return (
        per_root.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .join(names, "color_id", "left")
        .select("root_id", F.col("rank").cast("int"), "color_id", "color_name", "pieces")
    )
