"""Bills of materials: sets, their inventories and inventory lines.

Line-level results join the large line table once on ``inventory_id`` to the
(much smaller) join of inventories and sets. Totals per set or inventory are
pre-aggregated on the line table before any join, so a hot part or a large
inventory never multiplies through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import name_equals, not_spare
from ..sources.storage import written
from .joins import inventories_of_sets, primary_inventories, set_lines


def sets_with_inventories(sets: DataFrame, inventories: DataFrame) -> DataFrame:
    inv = inventories.select("id", "version", F.col("set_num").alias("inventory_set_num"))
    return sets.join(inv, sets.set_num == inv.inventory_set_num).select(
        *[sets[c] for c in sets.columns], "id", "version", "inventory_set_num"
    )


def set_inventory_index(sets: DataFrame, inventories: DataFrame) -> DataFrame:
    inv = inventories.select("id", "set_num")
    return (
        sets.select("set_num", "name", "year", "num_parts")
        .join(inv, "set_num")
        .select("set_num", "id", "name", "year", "num_parts")
        .orderBy("id")
    )


def bill_of_materials(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every set, ordered by the (hidden) inventory id."""
    j = set_lines(
        sets, inventories, lines, ["set_num", "name", "year", "num_parts"], ["part_num", "quantity", "color_id"]
    )
    return j.orderBy("inventory_id").select(
        "set_num", "name", "year", "num_parts", "part_num",
        F.col("quantity").cast("decimal(18,0)").alias("quantity"),
        F.col("color_id").cast("string").alias("color_id"),
    )


def inventory_lines(inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines beside their inventory's set number, ordered by set number."""
    inv = inventories.select("id", "set_num")
    joined = lines.join(inv, F.col("inventory_id") == F.col("id"))
    return joined.select("id", "set_num", "part_num", "quantity", "color_id").orderBy("set_num")


def stage_inventory_lines(inventories: DataFrame, lines: DataFrame, max_text: int = 255) -> DataFrame:
    """Lines beside their inventory's set number, with the staged types."""
    from .staging import INVENTORY_LINES, stage

    inv = inventories.select(F.col("id").alias("inventory_id"), "set_num")
    j = lines.select("inventory_id", "part_num", "quantity", "color_id").join(inv, "inventory_id")
    return stage(j.select("inventory_id", "set_num", "part_num", "quantity", "color_id"), INVENTORY_LINES, max_text)


def _line_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("inventory_id").agg(F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("nlines"))


def pieces_in_set(sets: DataFrame, inventories: DataFrame, lines: DataFrame, name: str) -> DataFrame:
    chosen = sets.filter(name_equals("name", name)).select("set_num")
    inv = inventories_of_sets(chosen, inventories, ["set_num"])
    return lines.select("inventory_id", "quantity").join(inv, "inventory_id").agg(
        F.sum("quantity").cast("bigint").alias("TotalPartsNeeded")
    )


def pieces_in_all_sets(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    inv = inventories_of_sets(sets, inventories, ["set_num"])
    totals = _line_totals(lines)
    return inv.join(totals, "inventory_id").agg(F.sum("q").cast("bigint").alias("TotalPartsNeeded"))


def reconcile_piece_counts(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared against listed pieces for every set and each of its inventories."""
    inv = inventories.select(F.col("id").alias("inventory_id"), "set_num")
    totals = _line_totals(lines)
    j = (
        sets.select("set_num", "num_parts")
        .join(inv, "set_num", "left")
        .join(totals, "inventory_id", "left")
    )
    status = (
        F.when(F.col("inventory_id").isNull(), "no_inventory")
        .when(F.col("nlines").isNull(), "no_lines")
        .when(F.col("q").isNotNull() & F.col("num_parts").isNotNull() & (F.col("q") == F.col("num_parts")), "match")
        .otherwise("mismatch")
    )
    return j.select(
        "set_num", "inventory_id", "num_parts", F.col("q").cast("bigint").alias("counted_parts"), status.alias("status")
    )


def latest_inventory_per_set(inventories: DataFrame) -> DataFrame:
    w = Window.partitionBy("set_num").orderBy(F.col("version").desc_nulls_last(), F.col("id").desc())
    wc = Window.partitionBy("set_num")
    return (
        inventories.select(
            "set_num", "id", "version", F.row_number().over(w).alias("_r"), F.count(F.lit(1)).over(wc).alias("versions")
        )
        .filter("_r = 1")
        .select("set_num", F.col("id").alias("inventory_id"), "version", "versions")
    )


def piece_count_discrepancies(sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Sets whose declared count differs from the non-spare pieces of their primary inventory."""
    prim = primary_inventories(inventories)
    counted = (
        lines.filter(not_spare("is_spare") & (F.col("quantity") > 0))
        .groupBy("inventory_id")
        .agg(F.sum("quantity").alias("c"))
    )
    j = (
        sets.select("set_num", "num_parts")
        .join(prim, "set_num")
        .join(counted, "inventory_id", "left")
        .withColumn("counted_parts", F.coalesce("c", F.lit(0)).cast("bigint"))
    )
    return j.filter(F.col("num_parts").isNull() | (F.col("num_parts") != F.col("counted_parts"))).select(
        "set_num", "inventory_id", "num_parts", "counted_parts",
        (F.col("num_parts") - F.col("counted_parts")).cast("bigint").alias("difference"),
    )


def _content(lines: DataFrame) -> DataFrame:
    """Total quantity per inventory, part and color (NULL color its own value)."""
    return lines.groupBy("inventory_id", "part_num", "color_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("q")
    )


def inventory_version_diff(inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Changed (part, color) totals between consecutive versions of a set's inventory."""
    versioned = inventories.filter(F.col("version").isNotNull())
    w = Window.partitionBy("set_num").orderBy("version", "id")
    pairs = versioned.select(
        "set_num", F.col("id").alias("from_inventory"), F.lead("id").over(w).alias("to_inventory")
    ).filter(F.col("to_inventory").isNotNull())
    # few inventories have another version: only their lines are summed
    compared = pairs.select(F.explode(F.array("from_inventory", "to_inventory")).alias("inventory_id")).distinct()
    content = _content(lines.join(compared, "inventory_id", "left_semi"))
    side_from = content.join(pairs, content.inventory_id == pairs.from_inventory).select(
        "set_num", "from_inventory", "to_inventory", "part_num", "color_id",
        F.col("q").alias("qty_from"), F.lit(0).cast("bigint").alias("qty_to"),
    )
    side_to = content.join(pairs, content.inventory_id == pairs.to_inventory).select(
        "set_num", "from_inventory", "to_inventory", "part_num", "color_id",
        F.lit(0).cast("bigint").alias("qty_from"), F.col("q").alias("qty_to"),
    )
    return (
        side_from.unionByName(side_to)
        .groupBy("set_num", "from_inventory", "to_inventory", "part_num", "color_id")
        .agg(F.sum("qty_from").alias("qty_from"), F.sum("qty_to").alias("qty_to"))
        .filter(F.col("qty_from") != F.col("qty_to"))
    )


def _bundle_closure(edges: DataFrame) -> DataFrame:
    """``src, dst, mult``: how often each set holds each other one, over all chains of bundles.

    ``edges`` has the direct bundles in the same columns. Chains double in
    length each round, so the number of rounds is the logarithm of the depth,
    and there is one row per pair of sets, however many chains join them.
    ``last`` is the part of ``mult`` from chains of the greatest length so far.
    A set that holds itself fails the job.
    """
    pairs = written(edges.withColumn("last", F.col("mult")), "bundles")
    while True:
        state = pairs.agg(F.count("last").alias("growing"), F.count_if(F.col("src") == F.col("dst")).alias("loops")).first()
        if state.loops:
            raise ValueError("bundled sets lead back to a set being expanded")
        if not state.growing:
            return pairs.select("src", "dst", "mult")
        head = pairs.filter(F.col("last").isNotNull()).select("src", F.col("dst").alias("via"), F.col("last").alias("times"))
        tail = pairs.withColumnRenamed("src", "via")
        longer = head.join(tail, "via").select(
            "src", "dst", (F.col("times") * F.col("mult")).alias("mult"), (F.col("times") * F.col("last")).alias("last")
        )
        shorter = pairs.withColumn("last", F.lit(None).cast("bigint"))
        sums = shorter.unionByName(longer).groupBy("src", "dst").agg(F.sum("mult").alias("mult"), F.sum("last").alias("last"))
        pairs = written(sums, "bundles")


def nested_set_explosion(sets: DataFrame, inventories: DataFrame, lines: DataFrame, bundles: DataFrame) -> DataFrame:
    """Every set's pieces including those of sets bundled inside it, at any depth.

    The bundle graph (set -> bundled set, with multiplicity) is small next to
    the line table. Its closure is brought to primary inventories first, so that
    the lines move once for the join and once for the totals. A bundle without a
    quantity adds nothing. Bundling that leads back to the same set fails the job.
    """
    existing = sets.select("set_num").distinct()
    prim = primary_inventories(inventories).join(existing, "set_num")
    edges = (
        bundles.select("inventory_id", F.col("set_num").alias("dst"), "quantity")
        .join(prim.withColumnRenamed("set_num", "src"), "inventory_id")
        .join(existing.withColumnRenamed("set_num", "dst"), "dst")
        .groupBy("src", "dst")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("mult"))
    )
    itself = prim.select(F.col("set_num").alias("root"), F.col("set_num").alias("cur"), F.lit(1).cast("bigint").alias("mult"))
    held = _bundle_closure(edges).filter(F.col("mult") != 0)
    closure = itself.union(held).join(prim.withColumnRenamed("set_num", "cur"), "cur").select("root", "inventory_id", "mult")
    return (
        lines.filter(F.col("quantity").isNotNull())
        .join(closure, "inventory_id")
        .groupBy(F.col("root").alias("set_num"), "part_num", "color_id")
        .agg(F.sum(F.col("mult") * F.col("quantity")).cast("bigint").alias("quantity"))
    )
