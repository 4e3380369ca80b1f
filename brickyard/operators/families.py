"""Part families: connected components of the part-relationship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def part_family_components(relationships: DataFrame) -> DataFrame:
    edges = relationships.select(F.col("child_part_num").alias("u"), F.col("parent_part_num").alias("v"))
    return connected_components(edges).select(F.col("node").alias("part_num"), F.col("component").alias("family"))


def family_part_frequency(relationships: DataFrame, lines: DataFrame) -> DataFrame:
    """Pieces per family; a part in no relationship is a family of its own."""
    families = part_family_components(relationships)
    per_part = lines.groupBy("part_num").agg(F.sum("quantity").alias("q"))
    return (
        per_part.join(families, "part_num", "left")
        .select(F.coalesce("family", "part_num").alias("family"), "part_num", "q")
        .groupBy("family")
        .agg(F.count(F.lit(1)).alias("parts"), F.sum("q").cast("bigint").alias("Frequency"))
    )


def relationship_summary(relationships: DataFrame) -> DataFrame:
    """Per relationship type: rows, distinct links, parts on each side, and links also stated reversed."""
    links = relationships.select("rel_type", "child_part_num", "parent_part_num").distinct()
    reversed_links = links.select(
        "rel_type", F.col("parent_part_num").alias("child_part_num"), F.col("child_part_num").alias("parent_part_num")
    ).withColumn("_both", F.lit(1))
    per_type = (
        links.join(reversed_links, ["rel_type", "child_part_num", "parent_part_num"], "left")
        .groupBy("rel_type")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.count_distinct("child_part_num").alias("children"),
            F.count_distinct("parent_part_num").alias("parents"),
            F.count("_both").alias("two_way_links"),
        )
    )
    rows = relationships.groupBy("rel_type").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(per_type, "rel_type").select("rel_type", "rows", "links", "children", "parents", "two_way_links")
