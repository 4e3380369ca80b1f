"""Catalog-wide analyses: approximate reports, part families and affinity,
build coverage from users' part lists, typed ingestion and models.

Each function takes ``(spark, root)`` like the other reports.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators import affinity, approx, build, build_plan, clean_lines, families, ingest, learn, purchases, similar_sets, substitutes
from ..operators.hierarchy import theme_roots
from ..sources.catalog import Catalog
from ..sources.storage import stable_dir


def approx_distinct_parts_per_theme(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return approx.approx_distinct_parts_per_theme(c.build_sets, c.inventories, c.inventory_parts)


def approx_top_parts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_parts(Catalog(spark, root).inventory_parts)


def approx_set_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_set_size_quantiles(Catalog(spark, root).build_sets)


def approx_similar_sets(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return approx.approx_similar_sets(c.build_sets, c.inventories, c.inventory_parts)


def similar_sets_topk(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return similar_sets.similar_sets_topk(c.build_sets, c.inventories, c.inventory_parts)


def frequent_part_pairs(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    c = Catalog(spark, root)
    return affinity.frequent_part_pairs(c.build_sets, c.inventories, c.inventory_parts, min_share)


def part_family_components(spark: SparkSession, root: str) -> DataFrame:
    return families.part_family_components(Catalog(spark, root).part_relationships)


def family_part_frequency(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return families.family_part_frequency(c.part_relationships, c.inventory_parts)


def relationship_summary(spark: SparkSession, root: str) -> DataFrame:
    return families.relationship_summary(Catalog(spark, root).part_relationships)


def buildable_sets(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return build.buildable_sets(c.part_list_changes, c.build_sets, c.inventories, c.inventory_parts)


def buildable_with_substitutes(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return substitutes.buildable_with_substitutes(
        c.part_stocks, c.build_sets, c.inventories, c.inventory_parts, c.part_relationships
    )


def build_coverage_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    c = Catalog(spark, root)
    return build.build_coverage_topk(c.part_list_changes, c.build_sets, c.inventories, c.inventory_parts, k)


def sets_to_buy_for_missing_parts(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return purchases.sets_to_buy(c.part_list_changes, c.build_sets, c.inventories, c.inventory_parts)


def missing_parts_for_build(spark: SparkSession, root: str, list_id: int = 1, set_num: str | None = None) -> DataFrame:
    c = Catalog(spark, root)
    return build.missing_parts_for_build(
        c.part_list_changes, c.build_sets, c.inventories, c.inventory_parts, list_id, set_num
    )


def collection_build_plan(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return build_plan.collection_build_plan(c.part_list_changes, c.build_sets, c.inventories, c.inventory_parts)


def _folder_of_source(spark: SparkSession, job: str, root: str) -> str:
    """A folder derived from the source path, so that a rerun on the same source replaces its output."""
    return stable_dir(spark, job, hashlib.sha1(root.encode()).hexdigest()[:16])


def clean_inventory_lines(spark: SparkSession, root: str) -> DataFrame:
    """The usable inventory lines as a clean table; rejected lines go to a quarantine beside it."""
    c = Catalog(spark, root)
    out = _folder_of_source(spark, "clean_inventory_lines", root)
    return clean_lines.clean_inventory_lines(c.inventory_parts, c.inventories, c.parts, out)


def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine raw tables into typed tables plus a quarantine."""
    c = Catalog(spark, root)
    out = _folder_of_source(spark, "catalog_ingest", root)
    return ingest.catalog_ingest(spark, {t: c.table(t) for t in ingest.INGESTED}, out)


def set_clusters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    c = Catalog(spark, root)
    return learn.set_clusters(c.build_sets, c.inventories, c.inventory_parts, k)


def root_theme_from_parts(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    roots = theme_roots(c.themes).withColumnRenamed("id", "theme_id")
    predictions, _ = learn.root_theme_from_parts(c.build_sets, roots, c.inventories, c.inventory_parts)
    return predictions


def release_year_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated years for the sets whose year is missing."""
    c = Catalog(spark, root)
    return learn.release_year_from_parts(c.build_sets, c.inventories, c.inventory_parts)


def archive_roots_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """The likely top-level theme of archive sets that are filed under none."""
    c = Catalog(spark, root)
    roots = theme_roots(c.themes).withColumnRenamed("id", "theme_id")
    return learn.predict_roots(c.archive_sets, c.archive_set_parts.select("set_num", "part_num"), roots)[0]


def archive_years_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated release years of the archive sets without one."""
    c = Catalog(spark, root)
    return learn.estimate_years(c.archive_sets, c.archive_set_parts.select("set_num", "part_num", "color_id").distinct())
