"""Runnable catalog reports: each function takes ``(spark, root)``, where
``root`` is the folder holding the catalog's Parquet tables, and returns a
DataFrame. Jobs that must leave files behind write them under the session's
shared work folder (see :mod:`brickyard.sources.storage`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..operators import hierarchy, inventory, parts, quality, releases, set_documents, turning_points
from ..sources import files
from ..sources.catalog import SCHEMAS, Catalog
from ..sources.storage import fresh_dir

CATALOG_TABLES = [
    "themes", "colors", "part_categories", "parts", "build_sets", "inventories", "inventory_parts",
    "inventory_sets", "part_relationships", "part_list_changes",
]


# --- whole tables, as read with their declared types ---------------------------------------------


def scan_sets(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).build_sets


def scan_themes(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).themes


def scan_inventories(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).inventories


def scan_parts(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).parts


# --- releases and themes -------------------------------------------------------------------------


def releases_by_year(spark: SparkSession, root: str) -> DataFrame:
    return releases.releases_by_year(Catalog(spark, root).build_sets)


def years_by_releases(spark: SparkSession, root: str) -> DataFrame:
    return releases.years_by_releases(Catalog(spark, root).build_sets)


def peak_release_years(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return releases.peak_release_years(Catalog(spark, root).build_sets, k)


def sets_with_themes(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return releases.sets_with_themes(c.build_sets, c.themes)


def sets_per_theme(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return releases.sets_per_theme(c.build_sets, c.themes)


def sets_in_theme(spark: SparkSession, root: str, pattern: str = "%Harbor%") -> DataFrame:
    c = Catalog(spark, root)
    return releases.sets_in_theme(c.build_sets, c.themes, pattern)


def average_parts_per_theme(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return releases.average_parts_per_theme(c.build_sets, c.themes)


def theme_set_sizes(spark: SparkSession, root: str, pattern: str = "%Patrol%") -> DataFrame:
    c = Catalog(spark, root)
    return releases.theme_set_sizes(c.build_sets, c.themes, pattern)


def theme_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.theme_cardinality(Catalog(spark, root).themes)


def root_themes(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.root_themes(Catalog(spark, root).themes)


def sets_under_parent(spark: SparkSession, root: str, parent: str = "Harbor") -> DataFrame:
    c = Catalog(spark, root)
    return releases.sets_under_parent(c.build_sets, c.themes, parent)


def theme_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every theme beside each of its direct child themes."""
    return hierarchy.theme_pairs(Catalog(spark, root).themes)


def inventory_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every inventory line beside its set number, ordered by set number."""
    c = Catalog(spark, root)
    return inventory.inventory_lines(c.inventories, c.inventory_parts)


def theme_pairs_stage(spark: SparkSession, root: str) -> DataFrame:
    """Stage the theme pairs as a written table and return the staged rows."""
    staged = hierarchy.stage_theme_pairs(Catalog(spark, root).themes)
    out = fresh_dir(spark, "theme_pairs_stage")
    files.write_parquet(staged, out)
    return files.read_parquet(spark, out)


def sets_per_root_theme(spark: SparkSession, root: str, max_depth: int = 20) -> DataFrame:
    c = Catalog(spark, root)
    return hierarchy.sets_per_root_theme(c.build_sets, c.themes, max_depth)


def theme_paths(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.theme_paths(Catalog(spark, root).themes)


def theme_subtree_rollup(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return hierarchy.theme_subtree_rollup(c.themes, c.build_sets)


def release_rollup(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return releases.release_rollup(c.build_sets, c.themes)


def theme_activity_span(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return releases.theme_activity_span(c.build_sets, c.themes)


def release_growth(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_growth(Catalog(spark, root).build_sets)


def rolling_release_average(spark: SparkSession, root: str) -> DataFrame:
    return releases.rolling_release_average(Catalog(spark, root).build_sets)


def set_size_median_by_year(spark: SparkSession, root: str) -> DataFrame:
    return releases.set_size_median_by_year(Catalog(spark, root).build_sets)


def top_sets_per_theme(spark: SparkSession, root: str) -> DataFrame:
    return releases.top_sets_per_theme(Catalog(spark, root).build_sets)


def set_variants(spark: SparkSession, root: str) -> DataFrame:
    return releases.set_variants(Catalog(spark, root).build_sets)


def duplicate_name_groups(spark: SparkSession, root: str) -> DataFrame:
    return releases.duplicate_name_groups(Catalog(spark, root).build_sets)


def releases_by_parent_theme(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return releases.releases_by_parent_theme(c.build_sets, c.themes)


def release_points(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_points(releases_by_parent_theme(spark, root))


def release_series(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_series(releases_by_parent_theme(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int | None = 5) -> DataFrame:
    """The first ``n`` sets by set number (all rows when ``n`` is None)."""
    from ..operators.preview import preview

    return preview(Catalog(spark, root).build_sets, ["set_num"], n)


FEED_STRUCT = StructType(
    [StructField("year", IntegerType()), StructField("ParentTheme", StringType()), StructField("SetsReleased", LongType())]
)


def release_feed_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-year parent-theme feed as delimited text and read it back."""
    feed = releases_by_parent_theme(spark, root)
    out = fresh_dir(spark, "release_feed_export")
    files.export(feed, out, "csv")
    return files.read_export(spark, out, FEED_STRUCT, "csv")


def load_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed as one workbook per year, then decode the whole folder."""
    from ..sources.workbooks import read_workbooks, write_workbooks

    feed = releases_by_parent_theme(spark, root)
    out = fresh_dir(spark, "load_workbooks")
    write_workbooks(feed, out, "year").collect()
    return read_workbooks(spark, out, FEED_STRUCT)


def release_turning_points(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return turning_points.release_turning_points(c.build_sets, c.themes)


# --- inventories -----------------------------------------------------------------------------------


def sets_with_inventories(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return inventory.sets_with_inventories(c.build_sets, c.inventories)


def set_inventory_index(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return inventory.set_inventory_index(c.build_sets, c.inventories)


def bill_of_materials(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return inventory.bill_of_materials(c.build_sets, c.inventories, c.inventory_parts)


def set_documents_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per set, one to a line, and read the documents back."""
    c = Catalog(spark, root)
    documents = set_documents.set_documents(c.build_sets, c.themes, c.inventories, c.inventory_parts, c.parts, c.colors)
    out = fresh_dir(spark, "set_documents_export")
    files.export(documents, out, "json")
    return files.read_export(spark, out, documents.schema, "json")


def inventory_lines_stage(spark: SparkSession, root: str) -> DataFrame:
    """Stage the typed inventory lines as a written table and return the staged rows."""
    c = Catalog(spark, root)
    staged = inventory.stage_inventory_lines(c.inventories, c.inventory_parts)
    out = fresh_dir(spark, "inventory_lines_stage")
    files.write_parquet(staged, out)
    return files.read_parquet(spark, out)


def pieces_in_set(spark: SparkSession, root: str, name: str = "Harbor Patrol Boat") -> DataFrame:
    c = Catalog(spark, root)
    return inventory.pieces_in_set(c.build_sets, c.inventories, c.inventory_parts, name)


def pieces_in_all_sets(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return inventory.pieces_in_all_sets(c.build_sets, c.inventories, c.inventory_parts)


def reconcile_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return inventory.reconcile_piece_counts(c.build_sets, c.inventories, c.inventory_parts)


def latest_inventory_per_set(spark: SparkSession, root: str) -> DataFrame:
    return inventory.latest_inventory_per_set(Catalog(spark, root).inventories)


def piece_count_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return inventory.piece_count_discrepancies(c.build_sets, c.inventories, c.inventory_parts)


def inventory_version_diff(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return inventory.inventory_version_diff(c.inventories, c.inventory_parts)


def nested_set_explosion(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return inventory.nested_set_explosion(c.build_sets, c.inventories, c.inventory_parts, c.inventory_sets)


BOM_EXPORT_SCHEMA = StructType(
    [f for f in SCHEMAS["inventory_parts"].fields if f.name != "img_url"]
    + [StructField("set_num", StringType()), StructField("year", IntegerType())]
)


def bom_export_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Write the bill of materials split into one folder per release year, then read it back."""
    from ..operators.joins import set_lines

    c = Catalog(spark, root)
    bom = set_lines(
        c.build_sets, c.inventories, c.inventory_parts, ["set_num", "year"],
        ["part_num", "color_id", "quantity", "is_spare"],
    ).select("set_num", "year", "inventory_id", "part_num", "color_id", "quantity", "is_spare")
    out = fresh_dir(spark, "bom_export_by_year")
    # rebalance lets adaptive execution split a busy year over several files
    # and merge quiet years, instead of one task per year
    files.write_parquet(bom.hint("rebalance", "year"), out, partition_by=["year"])
    return files.read_parquet(spark, out, BOM_EXPORT_SCHEMA).select(
        "set_num", "year", "inventory_id", "part_num", "color_id", "quantity", "is_spare"
    )


# --- parts -----------------------------------------------------------------------------------------


def part_color_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return parts.part_color_cardinality(Catalog(spark, root).inventory_parts)


def part_frequency(spark: SparkSession, root: str) -> DataFrame:
    return parts.part_frequency(Catalog(spark, root).inventory_parts)


def named_part_frequency(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.named_part_frequency(c.inventory_parts, c.parts)


def most_used_parts(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    c = Catalog(spark, root)
    return parts.most_used_parts(c.inventory_parts, c.parts, k)


def lines_with_parts(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.lines_with_parts(c.inventory_parts, c.parts)


def part_usage_distribution(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.part_usage_distribution(c.inventory_parts, c.parts)


def parts_matching_name(spark: SparkSession, root: str, pattern: str = "%1 x 2%") -> DataFrame:
    c = Catalog(spark, root)
    return parts.parts_matching_name(c.parts, c.inventory_parts, pattern)


def unused_parts(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.unused_parts(c.parts, c.inventory_parts)


def part_category_usage(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.part_category_usage(c.inventory_parts, c.parts, c.part_categories)


def color_usage(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.color_usage(c.inventory_parts, c.inventories, c.colors)


def colors_per_year(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.colors_per_year(c.build_sets, c.inventories, c.inventory_parts)


def spare_parts_share(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.spare_parts_share(c.build_sets, c.inventories, c.inventory_parts)


def new_parts_per_year(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.new_parts_per_year(c.build_sets, c.inventories, c.inventory_parts)


def element_lifespan(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.element_lifespan(c.build_sets, c.inventories, c.inventory_parts)


def top_parts_per_root_theme(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return parts.top_parts_per_root_theme(c.build_sets, c.themes, c.inventories, c.inventory_parts)


def theme_color_palette(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    c = Catalog(spark, root)
    return parts.theme_color_palette(c.build_sets, c.themes, c.inventories, c.inventory_parts, c.colors, k)


# --- quality ---------------------------------------------------------------------------------------


def null_key_probe(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_key_probe(Catalog(spark, root).parts)


def part_keys_as_text(spark: SparkSession, root: str, length: int = 20) -> DataFrame:
    return quality.part_keys_as_text(Catalog(spark, root).parts, length)


def rewrite_part_keys(spark: SparkSession, root: str, length: int = 20) -> DataFrame:
    """Store parts with bounded keys in a new location and return the stored table."""
    rewritten = quality.rewrite_part_keys(Catalog(spark, root).parts, length)
    out = fresh_dir(spark, "rewrite_part_keys")
    files.write_parquet(rewritten, out)
    return files.read_parquet(spark, out, SCHEMAS["parts"])


def load_parts_csv(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip parts through delimited text and load it with the declared schema."""
    out = fresh_dir(spark, "load_parts_csv")
    files.write_csv(Catalog(spark, root).parts, out)
    return files.read_csv(spark, out, SCHEMAS["parts"])


def column_profile(spark: SparkSession, root: str, catalog: str = "main", schema: str = "default") -> DataFrame:
    c = Catalog(spark, root)
    return quality.column_profile({t: c.table(t) for t in CATALOG_TABLES}, catalog, schema)


def audit_key_column(spark: SparkSession, root: str, length: int = 20) -> DataFrame:
    return quality.audit_key_column(Catalog(spark, root).parts, "part_num", length)


def color_code_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.color_code_audit(Catalog(spark, root).colors)


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)
    return quality.referential_integrity_report({t: c.table(t) for t in CATALOG_TABLES})


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_lines_report(Catalog(spark, root).inventory_parts)
