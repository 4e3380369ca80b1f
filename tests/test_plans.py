"""Plan shape: pushdown, no cartesian products, Python only where intended."""

from __future__ import annotations

import re

import pytest

from brickyard.operators import affinity, clean_lines, inventory, parts, quality
from brickyard.plans import analysis_queries, catalog_queries
from brickyard.sources.catalog import Catalog

from .conftest import table_folder

# reports that run Python code in tasks on purpose (vectorised, Arrow batches)
PYTHON_ALLOWED = {"duplicate_name_groups", "approx_top_parts", "approx_similar_sets", "frequent_part_pairs", "load_workbooks"}

CHECKED = [
    (catalog_queries, n)
    for n in [
        "sets_per_theme", "average_parts_per_theme", "bill_of_materials", "reconcile_piece_counts",
        "named_part_frequency", "lines_with_parts", "colors_per_year", "element_lifespan", "piece_count_discrepancies",
        "inventory_version_diff", "top_parts_per_root_theme", "referential_integrity_report", "duplicate_name_groups",
        "sets_per_root_theme", "release_rollup", "color_usage",
    ]
] + [(analysis_queries, n) for n in ["approx_top_parts", "buildable_sets", "build_coverage_topk", "approx_distinct_parts_per_theme"]]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_no_cartesian_products_and_no_stray_python(spark, module, name):
    df = getattr(module, name)(spark, table_folder("sf0.001"))
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    if name not in PYTHON_ALLOWED:
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_scan_reads_only_needed_columns(spark):
    df = catalog_queries.releases_by_year(spark, table_folder("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<year:int>" in text


def test_filters_reach_the_scan(spark):
    df = catalog_queries.null_key_probe(spark, table_folder("sf0.001"))
    assert "PushedFilters: [IsNull(part_num)]" in plan_text(df)


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield Catalog(spark, table_folder("sf0.001"))
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def shuffle_keys(df) -> list[list[str]]:
    """The columns by which each shuffle of the plan deals out its rows."""
    found = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text(df))
    return [re.findall(r"(\w+)#", keys) for keys in found]


def test_nested_sets_move_lines_for_one_join_and_the_totals(large_tables):
    c = large_tables
    keys = shuffle_keys(inventory.nested_set_explosion(c.build_sets, c.inventories, c.inventory_parts, c.inventory_sets))
    assert len([k for k in keys if "part_num" in k]) == 1


def test_repeated_lines_are_counted_only_after_the_shuffle(large_tables):
    text = plan_text(quality.duplicate_lines_report(large_tables.inventory_parts))
    assert "HashAggregate" not in text[text.index("Exchange") :]


def test_only_recurring_lines_move_when_lines_are_cleaned(large_tables):
    c = large_tables
    assert ["inventory_id"] not in shuffle_keys(clean_lines.check_lines(c.inventory_parts, c.inventories, c.parts))


def test_parts_are_gathered_only_where_their_set_is(large_tables):
    c = large_tables
    text = plan_text(affinity.parts_of_sets(c.build_sets, c.inventories, c.inventory_parts))
    assert "Aggregate" not in text[text.index("Exchange") :]


def test_colors_are_summed_only_after_lines_are_dealt_out(large_tables):
    c = large_tables
    keys = shuffle_keys(parts.color_usage(c.inventory_parts, c.inventories, c.colors))
    assert ["inventory_id"] in keys and ["color_id", "inventory_id"] not in keys
