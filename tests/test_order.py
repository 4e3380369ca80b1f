"""Reports that promise an order return their rows in exactly that order."""

from __future__ import annotations

import pytest

from brickyard.plans import catalog_queries as Q
from brickyard.plans import reference_sql
from brickyard.plans.compare import duckdb_rows

from .conftest import table_folder

ORDERED = [
    "releases_by_year", "years_by_releases", "peak_release_years", "sets_per_theme", "average_parts_per_theme", "set_inventory_index",
    "part_frequency", "named_part_frequency", "most_used_parts", "part_usage_distribution", "preview_rows",
]


def test_bill_of_materials_ordered_by_inventory(spark):
    """Each inventory belongs to one set, so the set numbers must follow inventory order."""
    root = table_folder("odd")
    got = [r.set_num for r in Q.bill_of_materials(spark, root).collect()]
    _, want = duckdb_rows(root, reference_sql("bill_of_materials"))
    assert got == [r[0] for r in want]


def test_inventory_lines_ordered_by_set_number(spark):
    got = [r.set_num for r in Q.inventory_lines(spark, table_folder("odd")).collect()]
    assert got == sorted(got) and len(set(got)) > 10
