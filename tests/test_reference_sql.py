"""Every report with reference SQL returns exactly the rows the SQL states (as a bag)."""

from __future__ import annotations

import pytest

from brickyard.plans import analysis_queries, catalog_queries, reference_sql, reference_sql_names, stream_queries
from brickyard.plans.compare import diff_summary, duckdb_rows, same_rows, spark_rows

from .conftest import table_folder

MODULES = [catalog_queries, stream_queries, analysis_queries]


def report(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    root = table_folder(folder)
    cols, got = spark_rows(report(name)(spark, root))
    ref_cols, want = duckdb_rows(root, reference_sql(name))
    assert cols == ref_cols
    assert same_rows(got, want), diff_summary(got, want)
