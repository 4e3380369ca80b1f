"""Reports without reference SQL files, checked against values computed here."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from brickyard.plans import catalog_queries as Q
from brickyard.sources.catalog import SCHEMAS, table_path

from .conftest import table_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_column_profile_counts_rows_and_nulls(spark, folder):
    root = table_folder(folder)
    got = {(r.TABLE_NAME, r.COLUMN_NAME): r for r in Q.column_profile(spark, root).collect()}
    con = duckdb.connect()
    expected_types = {"int": "int", "bigint": "bigint", "string": "string", "timestamp": "timestamp"}
    assert len(Q.CATALOG_TABLES) == 10
    for table, schema in ((t, SCHEMAS[t]) for t in Q.CATALOG_TABLES):
        path = table_path(root, table)
        total = con.execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchone()[0]
        for field in schema.fields:
            nulls = con.execute(f"SELECT count(*) FROM read_parquet('{path}') WHERE {field.name} IS NULL").fetchone()[0]
            r = got[(table, field.name)]
            assert (r.TABLE_CATALOG, r.TABLE_SCHEMA) == ("main", "default")
            assert r.DATA_TYPE == expected_types[field.dataType.simpleString()]
            assert r.ROW_COUNT == total and r.NULL_COUNT == nulls
    assert len(got) == sum(len(SCHEMAS[t].fields) for t in Q.CATALOG_TABLES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_name_groups_against_python_folding(spark, folder):
    root = table_folder(folder)
    names = [r[0] for r in duckdb.connect().execute(
        f"SELECT name FROM read_parquet('{table_path(root, 'build_sets')}') WHERE name IS NOT NULL").fetchall()]
    spellings, sets = defaultdict(set), Counter()
    for n in names:
        k = " ".join(unicodedata.normalize("NFC", n).casefold().split())
        spellings[k].add(n)
        sets[k] += 1
    want = {k: (len(v), sets[k]) for k, v in spellings.items() if len(v) >= 2}
    got = {r.norm_name: (r.spellings, r.sets) for r in Q.duplicate_name_groups(spark, root).collect()}
    assert got == want
