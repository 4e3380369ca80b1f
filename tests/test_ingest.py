"""What ingestion loads, what it rejects and why."""

from __future__ import annotations

import json

from brickyard.operators.ingest import INGESTED, catalog_ingest
from brickyard.sources.catalog import SCHEMAS

# Made-up rows, each with the reason for which it is rejected.
ROWS = {
    "parts": [(("007", "n", 1, None), None), (("7", "n", 1, None), None), ((None, "n", 1, None), "null_key"),
              (("x", "a", 1, None), "duplicate_key"), (("x", "b", 1, None), "duplicate_key")],
    "inventory_parts": [((1, "p", 1, 1, "f", None), None), ((1, "p", 1, 1, "f", None), None), ((None, "p", 1, 1, "f", None), "null_inventory_id"),
                        ((1, None, 1, 1, "f", None), "null_part_num"), ((1, "p", 1, None, "f", None), "null_quantity"),
                        ((1, "p", 1, 0, "f", None), "quantity_below_1")],
    "inventory_sets": [((1, "missing", 1), None), ((1, "s", 0), "quantity_below_1")],
    "part_relationships": [(("P", "a", "b"), None), (("P", None, "b"), "null_column")],
}


def test_every_row_is_loaded_or_quarantined_with_its_reason(spark, scratch_dir):
    tables = {t: spark.createDataFrame([r for r, _ in ROWS.get(t, [])], SCHEMAS[t]) for t in INGESTED}
    out = f"{scratch_dir}/ingest"
    for _ in range(2):  # a rerun replaces earlier output
        report = {r.table_name: tuple(r)[1:] for r in catalog_ingest(spark, tables, out).collect()}
        for name, df in tables.items():
            rows = ROWS.get(name, [])
            good = [r for r, why in rows if why is None]
            loaded = spark.read.parquet(f"{out}/tables/{name}")
            assert loaded.schema == df.schema and sorted(map(tuple, loaded.collect())) == sorted(good)
            assert report[name] == (len(rows), len(good), len(rows) - len(good))
        got = sorted((r.table_name, r.reason, r.row) for r in spark.read.parquet(f"{out}/quarantine").collect())
        want = [(t, why, dict(zip(SCHEMAS[t].names, r))) for t, rows in ROWS.items() for r, why in rows if why]
        as_json = lambda row: json.dumps({k: v for k, v in row.items() if v is not None}, separators=(",", ":"))
        assert got == sorted((t, why, as_json(row)) for t, why, row in want)
