"""Compare a report with its reference SQL run in DuckDB (used by the tests)."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

from ..sources.catalog import SCHEMAS, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return int(v) if v == int(v) else float(v)
    return v


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def same_rows(a: list[tuple], b: list[tuple], ordered: bool = False) -> bool:
    na = [tuple(_norm(v) for v in r) for r in a]
    nb = [tuple(_norm(v) for v in r) for r in b]
    if ordered:
        return na == nb
    return Counter(na) == Counter(nb)


def diff_summary(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    na = Counter(tuple(_norm(v) for v in r) for r in a)
    nb = Counter(tuple(_norm(v) for v in r) for r in b)
    only_a = list((na - nb).elements())[:limit]
    only_b = list((nb - na).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only reference: {only_b}"
