"""File round trips: delimited text, workbooks and partitioned exports."""

from __future__ import annotations

import os
import tempfile

import pytest

from brickyard.plans.compare import same_rows
from brickyard.sources.workbooks import first_sheet_rows, read_workbooks, workbook_bytes, write_workbooks


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_workbook_cells_decode_with_shared_and_inline_strings():
    header = ["year", "ParentTheme", "SetsReleased"]
    rows = [[2001, " Café ", 3], [2002, None, 4], [None, "x", None]]
    for inline in (False, True):
        h, got = first_sheet_rows(workbook_bytes(header, rows, inline_text=inline))
        assert h == header
        assert [[r.get(i) for i in range(3)] for r in got] == rows


def test_workbook_folder_round_trip(spark):
    schema = "year INT, ParentTheme STRING, SetsReleased BIGINT"
    df = spark.createDataFrame(
        [(2000, "Harbor", 3), (2000, " Space", 1), (2001, "Château", 2), (None, "Lost", 4), (2002, None, 5)], schema
    )
    out = os.path.join(fresh(), "books")
    written = write_workbooks(df, out, "year").collect()
    assert len(written) >= 2
    back = read_workbooks(spark, out, df.schema)
    assert same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])


def test_preview_orders_and_limits(spark):
    from brickyard.operators.preview import preview

    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    assert [r.k for r in preview(df, ["k"], 2).collect()] == ["a", "b"]
    assert [r.k for r in preview(df, ["k"], None).collect()] == ["a", "b", "c"]


# made-up texts that file formats tend to change
FRAGILE = ["\\N", "\\\\N", "\\", "a\r\nb", "\r", "c\rd\n", "\x01 \x1f", "_x000D_", "_x005F_x000D_", '""', "\ufffe", "", " ", None]


@pytest.mark.parametrize("inline", [False, True])
def test_workbook_keeps_fragile_text(inline):
    _, got = first_sheet_rows(workbook_bytes(["text"], [[t] for t in FRAGILE], inline_text=inline))
    assert [r.get(0) for r in got] == FRAGILE
