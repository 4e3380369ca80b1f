"""Spreadsheet workbooks (Office Open XML) as a Spark source and sink.

A workbook is a zip of XML parts and cannot be split, so parallelism is across
files: writing groups rows by a chosen key and each task writes one workbook;
reading loads every file of a folder with the ``binaryFile`` source and decodes
them in ``mapInPandas``. Only cell values are handled (shared strings, inline
strings, numbers, booleans, omitted cells); styles and formulas are not.

Files go through ``pyarrow.fs`` so the same code writes to a local folder or to
any filesystem URI pyarrow understands.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Characters that XML forbids or changes are written as _xHHHH_, and so is the
# underscore of text that already looks like that.
_UNSAFE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _text_xml(s: str) -> str:
    safe = _UNSAFE.sub(lambda m: f"_x{ord(m.group()):04X}_", s)
    return f'<t xml:space="preserve">{escape(safe)}</t>'


def _plain(s: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), s)


def workbook_bytes(header: list[str], rows: list[list], inline_text: bool = False, extra_sheet: bool = True) -> bytes:
    """Encode rows as a workbook. Text goes to the shared-string table unless
    ``inline_text``; numbers are numeric cells; ``None`` cells are omitted."""
    shared: list[str] = []
    index: dict[str, int] = {}

    def cell(ref: str, v) -> str:
        if v is None or (isinstance(v, float) and v != v):
            return ""
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        s = str(v)
        if inline_text:
            return f'<c r="{ref}" t="inlineStr"><is>{_text_xml(s)}</is></c>'
        if s not in index:
            index[s] = len(shared)
            shared.append(s)
        return f'<c r="{ref}" t="s"><v>{index[s]}</v></c>'

    sheet_rows = []
    for r, values in enumerate([header, *rows], start=1):
        cells = "".join(cell(f"{_col_letters(c)}{r}", v) for c, v in enumerate(values))
        sheet_rows.append(f'<row r="{r}">{cells}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<worksheet xmlns="{_NS["m"]}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    )
    sst = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<sst xmlns="{_NS["m"]}" count="{len(shared)}" uniqueCount="{len(shared)}">'
        + "".join(f"<si>{_text_xml(s)}</si>" for s in shared)
        + "</sst>"
    )
    notes = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<worksheet xmlns="{_NS["m"]}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c>'
        "</row></sheetData></worksheet>"
    )
    sheets = [("Feed", "sheet1.xml", sheet)] + ([("Notes", "sheet2.xml", notes)] if extra_sheet else [])
    content_types = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        + "".join(
            f'<Override PartName="/xl/worksheets/{f}" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for _, f, _ in sheets
        )
        + '<Override PartName="/xl/sharedStrings.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>'
        "</Types>"
    )
    root_rels = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<Relationships xmlns="{_NS["pr"]}">'
        '<Relationship Id="rId1" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
        'Target="xl/workbook.xml"/></Relationships>'
    )
    workbook = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>'
        + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _, _) in enumerate(sheets))
        + "</sheets></workbook>"
    )
    wb_rels = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<Relationships xmlns="{_NS["pr"]}">'
        + "".join(
            f'<Relationship Id="rId{i + 1}" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/{f}"/>'
            for i, (_, f, _) in enumerate(sheets)
        )
        + f'<Relationship Id="rId{len(sheets) + 1}" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" '
        'Target="sharedStrings.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", content_types)
        z.writestr("_rels/.rels", root_rels)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", wb_rels)
        z.writestr("xl/sharedStrings.xml", sst)
        for _, f, body in sheets:
            z.writestr(f"xl/worksheets/{f}", body)
    return buf.getvalue()


def _si_text(si: ET.Element) -> str:
    return "".join(_plain(t.text or "") for t in si.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(data: bytes) -> tuple[list[str], list[dict[int, object]]]:
    """Decode the first sheet of a workbook: header texts and data rows (column index -> value)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_si_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(z.read(sheet_path))
    rows: list[dict[int, object]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, object] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _col_index(ref) if ref else pos
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s":
                values[idx] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[idx] = _si_text(c.find("m:is", _NS))
            elif kind == "str":
                values[idx] = v.text if v is not None else None
            elif kind == "b":
                values[idx] = v is not None and v.text == "1"
            elif v is not None and v.text is not None:
                num = float(v.text)
                values[idx] = int(num) if num.is_integer() else num
        rows.append(values)
    if not rows:
        return [], []
    header = [str(rows[0].get(i, "")) for i in range(max(rows[0].keys(), default=-1) + 1)]
    return header, rows[1:]


def _cast(v, dtype: T.DataType):
    if v is None:
        return None
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(v)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(v)
    if isinstance(dtype, T.BooleanType):
        return bool(v)
    return v if isinstance(v, str) else (str(int(v)) if isinstance(v, float) and v.is_integer() else str(v))


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Every data row of the first sheet of every workbook under ``path``.

    Columns are matched to ``schema`` by the header row; a missing column or an
    omitted cell is NULL.
    """
    fields = [(f.name, f.dataType) for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for content in pdf["content"]:
                header, rows = first_sheet_rows(bytes(content))
                pos = {h: i for i, h in enumerate(header)}
                for r in rows:
                    out.append([_cast(r.get(pos[n]) if n in pos else None, t) for n, t in fields])
            frame = pd.DataFrame(out, columns=[n for n, _ in fields], dtype=object)
            yield frame

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(decode, schema)


def write_workbooks(df: DataFrame, path: str, split_by: str) -> DataFrame:
    """Write one workbook per value of ``split_by`` into the folder ``path``.

    Each group is encoded and written by one task. Returns a small DataFrame
    of ``file, rows`` (lazy: run an action to write).
    """
    header = df.columns
    dtypes = dict(df.dtypes)

    def write_group(key, pdf: pd.DataFrame) -> pd.DataFrame:
        from brickyard.sources.storage import filesystem as open_filesystem

        value = key[0]
        name = f"{split_by}={'null' if value is None else value}.xlsx"
        rows = []
        for rec in pdf[header].itertuples(index=False):
            row = []
            for c, v in zip(header, rec):
                if v is None or (isinstance(v, float) and v != v):
                    row.append(None)
                elif dtypes[c] in ("int", "bigint", "smallint"):
                    row.append(int(v))
                elif dtypes[c] in ("double", "float"):
                    row.append(float(v))
                else:
                    row.append(str(v))
            rows.append(row)
        # alternate text encodings across files so both kinds are exercised
        inline = zlib.crc32(name.encode()) % 2 == 1
        data = workbook_bytes(header, rows, inline_text=inline)
        filesystem, base = open_filesystem(path)
        filesystem.create_dir(base, recursive=True)
        with filesystem.open_output_stream(f"{base}/{name}") as out:
            out.write(data)
        return pd.DataFrame({"file": [name], "rows": [len(rows)]})

    return df.groupBy(split_by).applyInPandas(write_group, "file string, rows long")
