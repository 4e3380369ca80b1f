"""Staging a result the way a typed session table is filled: by position, with
declared types, failing on text that does not fit, optionally as a temp view.

Staging is lazy; callers that need a snapshot write the staged frame out
(see the staging reports in :mod:`brickyard.plans.catalog_queries`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import fail_if_longer


def stage(df: DataFrame, schema: T.StructType, max_text: int | None = 255, view: str | None = None) -> DataFrame:
    """Cast ``df``'s columns by position to ``schema``; text longer than ``max_text`` fails the job."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"staging {len(df.columns)} columns into a table of {len(schema.fields)}")
    cols = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(src).cast(field.dataType)
        if max_text is not None and isinstance(field.dataType, T.StringType):
            c = fail_if_longer(c, max_text, field.name)
        cols.append(c.alias(field.name))
    staged = df.select(*cols)
    if view:
        staged.createOrReplaceTempView(view)
    return staged


THEME_PAIRS = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("ParentID", "ParentTheme", "SubTheme", "SubThemeID")]
)
INVENTORY_LINES = T.StructType(
    [
        T.StructField("id", T.DecimalType(18, 0)),
        T.StructField("set_num", T.StringType()),
        T.StructField("part_num", T.StringType()),
        T.StructField("quantity", T.DecimalType(18, 0)),
        T.StructField("color_id", T.StringType()),
    ]
)
