"""A quick look at a table: its first rows in a stated order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def preview(df: DataFrame, order_by: list[str | Column], n: int | None = 5) -> DataFrame:
    """The first ``n`` rows ordered by ``order_by``; every row, in order, when ``n`` is None.

    With a limit, Spark keeps only the top ``n`` per partition before merging
    (a take-ordered plan), so no full sort of the table happens.
    """
    ordered = df.orderBy(*order_by)
    return ordered if n is None else ordered.limit(n)
