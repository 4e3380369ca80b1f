"""What part lists held over time: periods of validity and the state at given dates.

Both reports work per list, part and color, so the busiest list is spread over
as many tasks as it has parts. Arrival order never matters: a change counts
from its ``changed_at`` on.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .holdings import KEY, split_changes

MONTH_STARTS = [date(2024, m, 1) for m in range(2, 13)] + [date(2025, 1, 1)]


def list_holdings_history(changes: DataFrame) -> DataFrame:
    """One row for each unbroken stretch of time in which a list held a part in a color.

    Of several changes at one instant the one with the largest ``change_id``
    counts. A change that repeats the current quantity neither ends a stretch nor
    starts one; a stretch that nothing ended has a NULL ``valid_to``.
    """
    valid, _ = split_changes(changes)
    # also removes repeated deliveries, before anything is sorted
    at_once = valid.groupBy(*KEY, "changed_at").agg(F.max(F.struct("change_id", "quantity")).alias("last"))
    order = Window.partitionBy(*KEY).orderBy("changed_at")
    steps = (
        at_once.select(*KEY, "changed_at", F.greatest("last.quantity", F.lit(0)).alias("quantity"))
        .withColumn("before", F.lag("quantity", 1, 0).over(order))
        .filter(F.col("quantity") != F.col("before"))
        .withColumn("valid_to", F.lead("changed_at").over(order))
    )
    return steps.filter(F.col("quantity") > 0).select(*KEY, "quantity", F.col("changed_at").alias("valid_from"), "valid_to")


def list_holdings_at_dates(changes: DataFrame, dates: list[date] = MONTH_STARTS) -> DataFrame:
    """What every list held at 00:00 UTC of each given date.

    The dates cut time into bins. A key's last change in each bin is found by an
    aggregation that Spark starts before the shuffle, so of all edits at most one
    row a key and bin is sorted; it then holds for the dates up to the next such row.
    """
    days = sorted(set(dates))
    schema = "as_of date, list_id bigint, part_num string, color_id int, quantity int"
    if not days:
        return changes.sparkSession.createDataFrame([], schema)
    day = F.array(*[F.lit(d) for d in days])
    midnight = F.array(*[F.lit((d - date(1970, 1, 1)).days * 86_400_000_000) for d in days])
    valid, _ = split_changes(changes)
    # the number of dates that lie before a change is the place of the first date it can count for
    place = F.size(F.filter(midnight, lambda m: m < F.unix_micros("changed_at")))
    binned = valid.withColumn("place", place).filter(F.col("place") < len(days))
    last = binned.groupBy(*KEY, "place").agg(F.max(F.struct("changed_at", "change_id", "quantity")).alias("last"))
    until = F.lead("place", 1, len(days)).over(Window.partitionBy(*KEY).orderBy("place"))
    return (
        last.select(*KEY, F.col("last.quantity").alias("quantity"), "place", until.alias("until"))
        .filter(F.col("quantity") > 0)
        .select(F.explode(F.slice(day, F.col("place") + 1, F.col("until") - F.col("place"))).alias("as_of"), *KEY, "quantity")
    )
