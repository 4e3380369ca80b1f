"""Which sets a part list can build side by side, each piece used once.

A list takes its candidates in a fixed order and builds a set when its unused
pieces still cover it. Walking that order one set at a time would put a whole
list into one task. Instead all lists settle their candidates together, in
rounds of joins keyed by list, part and color:

* a set is built for certain when its pieces are covered even if every earlier
  undecided set of its list takes its share first;
* a set is skipped for certain when the pieces left by the sets already built
  do not cover it.

The first undecided set of a list always meets one of the two, so each round
makes progress on every list, and sets that compete for nothing are settled at
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import written
from .build import attainable_requirements, buildable_pairs, list_holdings

ELEMENT = ["list_id", "part_num", "color_id"]


def settle(needs: DataFrame, stock: DataFrame) -> DataFrame:
    """``list_id, set_num`` of the sets that are built.

    ``needs`` has a row per candidate and element, ``list_id, set_num,
    required_pieces, part_num, color_id, required``; ``stock`` has ``list_id,
    part_num, color_id, held``. Larger sets go first, then smaller set numbers.
    """
    earlier = Window.partitionBy(*ELEMENT).orderBy(F.col("required_pieces").desc(), "set_num")
    claimed = F.sum("required").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    built, open_needs = [], needs
    while True:
        judged = (
            open_needs.withColumn("claimed", claimed)
            .join(stock, ELEMENT, "left")
            .groupBy("list_id", "set_num")
            .agg(
                F.bool_and(F.coalesce(F.col("claimed") <= F.col("held"), F.lit(False))).alias("sure"),
                F.bool_or(F.coalesce(F.col("required") > F.col("held"), F.lit(True))).alias("lost"),
            )
        )
        judged = written(judged, "build-plan/judged")
        built.append(judged.filter("sure").select("list_id", "set_num"))
        waiting = judged.filter("not sure and not lost").select("list_id", "set_num")
        if waiting.isEmpty():
            break
        used = open_needs.join(built[-1], ["list_id", "set_num"]).groupBy(*ELEMENT).agg(F.sum("required").alias("used"))
        left = stock.join(used, ELEMENT, "left").select(*ELEMENT, (F.col("held") - F.coalesce("used", F.lit(0))).alias("held"))
        open_needs = written(open_needs.join(waiting, ["list_id", "set_num"]), "build-plan/needs")
        stock = written(left.join(open_needs.select(*ELEMENT).distinct(), ELEMENT, "left_semi"), "build-plan/stock")
    together = built[0]
    for more in built[1:]:
        together = together.union(more)
    return together


def collection_build_plan(changes: DataFrame, sets: DataFrame, inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Per list, the sets it builds in order, largest first, with the pieces each one leaves.

    Only a set that a list could build with all its pieces can ever come up, so
    the buildable sets are the candidates.
    """
    held = written(list_holdings(changes), "holdings")
    req = written(attainable_requirements(sets, inventories, lines, held), "requirements")
    candidates = written(buildable_pairs(req, held), "buildable")
    needs = candidates.join(req, "set_num").select("list_id", "set_num", "required_pieces", "part_num", "color_id", "required")
    built = settle(written(needs, "build-plan/needs"), held).join(candidates, ["list_id", "set_num"])
    order = Window.partitionBy("list_id").orderBy(F.col("required_pieces").desc(), "set_num")
    pieces = held.groupBy("list_id").agg(F.sum("held").alias("pieces"))
    used = F.sum("required_pieces").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        built.withColumns({"step": F.row_number().over(order), "used": used})
        .join(pieces, "list_id")
        .select("list_id", "step", "set_num", "required_pieces", (F.col("pieces") - F.col("used")).alias("pieces_left"))
    )
