"""Connected components of an edge list.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each round is a few joins and
aggregations over the edges, the number of rounds grows with the logarithm of
the component size, and a hub with many neighbours is handled by aggregation
rather than by one task walking it. Every round's edges are written to the
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import written


# Between steps an edge appears once and points from the larger node u to the smaller v.


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest of u's closed neighbourhood."""
    und = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = und.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        und.filter(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    linked = e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return linked.union(own).filter(F.col("u") != F.col("v")).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """``u, v``: every node that is not its component's smallest, with that smallest node.

    ``edges`` has the columns ``u`` and ``v`` of one comparable type. Direction,
    repeats and self-loops change nothing; edges with a NULL end are ignored.
    """
    e = (
        edges.filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    before = None
    while True:
        e = written(_small_star(_large_star(e)), "components")
        # a round changes nothing exactly when every node points straight at its root
        now = _fingerprint(e)
        if now == before:
            return e
        before = now


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edge list; a component is named by its smallest node."""
    roots = component_roots(edges)
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).filter(F.col("node").isNotNull()).distinct()
    return nodes.join(roots, nodes.node == roots.u, "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
