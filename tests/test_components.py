from __future__ import annotations

import random

from brickyard.operators.components import connected_components


def union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {x: find(x) for x in root}


def components(spark, edges):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u int, v int")).collect()}


def test_four_links_are_one_family(spark):
    assert set(components(spark, [(4, 3), (4, 5), (5, 2), (0, 3)]).values()) == {0}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    # disjoint ranges of ids put several random graphs into one run
    edges = [
        (base + rng.randrange(n), base + rng.randrange(n))
        for base, n, m in [(0, 8, 6), (100, 30, 25), (200, 60, 55), (300, 40, 80)]
        for _ in range(m)
    ]
    edges += [(1000 + i, 1001 + i) for i in range(50)]  # a chain
    assert components(spark, edges) == union_find(edges)


def test_no_edges_and_self_loops(spark):
    assert components(spark, []) == {}
    assert components(spark, [(7, 7), (None, 3)]) == {7: 7, 3: 3}
