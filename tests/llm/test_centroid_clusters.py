"""Clusters against exact k-means in plain Python, and the search against looking at every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from brickyard.llm.centroid_clusters import CentroidIndex, cluster_vectors


@pytest.mark.parametrize("k", [1, 2, 37])
def test_search_finds_the_first_of_the_nearest(k):
    rng = np.random.default_rng(k)
    centroids = rng.integers(-3, 4, (k, 3))  # so few values that distances tie and centroids repeat
    vectors = rng.integers(-4, 5, (500, 3))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = CentroidIndex(centroids).nearest(vectors)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_clusters(vectors, k, rounds, seed):
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[p for p in points.values() if nearest(p)[1] == j] for j in range(k)]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


def test_clusters_match_plain_k_means(spark):
    rng = random.Random(5)
    vectors = {i: [rng.gauss(i % 4, 0.4) for _ in range(4)] for i in range(300)}
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [math.nan] * 4), (904, [math.inf] * 4), (905, [1e30] * 4)]
    table = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<double>").selectExpr("id", "v", "1 as cluster", "2 as point")
    got, centroids = cluster_vectors(table.repartition(5), "id", "v", k=6, rounds=3, dimensions=4, seed=9)
    assert ({r.id: (r.cluster, r.distance) for r in got.collect()}, centroids) == plain_clusters(vectors, 6, 3, 9)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5]), (1, [0.5]), (None, [2.0])], "id int, v array<float>")
    got, centroids = cluster_vectors(table, "id", "v", k=9, dimensions=1)
    assert len(centroids) == 3 and sorted((str(r.id), r.cluster, r.distance) for r in got.collect()) == [("1", 0, 0), ("1", 0, 0), ("None", 2, 0)]
    got, centroids = cluster_vectors(table.limit(0), "id", "v")
    assert centroids == [] and got.collect() == []
