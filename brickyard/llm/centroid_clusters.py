"""Clustering vectors around centroids, with Orchard's search for the nearest one.

Vectors are rounded to integers first, so distances and means are exact and
every run gives the same clusters, however Spark deals the vectors out.

In each round the centroids (a few dozen vectors) go to the tasks, and each
task returns one sum a cluster. The vectors themselves are written once and
never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import written
from .texts import read_table

N_CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
#: The largest rounded component: up to it, all squared distances fit 64 bits.
MAX_COMPONENT = 2**25
#: Vectors that are searched for at once.
BATCH = 20_000


class CentroidIndex:
    """Finds nearest centroids by Orchard's method.

    Each centroid has a list of all centroids, nearest first. A search walks
    the list of the nearest centroid found so far and changes to another one's
    list when that is nearer. It ends where the list's centroids are more than
    twice as far from the current one as the vector is: by the triangle
    inequality none of them can be nearer, or as near.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; of equally near ones the first."""
        n, k = len(vectors), len(self.centroids)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        active = np.arange(n)
        while len(active):
            current, at = best[active], place[active]
            # squared distances, so twice as far is four times as much
            on = (at < k) & (self.apart[current, np.minimum(at, k - 1)] <= 4 * distance[active])
            active, current, at = active[on], current[on], at[on]
            place[active] += 1
            other = self.order[current, at]
            new = ~visited[active, other]
            who, other = active[new], other[new]
            visited[who, other] = True
            found = ((vectors[who] - self.centroids[other]) ** 2).sum(axis=1)
            nearer = (found < distance[who]) | ((found == distance[who]) & (other < best[who]))
            who, other = who[nearer], other[nearer]
            best[who], distance[who], place[who] = other, found[nearer], 0
        return best, distance


def _rounded(vectors: DataFrame, id_column: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``id, point``: the usable vectors as 32-bit integers, one after the other in binary."""
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    # a component that is NULL, NaN or infinite fails the comparison or is NULL itself
    usable = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MAX_COMPONENT, F.lit(False)))
    kept = vectors.filter((F.size(vector) == dimensions) & usable).select(F.col(id_column).alias("id"), values.alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(-1, dimensions)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p.tobytes() for p in points], pa.binary())], ["id", "point"])

    return kept.mapInArrow(pack, f"id {dict(kept.dtypes)['id']}, point binary")


def _points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("point").to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield batch.slice(start, BATCH)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of the vectors nearest to it; one without vectors stays."""
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums, counts = CentroidIndex(centroids), np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in _slices(batches):
            vectors = _points(batch, dimensions)
            cluster, _ = index.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            sums[present] += np.add.reduceat(vectors[order], first)
            counts += np.bincount(cluster, minlength=k)
        rows = [np.arange(k), counts]
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    partial = points.select("point").mapInArrow(add, "cluster long, n long, sums array<long>").filter("n > 0")
    total = partial.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum"))
    centroids = centroids.copy()
    for row in total.collect():  # one number for each centroid and dimension
        centroids[row.cluster, row.pos] = row.sum // row.n
    return centroids


def cluster_vectors(
    vectors: DataFrame,
    id_column: str,
    vector: str,
    k: int = N_CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, list[list[int]]]:
    """``(assigned, centroids)``: each usable vector's id, ``cluster`` and squared ``distance``, and the final centroids.

    Components are multiplied by ``scale`` and floored. A vector is usable if
    it has ``dimensions`` components, none NULL, NaN, infinite or beyond
    ``MAX_COMPONENT`` after scaling; others are left out. The first centroids
    are the ``k`` vectors with the smallest SHA-256 of ``seed:id``, or all if
    there are fewer. Repeated rows count as often as they come. Without usable
    vectors there are no centroids and no rows.
    """
    points = written(_rounded(vectors, id_column, vector, dimensions, scale), "vectors")
    hashed = points.withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    first = hashed.orderBy(F.col("hash").asc_nulls_last(), "point").limit(k).collect()
    if not first:
        return points.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.array([np.frombuffer(r.point, "<i4") for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CentroidIndex(centroids)
        for batch in _slices(batches):
            cluster, distance = index.nearest(_points(batch, dimensions))
            columns = [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "cluster", "distance"])

    assigned = points.mapInArrow(assign, f"`{id_column}` {dict(points.dtypes)['id']}, cluster int, distance long")
    return written(assigned, "vector-clusters"), centroids.tolist()


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and distance, with the spread of its cluster and of all."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia")).first()[0] or 0
    clusters = F.broadcast(spread.join(named, "cluster"))  # a row for each centroid
    return assigned.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )
