"""Clusters of vectors around centroids, in exact integers.

Components are scaled and rounded down to integers, so distances, sums and
centroids are exact and do not depend on how the rows are spread over tasks.

The distances of each vector to some fixed pivots (the first centroids) are
stored once, beside the vector. In every round the difference between a
vector's and a centroid's distance to a pivot is a lower bound of the distance
between the two. The exact distance is only computed for centroids whose
bound does not exceed the best distance found so far.

Each round is one pass over the stored table. Tasks return a count and a sum
for each centroid, never rows.

Left out are vectors that are null, have another number of components, or
have components that are null, not finite or beyond +-2**26 once scaled
(their squared distances could exceed 64 bits). Rows that repeat an id are
vectors of their own; rows without an id are clustered, but never start a
centroid unless nothing else is left. With fewer vectors than clusters, each vector
starts one. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm.tables import read
from reviewgate.session import materialized

COMPONENTS, CLUSTERS, ROUNDS, SCALE, SEED = 64, 8, 10, 1024, 3
LARGEST = 1 << 26


def _usable(vector: Column, components: int, scale: int) -> Column:
    near = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == components) & near, F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    return np.stack([np.sqrt(_squared(vectors, p).astype(float)) for p in pivots], axis=1)


def nearest(vectors: np.ndarray, stored: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector the number of the nearest centroid (the smaller one of
    ties) and its squared distance; also how many exact distances that took.

    ``stored`` holds the distances of the vectors to the pivots.
    """
    bounds = np.zeros((len(vectors), len(centroids)))
    for own, other in zip(stored.T, to_pivots(centroids, pivots).T):
        apart = np.abs(own[:, None] - other) - 1e-9 * (own[:, None] + other)  # room for rounding
        np.maximum(bounds, apart, out=bounds)
    bounds = bounds ** 2 * (1 - 1e-9)
    cluster = bounds.argmin(axis=1)
    best, exact = np.zeros(len(vectors), np.int64), len(vectors)
    for c in range(len(centroids)):
        first = cluster == c
        best[first] = _squared(vectors[first], centroids[c])
    tried = cluster.copy()
    for c in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, c] <= best) & (tried != c))
        distance = _squared(vectors[rows], centroids[c])
        closer = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = distance[closer], c
        exact += len(rows)
    return cluster, best, exact


def _prepared(pivots: np.ndarray, width: int, scale: int):
    """For batches of (id, vector): the id, the integers and the distances to the pivots."""
    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(_matrix(batch.column(1), width).astype(float) * scale).astype(np.int32)
            lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
                     for x in (whole, to_pivots(whole, pivots))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["id", "vector", "stored"])

    return prepared


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """For batches of (vector, stored): rows of (cluster, component, total) for the
    whole task; component -1 is the number of vectors."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        total = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), width)
            cluster, _, _ = nearest(vectors, _matrix(batch.column(1), len(pivots)), centroids, pivots)
            for c in range(k):
                own = vectors[cluster == c]
                total[c] += [len(own), *own.sum(axis=0, dtype=np.int64)]
        c, component = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (c, component - 1, total)], names=["cluster", "component", "total"])

    return sums


def _nearest_rows(centroids: np.ndarray, pivots: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, best, _ = nearest(_matrix(batch.column(1), centroids.shape[1]), _matrix(batch.column(2), len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(best)], names=["id", "cluster", "distance"])

    return rows


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """For each usable vector its id, ``cluster`` and squared ``distance`` to
    the centroid; and the centroids.

    The vectors with the smallest SHA-256 of ``<seed>:<id>`` start the
    centroids. In each round every vector goes to the nearest centroid, and each
    centroid that has vectors moves to their mean, rounded down.
    """
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = usable.where(_usable(F.col("vector"), components, scale))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).collect()
    kind = usable.schema["id"].dataType.simpleString()
    if not first:
        return usable.sparkSession.createDataFrame([], f"`{id_column}` {kind}, cluster int, distance bigint"), []
    centroids = np.floor(np.array([r.vector for r in first], float) * scale).astype(np.int64)
    pivots = centroids

    table = materialized(usable.mapInArrow(_prepared(pivots, components, scale), f"id {kind}, vector array<int>, stored array<double>"))
    for _ in range(rounds):
        parts = table.select("vector", "stored").mapInArrow(_sums(centroids, pivots), "cluster bigint, component bigint, total bigint")
        totals = parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")))
        found = {(r[0], r[1]): int(r[2]) for r in totals.collect()}
        moved = centroids.copy()
        for c in range(len(centroids)):
            if found[c, -1]:
                moved[c] = [found[c, i] // found[c, -1] for i in range(components)]
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    rows = table.mapInArrow(_nearest_rows(centroids, pivots), f"id {kind}, cluster int, distance bigint")
    return rows.withColumnRenamed("id", id_column), centroids.tolist()


def run_centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector, with the summed distances and a digest of its centroid."""
    rows, centroids = cluster_vectors(read(spark, folder, "embeddings"))
    rows = materialized(rows)
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = [(c, inertia.get(c, 0), sum(inertia.values()), d) for c, d in enumerate(digests)]
    named = spark.createDataFrame(of_cluster, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
