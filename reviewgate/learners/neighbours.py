"""Exact k nearest neighbours by Euclidean distance.

Two plans, chosen by the measured size of the training side:

* broadcast: when the training matrix fits a fixed byte budget, it is
  broadcast once and each query partition computes its neighbours with
  NumPy in Arrow batches;
* streamed: otherwise training rows are packed into blocks and written once.
  Each task holds a bounded number of queries and reads all blocks one after the
  other, so neither copies of the tables nor candidates are shuffled.

In both plans a task keeps the k nearest rows so far, so its memory doesn't grow
with the rows that pass it. A matrix product in single precision, lowered by
its greatest rounding error, rules out rows that are too far. The
distances of all others are computed directly, so near ties are ordered
by the true distance and then by the lower training row_id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewgate.session import materialized

K = 5
# Training matrices up to this many bytes are broadcast.
BROADCAST_BYTES = 256 * 1024 * 1024
# About how many queries one task answers, and how few are worth a task.
TASK_QUERIES, FEWEST_TASK_QUERIES = 30_000, 500
# Queries and training rows compared at once, small enough for a processor's cache.
QUERY_TILE, TRAIN_TILE = 2048, 512
# Training rows that a query without neighbours starts with.
FIRST_TILE = 64
# Training rows that a broadcast hands over at once.
BLOCK_ROWS = 10_000
# Distances recomputed at once.
EXACT_ROWS = 50_000

PAIR_SCHEMA = T.StructType([
    T.StructField("query_row_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("train_row_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])


def _exact(q: np.ndarray, t: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    out = np.empty(len(rows))
    for start in range(0, len(rows), EXACT_ROWS):
        part = slice(start, start + EXACT_ROWS)
        diff = t[cols[part]] - q[rows[part]]
        out[part] = np.sqrt((diff * diff).sum(1))
    return out


class Nearest:
    """The k nearest of the training rows seen so far for some queries, ties to the lower id."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.norm = ids, x, (x * x).sum(1)
        self.distance, self.train_ids = np.full((len(x), k), np.inf), np.zeros((len(x), k), np.int64)

    def see(self, t_ids: np.ndarray, t: np.ndarray) -> None:
        t_norm = (t * t).sum(1)
        # Squares of larger values could leave the range of single precision.
        small = max(self.norm.max(initial=0), t_norm.max(initial=0)) < 1e30
        kind = np.float32 if small else np.float64
        error = 4 * (t.shape[1] + 8) * np.finfo(kind).eps
        low_t = np.column_stack([t, t_norm * (1 - error)]).astype(kind)
        space = np.empty(QUERY_TILE * TRAIN_TILE, kind)
        for first in range(0, len(self.x), QUERY_TILE):
            own = slice(first, first + QUERY_TILE)
            low_q = np.column_stack([-2 * self.x[own], np.ones(len(self.x[own]))]).astype(kind)
            start, size = 0, TRAIN_TILE if np.isfinite(self.distance[own, -1]).all() else FIRST_TILE
            while start < len(t):
                tile = slice(start, start + size)
                bound = self.distance[own, -1] ** 2 * (1 + error) - self.norm[own] * (1 - error)
                low = space[:len(low_q) * len(low_t[tile])].reshape(len(low_q), -1)
                near = np.matmul(low_q, low_t[tile].T, out=low) <= np.nextafter(bound.astype(kind), kind(np.inf))[:, None]
                some = np.flatnonzero(near.any(axis=1))
                if len(some):
                    rows, cols = np.nonzero(near[some])
                    self._keep(first + some, rows, t_ids[tile], t[tile], cols)
                start, size = start + size, min(2 * size, TRAIN_TILE)

    def _keep(self, queries: np.ndarray, owner: np.ndarray, t_ids: np.ndarray, t: np.ndarray, cols: np.ndarray) -> None:
        """Puts candidates, the training rows ``cols`` of ``queries[owner]``, in their place."""
        n, k = len(queries), self.distance.shape[1]
        distance = np.concatenate((self.distance[queries].ravel(), _exact(self.x, t, queries[owner], cols)))
        ids = np.concatenate((self.train_ids[queries].ravel(), t_ids[cols]))
        owner = np.concatenate((np.repeat(np.arange(n), k), owner))
        order = np.lexsort((ids, distance, owner))
        place = np.searchsorted(owner[order], np.arange(n))[:, None] + np.arange(k)
        self.distance[queries], self.train_ids[queries] = distance[order][place], ids[order][place]

    def pairs(self) -> pa.RecordBatch:
        """The neighbours in the layout of ``PAIR_SCHEMA``; fewer than k where there were fewer rows."""
        found = np.isfinite(self.distance)
        rank = np.broadcast_to(np.arange(1, found.shape[1] + 1, dtype=np.int32), found.shape)
        columns = (np.broadcast_to(self.ids[:, None], found.shape), rank, self.train_ids, self.distance)
        return pa.RecordBatch.from_arrays([pa.array(c[found]) for c in columns], names=PAIR_SCHEMA.names)


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of a batch with row_id and x."""
    values = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return batch.column("row_id").to_numpy(), values.reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 0))


def knn_join(queries: DataFrame, train: DataFrame, features: Sequence[str], k: int = K,
             broadcast_bytes: int = BROADCAST_BYTES, blocks: int | None = None) -> DataFrame:
    """query_row_id, rank (1..k), train_row_id, distance.

    ``queries`` and ``train`` hold row_id and the feature columns, already on
    the same scale. With ``blocks``, training rows are streamed from so many parts, whatever their size.
    """
    vec = F.array(*[F.col(f).cast("double") for f in features])
    q = queries.select("row_id", vec.alias("x"))
    t = train.select("row_id", vec.alias("x"))
    if blocks is None and t.count() * (len(features) + 1) * 8 <= broadcast_bytes:
        return _broadcast_plan(q, t, k)
    return _streamed_plan(q, t.repartition(blocks) if blocks else t, k)


def _tasks(q: DataFrame) -> int:
    """How many tasks share the queries: at least enough for all cores, if there is work for them."""
    n = q.count()
    return max(1, -(-n // TASK_QUERIES), min(2 * q.sparkSession.sparkContext.defaultParallelism, n // FEWEST_TASK_QUERIES))


def _broadcast_plan(q: DataFrame, t: DataFrame, k: int) -> DataFrame:
    parts = t.toArrow().to_batches(max_chunksize=BLOCK_ROWS)
    shared = q.sparkSession.sparkContext.broadcast([_rows(b) for b in parts])

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = Nearest(*_rows(batch), k)
            for t_ids, t_x in shared.value:
                nearest.see(t_ids, t_x)
            yield nearest.pairs()

    return q.repartition(_tasks(q), "row_id").mapInArrow(per_partition, PAIR_SCHEMA)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one row: its number in the partition, ids and matrix."""
    for number, batch in enumerate(batches):
        if batch.num_rows:
            ids, x = _rows(batch)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([ids.tobytes()], pa.binary()), pa.array([x.tobytes()], pa.binary())],
                                             names=["number", "ids", "x"])


def _streamed_plan(q: DataFrame, t: DataFrame, k: int) -> DataFrame:
    """Pairs each block of training rows with each block of queries. The training side is one
    partition, so that one task meets all blocks for its queries; it reads them one by one."""
    layout = "number bigint, ids binary, x binary"
    training = materialized(t.mapInArrow(_packed, layout)).select(F.col("ids").alias("t_ids"), F.col("x").alias("t_x"))
    asked = q.repartition(_tasks(q), "row_id").mapInArrow(_packed, layout)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Nearest] = {}
        for batch in batches:
            for i, number in enumerate(batch.column("number").to_pylist()):
                ids, x, t_ids, t_x = (np.frombuffer(batch.column(c)[i].as_buffer(), kind)
                                      for c, kind in (("ids", np.int64), ("x", float), ("t_ids", np.int64), ("t_x", float)))
                if number not in found:
                    found[number] = Nearest(ids.copy(), x.reshape(len(ids), -1).copy(), k)
                found[number].see(t_ids, t_x.reshape(len(t_ids), -1))
        for nearest in found.values():
            yield nearest.pairs()

    return training.coalesce(1).hint("shuffle_replicate_nl").crossJoin(asked).mapInArrow(per_task, PAIR_SCHEMA)


def knn_scores(pairs: DataFrame, train_labels: DataFrame) -> DataFrame:
    """query_row_id, probability: the share of label 1 among the neighbours."""
    labels = train_labels.select(F.col("row_id").alias("train_row_id"), "label")
    return (pairs.join(labels, "train_row_id")
            .groupBy("query_row_id").agg(F.avg(F.col("label").cast("double")).alias("probability")))
