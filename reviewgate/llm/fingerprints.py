"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint keeps the k smallest distinct 63-bit hashes of a text's
five-word shingles. Fingerprints of parts merge into that of the whole, and
two of them estimate resemblance (shared shingles over all shingles of
both), containment and the number of distinct shingles. Texts with at most k
distinct shingles are compared exactly.

Null and empty texts, and texts of separators only, have the empty
fingerprint. Two empty fingerprints resemble each other fully (1), an empty
and another one not at all (0). Rows are kept as they come, repeated ones too.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewgate.llm.text_arrays import from_arrow, shingle_sets

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def unpack(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u8").astype(np.uint64)


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` smallest of sorted distinct 64-bit hashes, as 63-bit ones."""
    low = shingles[:size + 1] >> np.uint64(1)
    return np.unique(low)[:size]


def resemblance_of(a: np.ndarray, b: np.ndarray, size: int) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate((a, b)))
    twice = both[1:] == both[:-1]
    first = np.concatenate(([True], ~twice))
    smallest = np.flatnonzero(first)[:size]
    shared = np.concatenate((twice, [False]))
    return float(shared[smallest].sum() / len(smallest))


def containment_of(a: np.ndarray, b: np.ndarray, size: int) -> float:
    """The share of a's shingles that b has, from hashes below the range that both fingerprints cover."""
    if not len(a):
        return 1.0
    covered = min((x[-1] for x in (a, b) if len(x) >= size), default=np.uint64(1 << 63))
    own = a[a <= covered]
    return float(np.isin(own, b).mean()) if len(own) else 0.0


def count_of(a: np.ndarray, size: int) -> float:
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2.0**63)


def fingerprint(text: Column | str, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text, as a string."""
    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([pack(sketch(s, size)) for s in shingle_sets(from_arrow(texts), words)], pa.string())

    return fingerprints(text)


def _estimate(measure, size: int):
    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([measure(unpack(x), unpack(y), size) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return estimate


def resemblance(a: Column | str, b: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of both texts that they have in common, 0 to 1."""
    return _estimate(resemblance_of, size)(a, b)


def containment(a: Column | str, b: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has, 0 to 1."""
    return _estimate(containment_of, size)(a, b)


def distinct_shingles(a: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    @F.arrow_udf("double")
    def counts(fingerprints: pa.Array) -> pa.Array:
        return pa.array([count_of(unpack(x), size) for x in fingerprints.to_pylist()], pa.float64())

    return counts(a)


def merge_fingerprints(df: DataFrame, key: str, fingerprint_column: str = "fingerprint",
                       size: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint for each key: that of all its texts together.

    Each task first keeps the ``size`` smallest hashes it has of a key, so a
    key with most of the rows sends only that many from each task. Keys
    without any shingle have the empty fingerprint; null is a key.
    """
    @F.arrow_udf("array<bigint>")
    def hashes(fingerprints: pa.Array) -> pa.Array:
        return pa.array([unpack(x).astype(np.int64).tolist() for x in fingerprints.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("string")
    def packed(lists: pa.Array) -> pa.Array:
        return pa.array([pack(np.sort(np.array(x or [], np.uint64))) for x in lists.to_pylist()], pa.string())

    rows = df.select(F.col(key).alias("key"), F.explode_outer(hashes(fingerprint_column)).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.col("hash").asc_nulls_last()))
    smallest = rows.withColumn("rank", rank).where(F.col("rank") <= size)
    merged = smallest.groupBy("key").agg(F.collect_list("hash").alias("hashes"))
    return merged.select(F.col("key").alias(key), packed("hashes").alias(fingerprint_column))
