"""Training data for the classifiers: eligible rows, the shared stratified
split and standardisation.

The split gives each class an exact number of test rows (largest-remainder
shares of ceil(0.2 n)) and picks them by a seeded hash of row_id, so it
does not depend on partitioning. The rank of a row inside its class comes
from running counts over hash ranges, never from a window over a whole class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.config import FEATURES, LABEL, SPLIT_SEED, TEST_FRACTION
from reviewgate.operators.labelling import complete_features
from reviewgate.operators.ordered import running_totals
from reviewgate.session import materialized
from reviewgate.sources.tables import catalogue_features, distinct_deliveries, read_table


def eligible_rows(mr: DataFrame, features: Sequence[str] = FEATURES, *extra: Column) -> DataFrame:
    """row_id, label and the features (as DOUBLE) of rows labelled 0 or 1
    with no missing feature, and any ``extra`` columns."""
    return (mr.where(F.col(LABEL).isin(0, 1) & complete_features(features))
            .select("row_id", F.col(LABEL).alias("label"),
                    *[F.col(f).cast("double").alias(f) for f in features], *extra))


def pending_rows(mr: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """row_id and features of pending rows (label -1) with no missing feature."""
    return (mr.where((F.col(LABEL) == -1) & complete_features(features))
            .select("row_id", *[F.col(f).cast("double").alias(f) for f in features]))


def holdout_quotas(class_counts: dict[int, int], fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) shared by largest remainder
    (ties: class 1 first). A class with a single row is an error."""
    for label, count in class_counts.items():
        if count < 2:
            raise ValueError(f"class {label} has {count} row(s); a stratified split needs at least two")
    n = sum(class_counts.values())
    test = math.ceil(fraction * n - 1e-9)
    exact = {c: test * k / n for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = test - sum(quota.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quota[c]), -c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def split_hash(seed: int = SPLIT_SEED):
    return F.xxhash64(F.lit(seed), F.col("row_id"))


def stratified_split(eligible: DataFrame, seed: int = SPLIT_SEED,
                     fraction: float = TEST_FRACTION) -> DataFrame:
    """Adds ``part`` ('train' or 'test') with exact per-class test counts."""
    counts = {r["label"]: r["n"] for r in eligible.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = holdout_quotas(counts, fraction)
    keyed = eligible.select("row_id", "label", split_hash(seed).alias("_h"), F.lit(1).alias("_one"))
    ranked = running_totals(keyed, ["label"], "_h", ["_one"], tiebreak=["row_id"])
    limit = F.lit(None).cast("long")
    for label, q in quota.items():
        limit = F.when(F.col("label") == label, F.lit(q)).otherwise(limit)
    parts = ranked.select("row_id", F.when(F.col("cum__one") <= limit, "test").otherwise("train").alias("part"))
    return eligible.join(parts, "row_id")


def standard_scale_params(train: DataFrame, features: Sequence[str] = FEATURES) -> list[tuple[str, float, float]]:
    """(feature, mean, population deviation; 1 where it is 0) from one aggregation."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    out = []
    for f in features:
        mean, sd = row[f"m_{f}"], row[f"s_{f}"]
        out.append((f, float(mean or 0.0), float(sd) if sd else 1.0))
    return out


def apply_scale(df: DataFrame, params: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Replaces each feature by its z-score."""
    return df.withColumns({f: (F.col(f) - F.lit(m)) / F.lit(s) for f, m, s in params})


# Query entry points over a table folder ------------------------------------------

def load_eligible(spark: SparkSession, root: str, newest_batch: bool = True) -> tuple[DataFrame, list[str]]:
    """The eligible rows of the raw table, written once as the split reads them
    several times, and the features; without ``newest_batch``, only earlier batches."""
    features = catalogue_features(read_table(spark, root, "feature_catalogue"))
    mr = read_table(spark, root, "merge_requests")
    if not newest_batch:
        mr = mr.where(F.col("batch") < mr.agg(F.max("batch")).first()[0])
    return materialized(distinct_deliveries(eligible_rows(mr, features), "row_id")), features


def run_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    eligible, _ = load_eligible(spark, root)
    return stratified_split(eligible).select("row_id", "label", "part")


def run_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    eligible, features = load_eligible(spark, root)
    scaled = apply_scale(eligible, standard_scale_params(eligible, features))
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("z")) for f in features])
    return scaled.select("row_id", F.explode(entries).alias("e")).select("row_id", "e.feature", "e.z")
