"""Ingest of raw MR deliveries: schema and range validation with a quarantine,
and an upserted table holding the newest version of each MR.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewgate.config import DOUBLE_FEATURES, FEATURES, LABEL, MR_SCHEMA
from reviewgate.session import materialized
from reviewgate.sources.tables import distinct_deliveries, read_distinct, table_path
from reviewgate.sources.versions import commit, committed_versions

# Features that must lie in 0..1, and in 0..100.
UNIT_RANGE = ("code_lines_ratio", "test_to_code_ratio", "author_merge_rate_30d", "author_revert_rate_30d")
PERCENT_RANGE = ("unit_test_coverage",)
FLAG_PREFIXES = ("has_", "is_", "involves_", "modifies_")


def is_flag(feature: str) -> bool:
    return feature.startswith(FLAG_PREFIXES) or (feature.startswith("ci_") and feature.endswith("_passed"))


def is_count(feature: str) -> bool:
    return feature not in DOUBLE_FEATURES and not is_flag(feature)


def check_schema(df: DataFrame, declared: T.StructType = MR_SCHEMA) -> None:
    """Raises when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    wrong = [f"{f.name}: {have[f.name].simpleString()} is not {f.dataType.simpleString()}"
             for f in declared.fields if f.name in have and have[f.name] != f.dataType]
    if missing or wrong:
        raise ValueError(f"MR deliveries do not match the declared schema; missing {missing}, wrong {wrong}")


def validation_problems(features: Sequence[str] = FEATURES):
    """ARRAY<STRING> of the sorted names of columns breaking a rule; nulls pass."""
    checks = []
    for f in features:
        c = F.col(f)
        if is_flag(f):
            bad = ~c.isin(0, 1)
        elif f in UNIT_RANGE:
            bad = (c < 0) | (c > 1)
        elif f in PERCENT_RANGE:
            bad = (c < 0) | (c > 100)
        elif is_count(f):
            bad = c < 0
        else:
            continue
        if f in DOUBLE_FEATURES:
            bad = bad | F.isnan(c)
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f)))
    checks.append(F.when(F.coalesce(~F.col(LABEL).isin(-1, 0, 1), F.lit(False)), F.lit(LABEL)))
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def validate_deliveries(mr: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """All MR columns plus ``valid`` and ``problems``."""
    with_problems = mr.withColumn("problems", validation_problems(features))
    return with_problems.withColumn("valid", F.size("problems") == 0)


def run_validation_job(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Reads raw deliveries, fails on a schema mismatch, writes valid rows to
    ``clean_path`` and invalid rows with their problems to ``quarantine_path``.
    Returns row_id, valid, problems of the written rows."""
    raw = spark.read.parquet(source)
    check_schema(raw)
    checked = materialized(validate_deliveries(distinct_deliveries(raw.select(*MR_SCHEMA.fieldNames()), "row_id")))
    checked.where("valid").drop("valid", "problems").write.mode("overwrite").parquet(clean_path)
    checked.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).select("row_id", F.lit(True).alias("valid"),
                                                  F.array().cast("array<string>").alias("problems"))
    held = spark.read.parquet(quarantine_path).select("row_id", F.lit(False).alias("valid"), "problems")
    return clean.unionByName(held)


def run_mr_ingest_validation(spark: SparkSession, root: str) -> DataFrame:
    from reviewgate.session import new_work_dir
    work = new_work_dir(spark, "ingest")
    return run_validation_job(spark, table_path(root, "merge_requests"),
                              os.path.join(work, "clean"), os.path.join(work, "quarantine"))


# Current versions ------------------------------------------------------------------

class CurrentVersionStore:
    """The newest version of every MR, kept by upserts.

    The store holds two tables per committed version: ``current`` (one row
    per mr_id with all MR columns) and ``seen`` (distinct (mr_id, row_id)
    pairs, which count the versions). An upsert writes a new numbered
    version next to the old one and commits it by writing a marker file
    last, so a stop before the marker leaves the previous version in force
    and a re-run repeats the same upsert without duplicates. Which row wins
    depends only on (created_at, loaded_at, row_id), so applying deliveries
    in any order or split into any batches gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        return committed_versions(self.spark, self.path)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]}/current")

    def seen(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]}/seen")

    def upsert(self, deliveries: DataFrame) -> None:
        """Merges a batch of deliveries (any order, repeats allowed)."""
        versions = self._versions()
        new_rows = deliveries.select(*MR_SCHEMA.fieldNames())
        new_seen = deliveries.select("mr_id", "row_id")
        if versions:
            base = f"{self.path}/v={versions[-1]}"
            new_rows = self.spark.read.parquet(f"{base}/current").unionByName(new_rows)
            new_seen = self.spark.read.parquet(f"{base}/seen").unionByName(new_seen)
        order = F.struct("created_at", "loaded_at", "row_id")
        newest = (new_rows.groupBy("mr_id")
                  .agg(F.max_by(F.struct(*MR_SCHEMA.fieldNames()), order).alias("r"))
                  .select("r.*"))
        target = f"{self.path}/v={(versions[-1] + 1) if versions else 0}"
        newest.write.mode("overwrite").parquet(f"{target}/current")
        new_seen.distinct().write.mode("overwrite").parquet(f"{target}/seen")
        commit(self.spark, target)

    def summary(self) -> DataFrame:
        """mr_id, row_id, versions, created_at, loaded_at of the committed table."""
        counts = self.seen().groupBy("mr_id").agg(F.count(F.lit(1)).alias("versions"))
        return (self.current().join(counts, "mr_id")
                .select("mr_id", "row_id", "versions", "created_at", "loaded_at"))


def run_mr_current_versions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    from reviewgate.session import new_work_dir
    store = CurrentVersionStore(spark, path or new_work_dir(spark, "current_versions"))
    store.upsert(read_distinct(spark, root, "merge_requests"))
    return store.summary()
