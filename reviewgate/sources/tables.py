"""Readers for the input tables, always with their declared schema.

Tables live as Parquet under one root folder, one entry per table
(``<root>/<name>.parquet``). Reading with the declared schema keeps column
pruning and filter push-down intact and fails early on a type change.
Repeated deliveries are exact copies of a row, so de-duplication keeps one
row per delivery key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewgate.config import FEATURES, SCHEMAS
from reviewgate.sources.versions import current_path

# The delivery key of each raw table; rows equal in it are copies.
DELIVERY_KEYS = {
    "merge_requests": "row_id",
    "llm_replies": "reply_id",
    "score_log": "score_id",
}

# Largest catalogue the jobs pull to the driver to order the feature vector.
MAX_CATALOGUE_ROWS = 10_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema, in the version that is in force."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(current_path(spark, table_path(root, name)))


def distinct_deliveries(df: DataFrame, key: str) -> DataFrame:
    """One row per delivery key (rows equal in the key are identical copies)."""
    return df.dropDuplicates([key])


def read_distinct(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads a raw table and keeps one copy of each repeated delivery."""
    return distinct_deliveries(read_table(spark, root, name), DELIVERY_KEYS[name])


def catalogue_features(catalogue: DataFrame | None) -> list[str]:
    """Feature names in catalogue order; the configured list when no catalogue."""
    if catalogue is None:
        return list(FEATURES)
    rows = (catalogue.select("ordinal", "feature").orderBy("ordinal")
            .limit(MAX_CATALOGUE_ROWS + 1).collect())
    if len(rows) > MAX_CATALOGUE_ROWS:
        raise ValueError("feature catalogue is larger than a configuration table can be")
    return [r["feature"] for r in rows]
