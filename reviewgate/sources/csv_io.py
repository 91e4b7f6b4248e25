"""Headed UTF-8 CSV with a byte-order mark, as spreadsheet users expect.

Every part file starts with a byte-order mark and a header line; fields are
quoted as needed with doubled quotes, so commas, quotes, tabs, line breaks,
padding and non-ASCII text survive. A null is an empty unquoted field and an
empty string an empty quoted one, so both read back as they were. Reading
checks the header against the declared schema by name and fails on a
missing path or a mismatch instead of returning an empty or shifted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewgate.config import MR_SCHEMA
from reviewgate.sources.tables import read_distinct

BOM = "﻿"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Marker that no field holds; an empty unquoted field reads as null through it.
_NULL_MARK = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrites ``path`` with the table as headed CSV, columns in order."""
    first = df.columns[0]
    (df.withColumnRenamed(first, BOM + first)
     .write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = MR_SCHEMA) -> DataFrame:
    """Reads headed CSV with the declared schema; the header must match it."""
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
            .option("nullValue", _NULL_MARK).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .csv(path))


def run_csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the distinct MR versions as CSV and reads the identity columns back."""
    from reviewgate.session import new_work_dir
    target = target or new_work_dir(spark, "csv_export")
    write_csv(read_distinct(spark, root, "merge_requests"), target)
    return read_csv(spark, target).select("row_id", "mr_id", "mr_title", "author", "repo")


def run_csv_scan(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Scans an MR CSV written by the export and returns typed columns."""
    from reviewgate.session import new_work_dir
    target = target or new_work_dir(spark, "csv_scan")
    write_csv(read_distinct(spark, root, "merge_requests"), target)
    return read_csv(spark, target).select("row_id", "can_auto_merge", "unit_test_coverage", "loaded_at")
