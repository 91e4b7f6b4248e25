"""Sources and sinks: round trips, schema checks, snapshots and upserts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from reviewgate.sources import csv_io, ingest
from reviewgate.sources import sources_sql as SS
from reviewgate.sources.tables import read_distinct, read_table

from conftest import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (csv_io.run_csv_export, SS.CSV_EXPORT_SQL),
    (csv_io.run_csv_scan, SS.CSV_SCAN_SQL),
    (ingest.run_mr_ingest_validation, SS.MR_INGEST_VALIDATION_SQL),
    (ingest.run_mr_current_versions, SS.MR_CURRENT_VERSIONS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(query(spark, root), root, sql)


def _row_id(row):
    return row["row_id"]


def test_csv_round_trip_keeps_every_column(spark, odd_root):
    mr = read_distinct(spark, odd_root, "merge_requests")
    path = tempfile.mkdtemp(prefix="csv-")
    csv_io.write_csv(mr, path)
    back = csv_io.read_csv(spark, path)
    assert back.columns == mr.columns
    assert sorted(back.collect(), key=_row_id) == sorted(mr.collect(), key=_row_id)
    first = sorted(f for f in os.listdir(path) if f.endswith(".csv"))[0]
    with open(os.path.join(path, first), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"


def test_csv_keeps_awkward_text(spark):
    # Made-up titles with separators, quotes, tabs, line breaks and emoji.
    titles = ['a,b "q"\n x\t', " padded ", "", None, "ünï 😀", "x" * 20000]
    rows = [(i, t) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "row_id long, mr_title string")
    path = tempfile.mkdtemp(prefix="csv-")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_scan_rejects_missing_path_and_bad_header(spark):
    with pytest.raises(Exception):
        csv_io.read_csv(spark, "/nonexistent/reviewgate/mr.csv").count()
    df = spark.createDataFrame([(1, "a")], "id long, title string")
    path = tempfile.mkdtemp(prefix="csv-")
    csv_io.write_csv(df, path)
    with pytest.raises(Exception):
        csv_io.read_csv(spark, path, df.schema.__class__([df.schema["title"], df.schema["id"]])).collect()


def test_validation_flags_out_of_range_and_fails_on_schema(spark, small_root):
    mr = read_distinct(spark, small_root, "merge_requests")
    bad = mr.limit(1).withColumn("ci_build_passed", F.lit(2)).withColumn("added_lines", F.lit(-1))
    row = ingest.validate_deliveries(bad).select("valid", "problems").first()
    assert not row.valid and row.problems == ["added_lines", "ci_build_passed"]
    with pytest.raises(ValueError):
        ingest.check_schema(mr.drop("repo"))
    with pytest.raises(ValueError):
        ingest.check_schema(mr.withColumn("added_lines", F.col("added_lines").cast("double")))


def test_current_versions_follow_upsert_law(spark, small_root):
    mr = read_table(spark, small_root, "merge_requests")
    whole = ingest.CurrentVersionStore(spark, tempfile.mkdtemp(prefix="cur-"))
    whole.upsert(mr)
    pieces = ingest.CurrentVersionStore(spark, tempfile.mkdtemp(prefix="cur-"))
    batches = sorted(r[0] for r in mr.select("batch").distinct().collect())
    cut = len(batches) // 2
    later, earlier = batches[cut:], batches[:cut]
    pieces.upsert(mr.where(F.col("batch").isin(later)))
    pieces.upsert(mr.where(F.col("batch").isin(earlier)))
    pieces.upsert(mr.where(F.col("batch").isin(later)))  # a repeated batch adds nothing
    a, b = whole.summary().collect(), pieces.summary().collect()
    assert sorted(a) == sorted(b)
