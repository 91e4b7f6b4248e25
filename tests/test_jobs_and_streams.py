"""Nightly labelling jobs, streaming jobs, standardisation and the exact
neighbour search, each compared with DuckDB SQL over the same tables."""

from __future__ import annotations

import functools
import os

import pytest
from pyspark.sql import functions as F
from conftest import assert_same_rows

from reviewgate.learners import prepare
from reviewgate.learners import prepare_sql as PRS
from reviewgate.plans import labelling_jobs as J
from reviewgate.plans import labelling_jobs_sql as JS
from reviewgate.plans import training
from reviewgate.session import new_work_dir
from reviewgate.sources.tables import read_table
from reviewgate.streaming import jobs as S
from reviewgate.streaming import jobs_sql as STS


@pytest.mark.parametrize("query, sql", [
    (J.run_rule_label_job, JS.RULE_LABEL_JOB_SQL),
    (J.run_llm_label_job, JS.LLM_LABEL_JOB_SQL),
    (S.run_streaming_rule_label, STS.STREAMING_RULE_LABEL_SQL),
    (S.run_streaming_llm_outcomes, STS.STREAMING_LLM_OUTCOMES_SQL),
    (S.run_streaming_score_metrics, STS.STREAMING_SCORE_METRICS_SQL),
])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_jobs_match_sql(spark, small_root, odd_root, query, sql, scale):
    root = small_root if scale == "small" else odd_root
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("query, sql", [
    (prepare.run_standard_scale, PRS.STANDARD_SCALE_SQL),
    (training.run_knn_join, PRS.KNN_JOIN_SQL),
    (training.run_knn_classify, PRS.KNN_CLASSIFY_SQL),
])
def test_scaling_and_neighbours_match_sql(spark, small_root, query, sql):
    assert_same_rows(query(spark, small_root), small_root, sql)


def test_rule_label_job_writes_tables_and_stops_when_nothing_pends(spark, tiny_root):
    out = new_work_dir(spark, "rule_job_test")
    first = J.rule_label_job(spark, read_table(spark, tiny_root, "merge_requests"), out)
    n = first.count()
    raw = spark.read.parquet(os.path.join(out, "raw"))
    labelled = spark.read.parquet(os.path.join(out, "labelled"))
    assert raw.columns == read_table(spark, tiny_root, "merge_requests").columns
    assert labelled.count() == n
    assert raw.where("can_auto_merge = -1").count() == 0
    # A second run over the written raw table finds nothing pending and writes nothing.
    again = new_work_dir(spark, "rule_job_again")
    assert J.rule_label_job(spark, raw, again).count() == 0
    assert not os.path.exists(os.path.join(again, "raw"))


def test_streaming_restart_counts_nothing_twice(spark, small_root):
    work = new_work_dir(spark, "stream_restart")
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    first = S.streaming_score_metrics(spark, small_root, sink, checkpoint).collect()
    second = S.streaming_score_metrics(spark, small_root, sink, checkpoint).collect()
    assert sorted(first) == sorted(second)
    labels_sink, labels_cp = os.path.join(work, "labels"), os.path.join(work, "labels_cp")
    a = S.streaming_rule_label(spark, small_root, labels_sink, labels_cp).count()
    b = S.streaming_rule_label(spark, small_root, labels_sink, labels_cp).count()
    assert a == b


def test_streams_keep_late_rows_and_count_copies_once(spark, small_root):
    """The tables arrive as four files, newest rows first, and a fifth that
    repeats rows of all of them (made-up repeat deliveries), one file per
    micro-batch. The sinks equal the SQL over the whole tables, also when
    the last batch runs again after a stop."""
    work = new_work_dir(spark, "stream_files")
    root = os.path.join(work, "tables")
    for name, time_col in (("merge_requests", "loaded_at"), ("score_log", "scored_at"), ("llm_replies", "received_at")):
        df = read_table(spark, small_root, name)
        cuts = df.agg(F.percentile_approx(time_col, [0.25, 0.5, 0.75])).first()[0]
        part = sum((F.col(time_col) <= F.lit(c)).cast("int") for c in cuts)
        target = os.path.join(root, f"{name}.parquet")
        for k in range(4):
            df.where(part == k).coalesce(1).write.mode("append").parquet(target)
        df.where(F.xxhash64(F.col(df.columns[0])) % 10 == 0).coalesce(1).write.mode("append").parquet(target)

    for job, name, sql in ((S.label_deliveries, "merge_requests", STS.STREAMING_RULE_LABEL_SQL),
                           (S.count_scores, "score_log", STS.STREAMING_SCORE_METRICS_SQL),
                           (functools.partial(S.store_outcomes, batches_a_snapshot=2), "llm_replies",
                            STS.STREAMING_LLM_OUTCOMES_SQL)):
        sink, checkpoint = os.path.join(work, name, "sink"), os.path.join(work, name, "checkpoint")
        stream = S.table_stream(spark, root, name, files_per_trigger=1)
        assert_same_rows(job(stream, sink, checkpoint), small_root, sql)
        # A stop before the last batch was committed: a restart runs that batch again.
        commits = sorted((int(f) for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()))
        assert commits == [0, 1, 2, 3, 4]
        for name_of_commit in ("4", ".4.crc"):
            os.remove(os.path.join(checkpoint, "commits", name_of_commit))
        stream = S.table_stream(spark, root, name, files_per_trigger=1)
        assert_same_rows(job(stream, sink, checkpoint), small_root, sql)
