"""Merge decisions, author history, run comparison, drift and the list of
requests to send, each compared with DuckDB SQL or recomputed."""

from __future__ import annotations

import json

import pytest
from conftest import assert_same_rows

from reviewgate.operators import author_history, profiling, profiling_sql, training_reports
from reviewgate.operators import training_reports_sql as TS
from reviewgate.plans import merge_decisions
from reviewgate.session import new_work_dir
from reviewgate.sources.tables import read_table


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
@pytest.mark.parametrize("query, sql", [
    (merge_decisions.run_auto_merge_job, merge_decisions.AUTO_MERGE_SQL),
    (author_history.run_author_history_job, author_history.AUTHOR_HISTORY_SQL),
    (training_reports.run_compare_runs, TS.COMPARE_RUNS_SQL),
    (profiling.run_feature_drift, profiling_sql.FEATURE_DRIFT_SQL),
])
def test_matches_sql(spark, request, query, sql, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(query(spark, root), root, sql)


def test_merge_and_review_tables_hold_all_decisions(spark, tiny_root):
    out = new_work_dir(spark, "auto_merge_test")
    rows = merge_decisions.auto_merge_job(*(read_table(spark, tiny_root, t) for t in ("merge_requests", "score_log")), out)
    merge, review = (spark.read.parquet(f"{out}/{name}") for name in ("merge", "review"))
    assert merge.count() == rows.where("decision = 1").count() > 0
    assert merge.count() + review.count() == rows.count()
