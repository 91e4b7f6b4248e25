"""Score evaluation against DuckDB SQL, and hand-derived metric fixtures."""

from __future__ import annotations

import pytest

from reviewgate.operators import metrics as M
from reviewgate.operators import metrics_sql as MS

from conftest import assert_same_rows

CASES = [
    (M.run_score_log_ingest, MS.SCORE_LOG_INGEST_SQL),
    (M.run_threshold_decision, MS.THRESHOLD_DECISION_SQL),
    (M.run_force_reject, MS.FORCE_REJECT_SQL),
    (M.run_confusion_matrix, MS.CONFUSION_MATRIX_SQL),
    (M.run_classification_metrics, MS.CLASSIFICATION_METRICS_SQL),
    (M.run_probability_histogram, MS.PROBABILITY_HISTOGRAM_SQL),
    (M.run_calibration_table, MS.CALIBRATION_TABLE_SQL),
    (M.run_threshold_sweep, MS.THRESHOLD_SWEEP_SQL),
    (M.run_roc_auc, MS.ROC_AUC_SQL),
    (M.run_roc_curve, MS.ROC_CURVE_SQL),
    (M.run_model_comparison, MS.MODEL_COMPARISON_SQL),
    (M.run_metric_report, MS.METRIC_REPORT_SQL),
    (M.run_best_model_selection, MS.BEST_MODEL_SELECTION_SQL),
    (M.run_model_version_comparison, MS.MODEL_VERSION_COMPARISON_SQL),
    (M.run_metrics_by_repo, MS.METRICS_BY_REPO_SQL),
    (M.run_score_drift_daily, MS.SCORE_DRIFT_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small_root, query, sql):
    assert_same_rows(query(spark, small_root), small_root, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)


# Ten scored rows as (label, probability), ties included.
FIXTURE = [(1, 1.0), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.2), (0, 0.2), (0, 0.0), (0, 0.0)]


@pytest.fixture()
def fixture_rows(spark):
    return spark.createDataFrame([("m", i, y, p) for i, (y, p) in enumerate(FIXTURE)],
                                 "model string, row_id long, label int, probability double")


def test_confusion_and_metrics(fixture_rows):
    cells = {(r.actual, r.predicted): (r.rows, r.row_share)
             for r in M.confusion_matrix(fixture_rows).collect()}
    assert cells == {(0, 0): (4, 4 / 6), (0, 1): (2, 2 / 6), (1, 0): (1, 0.25), (1, 1): (3, 0.75)}
    m = M.classification_metrics(fixture_rows).collect()[0]
    assert (m.accuracy, m.precision, m.recall) == pytest.approx((0.7, 0.6, 0.75))
    assert m.f1 == pytest.approx(2 / 3)


def test_auc_and_roc(fixture_rows):
    assert M.roc_auc(fixture_rows).collect()[0].auc == pytest.approx(5 / 6)
    pts = [v for r in M.roc_curve(fixture_rows).orderBy("point").collect() for v in (r.fpr, r.tpr)]
    assert pts == pytest.approx([0, 0, 0, 0.25, 1 / 3, 0.75, 1 / 3, 1, 1, 1])
    assert M.approx_auc_binned(fixture_rows).collect()[0].auc_estimate == pytest.approx(5 / 6)


def test_histogram_edges(fixture_rows):
    bins = {(r.label, r.bin): r.rows for r in M.probability_histogram(fixture_rows).collect()}
    assert bins == {(1, 8): 1, (1, 11): 1, (1, 16): 1, (1, 19): 1,
                    (0, 0): 2, (0, 4): 2, (0, 11): 1, (0, 16): 1}


def test_constant_scores(spark):
    rows = spark.createDataFrame([("m", i, y, 0.1) for i, (y, _) in enumerate(FIXTURE)],
                                 "model string, row_id long, label int, probability double")
    m = M.classification_metrics(rows).collect()[0]
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    assert M.roc_auc(rows).collect()[0].auc == pytest.approx(0.5)


def test_one_class_gives_null_auc(spark):
    rows = spark.createDataFrame([("m", 1, 1, 0.3), ("m", 2, 1, 0.9)],
                                 "model string, row_id long, label int, probability double")
    assert M.roc_auc(rows).collect()[0].auc is None


def test_running_totals_span_many_ranges(spark):
    """Exact AUC on many distinct scores, cut into many value ranges, equals the pair count."""
    import random
    rnd = random.Random(7)
    data = [("m", i, rnd.randint(0, 1), round(rnd.random(), 3)) for i in range(3000)]
    rows = spark.createDataFrame(data, "model string, row_id long, label int, probability double")
    pos = [p for _, _, y, p in data if y == 1]
    neg = [p for _, _, y, p in data if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert M.roc_auc(rows).collect()[0].auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
