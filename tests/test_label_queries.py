"""Rule labelling and label reports against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from reviewgate.operators import label_reports as LR
from reviewgate.operators import label_reports_sql as LRS
from reviewgate.operators import labelling as L
from reviewgate.operators import labelling_sql as LS

from conftest import assert_same_rows

CASES = [
    (L.run_rule_cascade, LS.RULE_CASCADE_SQL),
    (L.run_merge_score, LS.MERGE_SCORE_SQL),
    (L.run_incremental_label, LS.INCREMENTAL_LABEL_SQL),
    (L.run_labelled_filter, LS.LABELLED_FILTER_SQL),
    (L.run_feature_projection, LS.FEATURE_PROJECTION_SQL),
    (LR.run_label_distribution, LRS.LABEL_DISTRIBUTION_SQL),
    (LR.run_label_method_counts, LRS.LABEL_METHOD_COUNTS_SQL),
    (LR.run_class_balance, LRS.CLASS_BALANCE_SQL),
    (LR.run_top_reasons, LRS.TOP_REASONS_SQL),
    (LR.run_rule_hit_counts, LRS.RULE_HIT_COUNTS_SQL),
    (LR.run_score_band_histogram, LRS.SCORE_BAND_HISTOGRAM_SQL),
    (LR.run_rule_vs_human_agreement, LRS.RULE_VS_HUMAN_AGREEMENT_SQL),
    (LR.run_rule_precision, LRS.RULE_PRECISION_SQL),
    (LR.run_repo_label_rates, LRS.REPO_LABEL_RATES_SQL),
    (LR.run_author_acceptance, LRS.AUTHOR_ACCEPTANCE_SQL),
    (LR.run_monthly_label_trend, LRS.MONTHLY_LABEL_TREND_SQL),
    (LR.run_mr_version_label_changes, LRS.MR_VERSION_LABEL_CHANGES_SQL),
    (LR.run_late_arrival_report, LRS.LATE_ARRIVAL_REPORT_SQL),
    (LR.run_duplicate_delivery_report, LRS.DUPLICATE_DELIVERY_REPORT_SQL),
    (LR.run_pending_backlog_by_batch, LRS.PENDING_BACKLOG_BY_BATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small_root, query, sql):
    assert_same_rows(query(spark, small_root), small_root, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)
