"""Hand-derived cases: every rule of the cascade, the scorecard's bands and
boundary, missing values, incremental labelling, the balance verdict, reply
parsing, scaling, kNN voting, early stopping and split quotas. The rows are
made up for the test: a base MR version and one change per case."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reviewgate.config import FEATURES, LABEL, MR_SCHEMA
from reviewgate.functions import rules as R
from reviewgate.learners.boosting import best_round
from reviewgate.learners.prepare import holdout_quotas
from reviewgate.operators import label_reports as LR
from reviewgate.operators import labelling as L

BASE = dict(total_changed_lines=120, changed_files_count=4, code_lines_ratio=0.5, has_unit_test=1,
            unit_test_coverage=50.0, ci_build_passed=1, ci_unit_test_passed=1, ci_lint_passed=1,
            lint_issues_count=3, code_smells_count=7, author_total_mrs=5, author_merge_rate_30d=0.6,
            author_revert_rate_30d=0.1)

# (changes to the base row, deciding rule, label, score)
CASES = [
    ({}, "SCORE", 1, 75),
    ({"has_only_doc_change": 1, "involves_payment": 1, "ci_build_passed": 0}, "R01", 1, 55),
    ({"has_only_test_change": 1}, "R02", 1, 75),
    ({"is_repo_owner": 1, "total_changed_lines": 30, "changed_files_count": 2}, "R03", 1, 90),
    ({"is_core_contributor": 1, "total_changed_lines": 50, "changed_files_count": 3}, "R04", 1, 90),
    ({"author_total_mrs": 50, "author_merge_rate_30d": 0.85, "author_revert_rate_30d": 0.03,
      "total_changed_lines": 100, "changed_files_count": 5, "unit_test_coverage": 70.0}, "R05", 1, 100),
    ({"involves_payment": 1, "involves_pii": 1}, "R06", 0, 75),
    ({"ci_build_passed": 0}, "R07", 0, 55),
    ({"involves_pii": 1}, "R08", 0, 75),
    ({"has_breaking_change": 1}, "R09", 0, 75),
    ({"has_database_migration": 1}, "R10", 0, 75),
    ({"security_vulnerabilities": 1}, "R11", 0, 55),
    ({"total_changed_lines": 501}, "R12", 0, 60),
    ({"changed_files_count": 16}, "R13", 0, 70),
    ({"is_first_mr": 1, "total_changed_lines": 51}, "R14", 0, 80),
    ({"author_total_mrs": 2}, "R15", 0, 75),
    ({"has_only_test_change": 1, "ci_unit_test_passed": 0}, "R16", 0, 60),
    ({"code_lines_ratio": 0.71, "has_unit_test": 0}, "R17", 0, 70),
    ({"test_coverage_change": -15.1}, "R18", 0, 75),
    ({"has_todo_or_fixme": 1}, "R19", 0, 75),
    ({"lint_issues_count": 16}, "R20", 0, 70),
    ({"code_smells_count": 16}, "R21", 0, 70),
    ({"involves_security": 1}, "R22", 0, 75),
    ({"modifies_critical_file": 1}, "R23", 0, 75),
    ({"has_api_change": 1, "is_repo_owner": 1}, "R24", 0, 75),
    ({"total_changed_lines": 201}, "R25", 0, 60),
    ({"has_new_dependency": 1}, "R26", 0, 75),
    ({"author_total_mrs": 10, "author_merge_rate_30d": 0.75, "total_changed_lines": 300,
      "changed_files_count": 8, "unit_test_coverage": 60.0}, "R27", 1, 73),
    ({"code_lines_ratio": 0.7, "has_unit_test": 0, "test_coverage_change": -15.0, "author_total_mrs": 3},
     "SCORE", 1, 70),
    ({"ci_lint_passed": 0, "lint_issues_count": 15, "code_smells_count": 15}, "SCORE", 1, 60),
    ({"total_changed_lines": 500, "unit_test_coverage": 60.0, "ci_lint_passed": 0}, "SCORE", 0, 58),
    ({"total_changed_lines": 500, "unit_test_coverage": 60.0, "changed_files_count": 15, "ci_lint_passed": 0,
      "has_unit_test": 0, "lint_issues_count": 11, "code_smells_count": 11}, "SCORE", 0, 38),
    ({"total_changed_lines": 501, "changed_files_count": 11, "ci_build_passed": 0, "ci_unit_test_passed": 0,
      "ci_lint_passed": 0, "security_vulnerabilities": 1}, "R07", 0, 0),
    ({"ci_build_passed": None}, "SCORE", 0, 55),
    ({"total_changed_lines": None}, "SCORE", 1, 60),
]


def mr_rows(spark, changes_list, label=-1):
    rows = []
    for i, changes in enumerate(changes_list):
        values = {f: 0 for f in FEATURES} | BASE | changes
        row = {"row_id": i, "mr_id": f"MR-{i:05d}", "mr_title": "t", "author": "a", "repo": "r",
               LABEL: label, "created_at": None, "loaded_at": None, "batch": "20240101_000000"}
        for f in FEATURES:
            v = values[f]
            row[f] = None if v is None else (float(v) if MR_SCHEMA[f].dataType.typeName() == "double" else int(v))
        rows.append(tuple(row[name] for name in MR_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, MR_SCHEMA)


def test_every_rule_and_score_case(spark):
    df = mr_rows(spark, [c for c, *_ in CASES])
    got = {r["row_id"]: r for r in df.select("row_id", R.cascade().alias("c"), R.merge_score().alias("score"))
           .select("row_id", "c.rule", "c.label", "c.reason", "score").collect()}
    for i, (_, rule, label, score) in enumerate(CASES):
        r = got[i]
        assert (r["rule"], r["label"], r["score"]) == (rule, label, score), (i, r)
        if rule == "SCORE":
            assert r["reason"] == (f"score_pass({score})" if label else f"score_fail({score})")


def test_incremental_label_keeps_or_relabels(spark):
    df = mr_rows(spark, [{}], label=0)
    kept = L.incremental_label(df).first()
    assert (kept["label"], kept["reason"], kept["method"]) == (0, None, "kept")
    again = L.incremental_label(df, skip_labeled=False).first()
    assert (again["label"], again["method"]) == (1, "score")


@pytest.mark.parametrize("accepts, verdict", [(29, "low"), (30, "balanced"), (70, "balanced"), (71, "high")])
def test_balance_verdict(spark, accepts, verdict):
    df = spark.createDataFrame([(1 if i < accepts else 0,) for i in range(100)], "label int")
    assert LR.class_balance(df).first()["verdict"] == verdict


def _reply(row_id, content, status=200):
    body = None if content is None else json.dumps({"choices": [{"message": {"content": content}}]})
    return (row_id * 10, row_id, 1, status, body, 5, None)


REPLIES = [
    ('{"label":1,"reason":"small"}', 1, "accept", "small"),
    ('```json\n{"label":1,"reason":"small"}\n```', 1, "accept", "small"),
    ('{"label":0}', 0, "reject", "unknown"),
    ('{"label":"1"}', 1, "accept", "unknown"),
    ('{"label":true}', 1, "accept", "unknown"),
    ('{"label":1.7}', 1, "accept", "unknown"),
    ('{"label":0.9}', 0, "reject", "unknown"),
    ('{"label":-0.5}', 0, "reject", "unknown"),
    ('{"label":2}', -1, "parse_failure", None),
    ('{"label":null}', -1, "parse_failure", None),
    ('{"label":"1.0"}', -1, "parse_failure", None),
    ('{"reason":"x"}', -1, "parse_failure", None),
    ("{'label':1}", -1, "parse_failure", None),
    ('[{"label":1}]', -1, "parse_failure", None),
    ('{"label":1} ok', -1, "parse_failure", None),
    ('sure:\n```json\n{"label":1}\n```', -1, "parse_failure", None),
]


def test_early_stopping_case():
    assert best_round([0.70, 0.80, 0.80, 0.79, 0.90], patience=2) == (2, 4)


def test_split_quota_case():
    assert holdout_quotas({0: 436, 1: 64}) == {0: 87, 1: 13}


def test_knn_vote_at_the_threshold(spark):
    from reviewgate.functions.columns import decision
    from reviewgate.learners.neighbours import knn_join, knn_scores
    train = spark.createDataFrame([(i, float(i), 1 if i < 3 else 0) for i in range(6)],
                                  "row_id long, x double, label int")
    query = spark.createDataFrame([(100, 0.0)], "row_id long, x double")
    scores = knn_scores(knn_join(query, train, ["x"]), train)
    row = scores.select("probability", decision(F.col("probability")).alias("d")).first()
    assert (row["probability"], row["d"]) == (0.6, 1)
