"""Training and comparison jobs on the smallest tables: statuses, split
sizes, the files each job must write, and a comparison that equals the
metrics recomputed from the models' own scores."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from reviewgate.learners import models as ML
from reviewgate.learners.network import NetworkSettings
from reviewgate.learners.prepare import load_eligible
from reviewgate.operators import metrics as M
from reviewgate.plans import training as TR
from reviewgate.session import new_work_dir
from reviewgate.sources.tables import catalogue_features, read_table

FAST = {"gbdt": {"settings": ML.BoostingSettings(max_rounds=20)},
        "random_forest": {"trees": 20}, "mlp": {"settings": NetworkSettings(max_steps=50)}, "svm": {"landmarks": 50}}


def test_train_all_then_compare(spark, tiny_root):
    out = new_work_dir(spark, "train_all_test")
    status = {r["model"]: r for r in TR.train_all_job(spark, tiny_root, out, options=FAST).collect()}
    eligible, _ = load_eligible(spark, tiny_root)
    n = eligible.count()
    assert list(status) == ["gbdt", "logistic", "svm", "knn", "random_forest", "mlp"]
    for r in status.values():
        assert r["status"] == "ok"
        assert r["train_rows"] + r["test_rows"] == n
        assert r["test_rows"] == math.ceil(0.2 * n)
        assert 0.0 <= r["auc"] <= 1.0
    for name in status:
        assert os.path.exists(os.path.join(out, "models", name, "meta"))
    assert os.path.exists(os.path.join(out, "split"))
    assert os.path.exists(os.path.join(out, "status"))

    from reviewgate.operators import training_reports as TRR
    catalogue = read_table(spark, tiny_root, "feature_catalogue")
    params = spark.read.parquet(os.path.join(out, "model_params"))
    assert {r["kind"] for r in params.select("kind").distinct().collect()} == {
        "gain", "impurity", "coefficient", "layer1_weight"}
    for report in (TRR.gain_importance, TRR.impurity_importance, TRR.coefficient_importance,
                   TRR.weight_importance):
        top = report(params, catalogue).collect()
        assert 1 <= len(top) <= 15
        assert sorted(r["rank"] for r in top) == list(range(1, len(top) + 1))
    curve = TRR.training_curve_summary(spark.read.parquet(os.path.join(out, "training_log"))).first()
    assert curve["model"] == "gbdt" and curve["rounds"] >= 1

    features = catalogue_features(catalogue)
    runs = os.path.join(out, "runs")
    comparison = TR.compare_models_job(spark, read_table(spark, tiny_root, "merge_requests"),
                                       os.path.join(out, "models"), runs, features).collect()
    assert [r["model"] for r in comparison] == sorted(
        [r["model"] for r in comparison], key=["gbdt", "logistic", "svm", "knn", "random_forest", "mlp"].index)
    run = os.path.join(runs, os.listdir(runs)[0])
    for table in ("comparison", "confusion", "histogram", "roc"):
        assert os.path.exists(os.path.join(run, table))
    scores = spark.read.parquet(*[os.path.join(run, "scores", m) for m in os.listdir(os.path.join(run, "scores"))])
    again = {r["model"]: r for r in M.model_comparison(scores).collect()}
    for r in comparison:
        if r["model"] in again:
            for metric in ("accuracy", "precision", "recall", "f1", "auc"):
                want = again[r["model"]][metric]
                assert (r[metric] is None and want is None) or abs(r[metric] - want) < 1e-12


def test_gbdt_job_writes_curve_importance_and_metrics(spark, tiny_root):
    out = new_work_dir(spark, "gbdt_job_test")
    pred = TR.train_model_job(spark, tiny_root, "gbdt", out, **FAST["gbdt"])
    assert pred.columns == ["row_id", "label", "probability", "decision"]
    rows = pred.collect()
    assert all(r["decision"] == int(r["probability"] >= 0.6) for r in rows)
    reports = os.path.join(out, "reports", "gbdt")
    curve = spark.read.parquet(os.path.join(reports, "curve"))
    assert curve.columns == ["round", "train_auc", "valid_auc"]
    assert curve.agg(F.min("round")).first()[0] == 1
    importance = spark.read.parquet(os.path.join(reports, "importance"))
    assert importance.count() <= 15
    assert importance.where(F.col("description").isNull()).count() == 0
    for table in ("metrics", "confusion"):
        assert spark.read.parquet(os.path.join(reports, table)).count() > 0


def test_models_trained_side_by_side_equal_those_trained_in_turn(spark, tiny_root):
    found = []
    for at_a_time in (1, 4):
        out = new_work_dir(spark, "side_by_side_test")
        TR.train_all_job(spark, tiny_root, out, ["logistic", "mlp", "knn", "unknown"], FAST, side_by_side=at_a_time)
        found.append([sorted(map(tuple, spark.read.parquet(f"{out}/{part}").collect()), key=str) for part in ("status", "predictions/mlp", "predictions/knn")])
    assert found[0] == found[1]
    assert [row[1] for row in found[0][0]] == ["ok", "ok", "ok", "failed"]
