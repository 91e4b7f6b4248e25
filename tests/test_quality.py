"""Held-out quality of every learner on the sf0.01 tables: the test part of
the shared split must be exactly a fifth (rounded up) and each model's AUC
on it must reach its floor. Also checks that batch scores do not depend on
partitioning or on which other rows are scored."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewgate.learners.prepare import load_eligible
from reviewgate.operators.metrics import roc_auc
from reviewgate.plans import training as TR

FLOORS = [
    (TR.run_train_logistic_job, 0.72),
    (TR.run_boosted_trees, 0.72),
    (TR.run_random_forest, 0.72),
    (TR.run_kernel_svm, 0.65),
    (TR.run_mlp, 0.65),
    (TR.run_train_knn_job, 0.5),  # fully specified: exact 5-NN over all features, most of which carry no signal
]


@pytest.mark.parametrize("query, floor", FLOORS,
                         ids=["logistic", "boosted_trees", "random_forest", "kernel_svm", "mlp", "knn"])
def test_learner_reaches_its_auc_floor(spark, small_root, query, floor):
    pred = query(spark, small_root).cache()
    eligible, _ = load_eligible(spark, small_root)
    n = eligible.count()
    assert pred.count() == math.ceil(0.2 * n)
    auc = roc_auc(pred.withColumn("model", F.lit("m"))).first()["auc"]
    assert auc >= floor, auc
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_model_facts(spark, tiny_root):
    facts = {(r["model"], r["fact"]): r["value"] for r in TR.run_model_facts(spark, tiny_root).collect()}
    eligible, _ = load_eligible(spark, tiny_root)
    n = eligible.count()
    train_rows = n - math.ceil(0.2 * n)
    assert all(facts[(m, "train_rows")] == train_rows
               for m in ("gbdt", "logistic", "svm", "knn", "random_forest", "mlp"))
    assert facts[("knn", "k")] == 5
    assert 1 <= facts[("svm", "support_vectors")] <= train_rows


def test_batch_scores_do_not_depend_on_partitioning(spark, tiny_root):
    from reviewgate.learners import models as ML
    from reviewgate.learners.prepare import pending_rows, stratified_split
    from reviewgate.sources.tables import read_distinct
    eligible, features = load_eligible(spark, tiny_root)
    train = stratified_split(eligible).where("part = 'train'")
    model = ML.fit_logistic(train, features)
    pending = pending_rows(read_distinct(spark, tiny_root, "merge_requests"), features)
    whole = {r["row_id"]: r["probability"] for r in model.score(pending).collect()}
    part = pending.where(F.col("row_id") % 3 == 0).repartition(5)
    some = {r["row_id"]: r["probability"] for r in model.score(part).collect()}
    assert some and all(whole[k] == v for k, v in some.items())
