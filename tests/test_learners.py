"""Learners and training data: exact split sizes, logistic regression against
a NumPy Newton solution, planted-signal recovery, the kernel SVM on rings,
both neighbour plans against brute force, and persistence."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewgate.learners import models as ML
from reviewgate.learners import boosting, kernel_machine, neighbours
from reviewgate.learners.network import NetworkSettings, fit_network, layers_of, loss_and_gradient
from reviewgate.learners.prepare import (
    apply_scale, load_eligible, standard_scale_params, stratified_split, holdout_quotas,
)
from reviewgate.operators.metrics import roc_auc
from reviewgate.plans.training import exported_network
from reviewgate.session import new_work_dir

FEATURES = [f"x{i}" for i in range(6)]


def planted(spark, n: int, seed: int):
    """Made-up rows for the tests: label 1 is likely when x0 is large; the
    other five columns are noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES)))
    p = 1.0 / (1.0 + np.exp(-3.0 * x[:, 0]))
    y = (rng.uniform(size=n) < p).astype(int)
    rows = [(int(i), int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, label int, " + ", ".join(f"{f} double" for f in FEATURES))


def auc_of(model, test):
    pred = test.select("row_id", "label").join(model.score(test), "row_id").withColumn("model", F.lit("m"))
    return roc_auc(pred).first()["auc"]


def test_split_sizes_are_exact_and_repeatable(spark, small_root):
    eligible, _ = load_eligible(spark, small_root)
    counts = {r["label"]: r["n"] for r in eligible.groupBy("label").count().withColumnRenamed("count", "n").collect()}
    n = sum(counts.values())
    want_test = math.ceil(0.2 * n)
    split = stratified_split(eligible).cache()
    got = {(r["label"], r["part"]): r["n"] for r in
           split.groupBy("label", "part").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(v for (lab, part), v in got.items() if part == "test") == want_test
    assert sum(got.values()) == n
    quota = holdout_quotas(counts)
    for label, q in quota.items():
        assert got[(label, "test")] == q
        assert abs(q - 0.2 * counts[label]) < 1.0 + 1e-9
    again = stratified_split(eligible)
    assert split.where("part = 'test'").select("row_id").subtract(
        again.where("part = 'test'").select("row_id")).count() == 0


def test_holdout_quotas_follow_largest_remainder():
    assert holdout_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}
    assert holdout_quotas({0: 3, 1: 4}) == {0: 1, 1: 1}  # ceil(1.4) = 2 test rows
    with pytest.raises(ValueError):
        holdout_quotas({0: 10, 1: 1})


def newton_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimiser of 0.5 |w|^2 + sum log(1 + exp(-y'(w.x + b))), b unpenalised."""
    a = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(a.shape[1])
    reg = np.eye(a.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-(a @ w)))
        grad = a.T @ (p - y) + reg @ w
        hess = a.T @ (a * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_equals_newton_solution(spark):
    train = planted(spark, 400, 1)
    model = ML.fit_logistic(train, FEATURES)
    coefs = dict(ML.logistic_coefficients(model))
    pdf = train.toPandas()
    params = standard_scale_params(train, FEATURES)
    z = np.column_stack([(pdf[f] - m) / s for f, m, s in params])
    want = newton_logistic(z, pdf["label"].to_numpy(float))
    got = np.array([coefs[f] for f in FEATURES] + [coefs["(intercept)"]])
    assert np.abs(got - want).max() < 1e-5


@pytest.mark.parametrize("name, options", [
    ("gbdt", {"settings": ML.BoostingSettings(max_rounds=40, patience=10)}),
    ("random_forest", {"trees": 20}),
    ("mlp", {}),
    ("svm", {"landmarks": 100}),
    ("knn", {}),
    ("logistic", {}),
])
def test_models_recover_a_planted_signal(spark, name, options):
    train, test = planted(spark, 600, 2), planted(spark, 300, 3).withColumn("row_id", F.col("row_id") + 10_000)
    model = ML.fit_model(name, train, FEATURES, **options)
    assert auc_of(model, test) > 0.8
    probs = [r["probability"] for r in model.score(test).collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_importance_puts_the_planted_feature_first(spark):
    from reviewgate.plans.training import importance_rows
    train = planted(spark, 600, 4)
    for model in (ML.fit_random_forest(train, FEATURES, trees=20), ML.fit_logistic(train, FEATURES)):
        rows = importance_rows(model)
        assert max(rows, key=lambda r: r[1])[0] == "x0"


def test_boosted_trees_follow_from_their_gradients(spark):
    """Gains, leaf values and sums of each node, the order of splits, and the scores, worked out anew."""
    train = planted(spark, 500, 5)
    settings = ML.BoostingSettings(leaves=6, max_rounds=8, rounds_per_block=3, patience=100)
    model = ML.fit_gbdt(train, FEATURES, settings)
    names = [part.split()[0] for part in ML.TREE_SCHEMA.split(", ")]
    trees = {}
    for node in model.extra["trees"]:
        trees.setdefault(node[0], {})[node[1]] = dict(zip(names, node))

    def quality(n):
        return max(abs(n["g"]) - 0.1, 0) ** 2 / (n["h"] + 0.1)

    assert 1 < len(trees) <= 9 and len(trees[0]) == 1
    for nodes in list(trees.values())[1:]:
        assert sum(n["left"] is None for n in nodes.values()) <= 6
        for n in nodes.values():
            if n["left"] is None:
                assert n["rows"] >= 10
                assert math.isclose(n["value"], -0.05 * math.copysign(max(abs(n["g"]) - 0.1, 0), n["g"]) / (n["h"] + 0.1), abs_tol=1e-12)
                continue
            sides = [nodes[n["left"]], nodes[n["right"]]]
            assert n["rows"] == sum(s["rows"] for s in sides) and abs(n["g"] - sum(s["g"] for s in sides)) < 1e-9
            assert n["gain"] > 0 and abs(n["gain"] - (sum(map(quality, sides)) - quality(n))) < 1e-6
    scores = {r["row_id"]: r["probability"] for r in model.score(train).collect()}
    for row in train.collect():
        total = 0.0
        for nodes in trees.values():
            n = nodes[0]
            while n["left"] is not None:
                n = nodes[n["left"] if row[n["feature"]] <= n["threshold"] else n["right"]]
            total += n["value"]
        assert abs(scores[row["row_id"]] - 1 / (1 + math.exp(-total))) < 1e-12
    gains = ML.total_gain(model)
    assert max(gains, key=gains.get) == "x0"


def test_boosting_does_not_depend_on_partitions_or_budget(spark):
    train = planted(spark, 300, 5)
    few = ML.fit_trees(train.repartition(4), FEATURES, ML.BoostingSettings(leaves=4, max_rounds=4, patience=100))[1]
    more = ML.fit_trees(train.repartition(1), FEATURES, ML.BoostingSettings(leaves=4, max_rounds=6, rounds_per_block=2, patience=100))[1]
    assert np.allclose(few, more[:4], atol=1e-9)


def test_small_leaves_are_divided_without_further_passes(spark, monkeypatch):
    """Whether rows move to one task early, late or never, the trees are the same; once they move, their tree is complete."""
    train, settings = planted(spark, 800, 6).repartition(3).cache(), ML.BoostingSettings(max_rounds=3, patience=100)
    passes, gathered = [], boosting._gathered
    monkeypatch.setattr(boosting, "_gathered", lambda *args: passes.append(args[0]) or gathered(*args))
    fitted = []
    for rows in (boosting.LEAF_ROWS, 150, 0):
        monkeypatch.setattr(boosting, "LEAF_ROWS", rows)
        fitted.append((boosting.fit_trees(train, FEATURES, settings)[0], len(passes)))
        passes.clear()
    (trees, once), (late, some), (never, every) = fitted
    assert trees == late == never and len(trees) > 30
    assert once == 3 < some < every


def test_foreseen_splits_save_passes(spark, monkeypatch):
    """Large leaves are mostly split as in earlier trees, so one pass finds what lies below them, too; the trees are the same."""
    train = planted(spark, 800, 6).select("row_id", "label", *[(F.col(f) > 0).cast("double").alias(f) for f in FEATURES]).repartition(3).cache()
    settings = ML.BoostingSettings(leaves=4, feature_fraction=1.0, max_rounds=6, patience=100)
    whole = boosting.fit_trees(train, FEATURES, settings)[0]
    passes, gathered = [], boosting._gathered
    monkeypatch.setattr(boosting, "_gathered", lambda *args: passes.append(args[0]) or gathered(*args))
    monkeypatch.setattr(boosting, "LEAF_ROWS", 350)
    assert boosting.fit_trees(train, FEATURES, settings)[0] == whole
    assert passes.count(1) == 2 and len(passes) < 2 * len(set(passes))


def network_loss(layers, x, y, penalty):
    for w in layers[:-1]:
        x = np.maximum(x @ w[:, 1:].T + w[:, 0], 0)
    margin = x @ layers[-1][0, 1:] + layers[-1][0, 0]
    return np.logaddexp(0, -(2 * y - 1) * margin).mean() + penalty / 2 * sum((w[:, 1:] ** 2).sum() for w in layers)


def test_network_gradient_equals_differences():
    rng = np.random.default_rng(11)
    x, y = rng.normal(size=(40, 3)), rng.integers(0, 2, 40).astype(float)
    layers = [rng.normal(size=shape) for shape in ((5, 4), (4, 6), (1, 5))]
    gradient = iter(loss_and_gradient(layers, x, y)[1:] / len(x))
    for w in layers:
        for at in np.ndindex(w.shape):
            w[at] += 1e-6
            above = network_loss(layers, x, y, 0)
            w[at] -= 2e-6
            below = network_loss(layers, x, y, 0)
            w[at] += 1e-6
            assert abs(next(gradient) - (above - below) / 2e-6) < 1e-6


@pytest.mark.parametrize("penalty", [0.0001, 5.0])
def test_exported_network_is_trained_to_the_end(spark, penalty):
    train = planted(spark, 500, 12)
    weights = exported_network(train, FEATURES, penalty)
    layers = layers_of(weights.collect())
    assert [w.shape for w in layers] == [(64, 7), (32, 65), (1, 33)] and weights.count() == 64 * 7 + 32 * 65 + 33
    pdf = train.toPandas()
    x = np.column_stack([(pdf[f] - m) / s for f, m, s in standard_scale_params(train, FEATURES)])
    y, penalty = pdf["label"].to_numpy(float), penalty / len(pdf)
    loss = network_loss(layers, x, y, penalty)
    if penalty < 0.001:  # a weak penalty leaves the network free to fit better than a line
        line = np.column_stack([x, np.ones(len(x))]) @ newton_logistic(x, y)
        assert loss < np.logaddexp(0, -(2 * y - 1) * line).mean()
    gradient = np.split(loss_and_gradient(layers, x, y)[1:] / len(x), np.cumsum([w.size for w in layers])[:-1])
    slopes = [g.reshape(w.shape) + penalty * np.column_stack([np.zeros(len(w)), w[:, 1:]]) for g, w in zip(gradient, layers)]
    for length in np.geomspace(1e-6, 1e5, 200):
        assert loss - network_loss([w - length * g for w, g in zip(layers, slopes)], x, y, penalty) < 0.0005
    assert exported_network(train.where("label = 1"), FEATURES).count() == 0


def test_network_does_not_depend_on_partition_order(spark):
    """Rows in several partitions give the same weights, in whatever order their tasks end."""
    train = planted(spark, 300, 13).repartition(5, "row_id").sortWithinPartitions("row_id")
    one, two = (fit_network(train, FEATURES, 300, NetworkSettings(max_steps=20))[0] for _ in range(2))
    assert all((a == b).all() for a, b in zip(one, two))


def test_svm_separates_rings(spark):
    # Made-up rows: two concentric rings, not linearly separable.
    rng = np.random.default_rng(6)
    rows = []
    for i in range(600):
        label = i % 2
        radius = (1.0 if label else 3.0) + rng.normal(scale=0.2)
        angle = rng.uniform(0, 2 * math.pi)
        rows.append((i, label, radius * math.cos(angle), radius * math.sin(angle)))
    df = spark.createDataFrame(rows, "row_id long, label int, a double, b double")
    train, test = df.where("row_id < 400"), df.where("row_id >= 400")
    model = ML.fit_svm(train, ["a", "b"], landmarks=100)
    assert auc_of(model, test) > 0.95
    assert 1 <= model.extra["support_vectors"] <= 400


def test_svm_is_the_best_machine(spark):
    """Weights of the rows, taken from their slopes, bound the least loss from below; the loss is close to that bound."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 3))
    y = np.where(x[:, 0] * x[:, 1] + rng.normal(size=400) > 0, 1.0, -1.0)
    marks = x[:30]
    values, vectors = np.linalg.eigh(kernel_machine.rbf_kernel(marks, marks, 0.3))
    kernel = kernel_machine.KernelMap(marks, vectors / np.sqrt(values) @ vectors.T, 0.3)
    blocks = spark.sparkContext.parallelize([(x[k::3], (y[k::3] > 0).astype(float)) for k in range(3)], 2)
    w = kernel_machine.fit_machine(blocks, 400, kernel)
    phi = kernel_machine.rbf_kernel(x, marks, 0.3) @ kernel.projection
    margin, width = y * (phi @ w[:-1] + w[-1]), kernel_machine.WIDTHS[-1]
    a = np.clip((1 + width - margin) / (2 * width), 0, 1)
    assert abs(a @ y) < 1
    loss = np.maximum(1 - margin, 0).sum() + w[:-1] @ w[:-1] / 2
    bound = a.sum() - ((a * y) @ phi) @ ((a * y) @ phi) / 2
    assert bound <= loss + 1 and loss - bound < 0.02 * loss


def test_svm_needs_few_passes(spark):
    train = planted(spark, 2000, 9).cache()
    spark.sparkContext.setJobGroup("svm passes", "fit")
    ML.fit_svm(train, FEATURES, landmarks=100)
    spark.sparkContext.setJobGroup("other", "other")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("svm passes")) < 150


def brute_force_neighbours(q: np.ndarray, q_ids, t: np.ndarray, t_ids, k: int):
    out = {}
    for i, qid in enumerate(q_ids):
        d = np.sqrt(((t - q[i]) ** 2).sum(1))
        order = sorted(range(len(t_ids)), key=lambda j: (d[j], t_ids[j]))[:k]
        out[qid] = [(t_ids[j], d[j]) for j in order]
    return out


@pytest.mark.parametrize("blocks", [None, 3])
def test_neighbour_plans_equal_brute_force(spark, blocks):
    train, queries = planted(spark, 300, 7), planted(spark, 120, 8).withColumn("row_id", F.col("row_id") + 5000)
    # Made-up repeated rows, so exact distance ties must go to the lower row_id.
    train = train.unionByName(train.where("row_id < 20").withColumn("row_id", F.col("row_id") + 1000))
    pairs = neighbours.knn_join(queries, train, FEATURES, k=5, blocks=blocks).collect()
    tp, qp = train.toPandas().sort_values("row_id"), queries.toPandas()
    want = brute_force_neighbours(qp[FEATURES].to_numpy(), qp["row_id"].tolist(),
                                  tp[FEATURES].to_numpy(), tp["row_id"].tolist(), 5)
    got = {}
    for r in sorted(pairs, key=lambda r: (r["query_row_id"], r["rank"])):
        got.setdefault(r["query_row_id"], []).append((r["train_row_id"], r["distance"]))
    assert set(got) == set(want)
    for qid, items in want.items():
        assert [t for t, _ in got[qid]] == [t for t, _ in items]
        assert np.allclose([d for _, d in got[qid]], [d for _, d in items], rtol=1e-12)


@pytest.mark.parametrize("name", ["logistic", "gbdt", "svm", "knn", "random_forest", "mlp"])
def test_saved_models_score_the_same(spark, name):
    options = {"gbdt": {"settings": ML.BoostingSettings(max_rounds=5)},
               "random_forest": {"trees": 10}, "mlp": {"settings": NetworkSettings(max_steps=30)}, "svm": {"landmarks": 50}}
    train = planted(spark, 300, 9)
    model = ML.fit_model(name, train, FEATURES, **options.get(name, {}))
    path = new_work_dir(spark, f"save_{name}")
    ML.save_model(model, path)
    ML.save_model(model, path)
    loaded = ML.load_model(spark, path)
    before = {r["row_id"]: r["probability"] for r in model.score(train).collect()}
    after = {r["row_id"]: r["probability"] for r in loaded.score(train).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-12 for k in before)
    assert loaded.train_rows == model.train_rows


def test_loading_nothing_gives_no_model(spark):
    assert ML.load_model(spark, new_work_dir(spark, "empty") + "/absent") is None


def test_scaling_uses_population_deviation_and_guards_constants(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "row_id long, a double, b double")
    params = dict((f, (m, s)) for f, m, s in standard_scale_params(df, ["a", "b"]))
    assert params["a"] == (2.0, 1.0) and params["b"] == (5.0, 1.0)
    z = {r["row_id"]: (r["a"], r["b"]) for r in apply_scale(df, standard_scale_params(df, ["a", "b"])).collect()}
    assert z == {1: (-1.0, 0.0), 2: (1.0, 0.0)}


def test_large_neighbour_joins_shuffle_no_copies(spark):
    """Neither side is repeated for each block of the other, and no candidates are ranked afterwards."""
    rows = planted(spark, 60, 3)
    pairs = neighbours.knn_join(rows, rows, FEATURES, blocks=3)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan
    assert not any(step in plan for step in ("Generate", "CoGroup", "Window"))
    assert {r["train_row_id"] for r in pairs.where("rank = 1").collect()} == {r["row_id"] for r in rows.collect()}


def test_tasks_send_only_the_best_split_of_a_leaf():
    sums = np.random.default_rng(2).integers(20, 100, (3, 40, 64))
    split = boosting._search(sums, np.arange(40), 1.0, ML.BoostingSettings())
    assert split[0].tolist() == sums[:, 0].sum(axis=1).tolist() and split[1] > 0
    assert len(pickle.dumps(split)) < 1000
