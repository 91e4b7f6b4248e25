"""Training, evaluation and comparison jobs for the six classifiers.

Every job works on the eligible MR versions (labelled 0 or 1, no missing
feature) and one shared stratified 80/20 split. The split is written once to
the shared checkpoint folder and read back, so all models see the same rows
and a lost executor never re-draws it. Fitted models are saved with their
scaler; reports (metrics, confusion counts, importance, training curve) are
written next to them as Parquet.
"""

from __future__ import annotations

import datetime as dt
import os
import zlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.config import MODEL_PARAMS_SCHEMA, REGISTRY, THRESHOLD, TRAINING_LOG_SCHEMA
from reviewgate.functions.columns import decision
from reviewgate.learners import models as ML
from reviewgate.learners import neighbours
from reviewgate.learners.network import WEIGHT_SCHEMA, NetworkSettings, weight_rows
from reviewgate.learners.prepare import (
    apply_scale, eligible_rows, load_eligible, pending_rows, standard_scale_params, stratified_split,
)
from reviewgate.operators import metrics as M
from reviewgate.session import materialized, new_work_dir
from reviewgate.sources.snapshots import latest_snapshot
from reviewgate.sources.tables import catalogue_features, distinct_deliveries, read_distinct, read_table

TOP_FEATURES = 15


def shared_split(spark: SparkSession, eligible: DataFrame, work: str) -> DataFrame:
    """The stratified split written once and read back for every model."""
    path = os.path.join(work, "split")
    stratified_split(eligible).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_predictions(model: ML.FittedModel, split: DataFrame) -> DataFrame:
    """row_id, label, probability for the test part."""
    test = split.where(F.col("part") == "test")
    return test.select("row_id", "label").join(model.score(test), "row_id")


def with_decision(pred: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return pred.select("row_id", "label", "probability",
                       decision(F.col("probability"), threshold).alias("decision"))


def importance_rows(model: ML.FittedModel) -> list[tuple[str, float, float | None]]:
    """(feature, importance, signed value) of a fitted model, where it has one."""
    name = model.name
    if name == "gbdt":
        return [(f, g, None) for f, g in ML.total_gain(model).items()]
    if name == "random_forest":
        imp = model.pipeline.stages[-1].featureImportances.toArray()
        return [(f, float(v), None) for f, v in zip(model.features, imp)]
    if name == "logistic":
        return [(f, abs(c), c) for f, c in ML.logistic_coefficients(model) if f != "(intercept)"]
    if name == "mlp":
        first = model.extra["layers"][0]
        return [(f, float(abs(first[:, i]).mean()), None) for i, f in enumerate(model.features, 1)]
    return []


def model_param_rows(model: ML.FittedModel, run_id: int) -> list[tuple]:
    """The fitted model's learned parameters in the model_params layout:
    the total gain of boosted trees ('gain') and forest importance ('impurity'),
    both leaving out features never split on; logistic coefficients on
    standardised features ('coefficient'); the network's input weights, one
    row per (feature, hidden unit) ('layer1_weight')."""
    name = model.name
    if name == "gbdt":
        return [(run_id, name, "gain", f, None, g) for f, g in ML.total_gain(model).items()]
    if name == "random_forest":
        imp = model.pipeline.stages[-1].featureImportances.toArray()
        return [(run_id, name, "impurity", f, None, float(v)) for f, v in zip(model.features, imp) if v > 0]
    if name == "logistic":
        return [(run_id, name, "coefficient", f, None, c)
                for f, c in ML.logistic_coefficients(model) if f != "(intercept)"]
    if name == "mlp":
        first = model.extra["layers"][0]
        return [(run_id, name, "layer1_weight", f, u, float(first[u, i]))
                for i, f in enumerate(model.features, 1) for u in range(len(first))]
    return []


def training_log_rows(model: ML.FittedModel, run_id: int, logged_at: dt.datetime) -> list[tuple]:
    """The boosting curve in the training_log layout (one row per round)."""
    return [(run_id, model.name, r, float(t), float(v), logged_at)
            for r, t, v in model.extra.get("curve", [])]


def write_reports(spark: SparkSession, model: ML.FittedModel, pred: DataFrame, folder: str,
                  catalogue: DataFrame | None) -> None:
    rows = pred.select(F.lit(model.name).alias("model"), "row_id", "label", "probability")
    M.model_comparison(rows, [model.name]).write.mode("overwrite").parquet(os.path.join(folder, "metrics"))
    M.confusion_matrix(rows).write.mode("overwrite").parquet(os.path.join(folder, "confusion"))
    M.probability_histogram(rows).write.mode("overwrite").parquet(os.path.join(folder, "histogram"))
    imp = importance_rows(model)
    if imp:
        table = spark.createDataFrame(imp, "feature string, importance double, coefficient double")
        if catalogue is not None:
            table = table.join(F.broadcast(catalogue.select("feature", "ordinal", "description")), "feature", "left")
        else:
            table = table.withColumn("ordinal", F.lit(None).cast("int")).withColumn("description", F.lit(None))
        top = (table.orderBy(F.desc("importance"), F.asc_nulls_last("ordinal"), "feature").limit(TOP_FEATURES)
               .withColumn("description", F.coalesce("description", "feature")))
        top.write.mode("overwrite").parquet(os.path.join(folder, "importance"))
    if model.name == "gbdt":
        # Both AUCs come from finely binned margins.
        spark.createDataFrame(model.extra["curve"], "round int, train_auc double, valid_auc double") \
            .write.mode("overwrite").parquet(os.path.join(folder, "curve"))
    if model.name == "svm":
        spark.createDataFrame([(model.extra["support_vectors"],)], "support_vectors long") \
            .write.mode("overwrite").parquet(os.path.join(folder, "support_vectors"))


def train_model_job(spark: SparkSession, root: str, name: str, out: str | None = None,
                    **options) -> DataFrame:
    """Fits one model on the training part, saves it and its reports, and
    returns row_id, label, probability, decision for the test rows."""
    out = out or new_work_dir(spark, f"train_{name}")
    eligible, features = load_eligible(spark, root)
    split = shared_split(spark, eligible, out)
    model = ML.fit_model(name, split.where(F.col("part") == "train"), features, **options)
    model_dir = os.path.join(out, "models", name)
    ML.save_model(model, model_dir)
    pred_path = os.path.join(out, "predictions", name)
    test_predictions(model, split).write.mode("overwrite").parquet(pred_path)
    pred = spark.read.parquet(pred_path)
    write_reports(spark, model, pred, os.path.join(out, "reports", name),
                  read_table(spark, root, "feature_catalogue"))
    return with_decision(pred)


def train_all_job(spark: SparkSession, root: str, out: str | None = None,
                  models: Sequence[str] = REGISTRY, options: dict | None = None,
                  newest_batch: bool = True, side_by_side: int = 3) -> DataFrame:
    """Fits every model on one shared split, ``side_by_side`` of them at a time, as no fit
    keeps a cluster busy by itself; each has a scheduler pool of its name. Continues past failures; without
    ``newest_batch``, that batch is left out, to test the models on it.
    Returns model, status, train_rows, test_rows, auc; writes a status table,
    and the learned parameters and boosting curve in the model_params and
    training_log layouts, so the importance and curve reports read this run."""
    out = out or new_work_dir(spark, "train_all")
    options = options or {}
    eligible, features = load_eligible(spark, root, newest_batch)
    split = shared_split(spark, eligible, out)
    counts = {r.part: r.n for r in split.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = split.where(F.col("part") == "train")
    run_id = zlib.crc32(out.encode())
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def fit(name: str) -> tuple[str, float | None, list[tuple], list[tuple]]:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        try:
            model = ML.fit_model(name, train, features, **options.get(name, {}))
            ML.save_model(model, os.path.join(out, "models", name))
            pred_path = os.path.join(out, "predictions", name)
            test_predictions(model, split).write.mode("overwrite").parquet(pred_path)
            rows = spark.read.parquet(pred_path).withColumn("model", F.lit(name))
            auc = M.roc_auc(rows).first()
            return "ok", auc.auc if auc else None, model_param_rows(model, run_id), training_log_rows(model, run_id, started)
        except Exception as err:  # a failed model must not stop the others
            print(f"training {name} failed: {err}")
            return "failed", None, [], []

    with ThreadPoolExecutor(side_by_side) as pool:
        fitted = list(pool.map(inheritable_thread_target(spark)(fit), models))
    status = [(name, state, auc) for name, (state, auc, _, _) in zip(models, fitted)]
    params = [row for _, _, rows, _ in fitted for row in rows]
    curve = [row for _, _, _, rows in fitted for row in rows]
    table = spark.createDataFrame(
        [(m, s, counts.get("train", 0), counts.get("test", 0), a) for m, s, a in status],
        "model string, status string, train_rows long, test_rows long, auc double")
    table.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "status"))
    spark.createDataFrame(params, MODEL_PARAMS_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(out, "model_params"))
    spark.createDataFrame(curve, TRAINING_LOG_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(out, "training_log"))
    return spark.read.parquet(os.path.join(out, "status"))


def compare_models_job(spark: SparkSession, mr_raw: DataFrame, models_dir: str, out: str,
                       features: Sequence[str], registry: Sequence[str] = REGISTRY) -> DataFrame:
    """Scores the newest snapshot with every saved model in registry order and
    reports model, ordinal, accuracy, precision, recall, f1, auc. Writes a run
    folder named by run time with per-model scores and the report tables."""
    test = eligible_rows(latest_snapshot(spark, mr_raw), features)
    run = os.path.join(out, dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S"))
    scored = []
    for name in registry:
        model = ML.load_model(spark, os.path.join(models_dir, name))
        if model is None:
            continue
        path = os.path.join(run, "scores", name)
        (test.select("row_id", "label").join(model.score(test), "row_id")
         .withColumn("model", F.lit(name)).write.mode("overwrite").parquet(path))
        scored.append(path)
    if not scored:
        raise ValueError("no saved model to compare")
    rows = spark.read.parquet(*scored)
    comparison = M.model_comparison(rows, registry)
    comparison.write.mode("overwrite").parquet(os.path.join(run, "comparison"))
    M.confusion_matrix(rows).write.mode("overwrite").parquet(os.path.join(run, "confusion"))
    M.probability_histogram(rows).write.mode("overwrite").parquet(os.path.join(run, "histogram"))
    M.roc_curve(rows).write.mode("overwrite").parquet(os.path.join(run, "roc"))
    # Models with no test row still get a row: metrics 0, AUC null.
    present = spark.createDataFrame([(m,) for m in registry
                                     if os.path.basename(m) in {os.path.basename(p) for p in scored}],
                                    "model string")
    return (present.join(spark.read.parquet(os.path.join(run, "comparison")), "model", "left")
            .select("model", M.registry_ordinal(F.col("model"), registry).cast("int").alias("ordinal"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("accuracy", "precision", "recall", "f1")],
                    "auc"))


def walk_forward(eligible: DataFrame, features: Sequence[str], out: str, name: str = "logistic", **options) -> DataFrame:
    """month, train_rows, test_rows, accuracy, f1, auc: for each month, a model
    fitted on all earlier months is tested on it. Months before which a class
    is missing are left out. ``eligible`` has a date column ``month``."""
    spark = eligible.sparkSession
    counts = eligible.groupBy("month").agg(F.count_if(F.col("label") == 1).alias("ones"), F.count("*").alias("n")).orderBy("month").collect()
    sizes, ones, n = [], 0, 0
    for c in counts:
        if 0 < ones < n:
            month = F.col("month") == F.lit(c.month)
            model = ML.fit_model(name, eligible.where(F.col("month") < F.lit(c.month)).drop("month"), features, **options)
            test = eligible.where(month)
            (test.select("row_id", "label").join(model.score(test), "row_id").withColumn("model", F.lit(str(c.month)))
             .select("model", "row_id", "label", "probability").write.mode("overwrite").parquet(os.path.join(out, f"month={c.month}")))
            sizes.append((c.month, n, c.n))
        ones, n = ones + c.ones, n + c.n
    tested = spark.createDataFrame(sizes, "month date, train_rows bigint, test_rows bigint")
    if not sizes:
        return tested.selectExpr("*", "double(null) AS accuracy", "double(null) AS f1", "double(null) AS auc")
    metrics = M.model_comparison(spark.read.parquet(*[os.path.join(out, f"month={m}") for m, *_ in sizes]))
    return (tested.join(metrics, F.col("month").cast("string") == F.col("model"), "left")
            .select("month", "train_rows", "test_rows", "accuracy", "f1", "auc"))


# Query entry points over a table folder ------------------------------------------

def run_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    from reviewgate.learners.prepare import run_stratified_split as split_query
    return split_query(spark, root)


def _learner(spark: SparkSession, root: str, name: str) -> DataFrame:
    return train_model_job(spark, root, name).select("row_id", "label", "probability")


def run_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return _learner(spark, root, "gbdt")


def run_kernel_svm(spark: SparkSession, root: str) -> DataFrame:
    return _learner(spark, root, "svm")


def run_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _learner(spark, root, "random_forest")


def run_mlp(spark: SparkSession, root: str) -> DataFrame:
    return _learner(spark, root, "mlp")


def run_train_gbdt_job(spark: SparkSession, root: str) -> DataFrame:
    return train_model_job(spark, root, "gbdt")


def run_gbdt_trees(spark: SparkSession, root: str) -> DataFrame:
    """The trees of the trained booster, one row for each node; the features with the
    greatest total gain are written with the other reports of the training job."""
    work = new_work_dir(spark, "gbdt_trees")
    train_model_job(spark, root, "gbdt", work)
    return spark.read.parquet(os.path.join(work, "models", "gbdt", "trees"))


def run_train_logistic_job(spark: SparkSession, root: str) -> DataFrame:
    return train_model_job(spark, root, "logistic")


def run_train_svm_job(spark: SparkSession, root: str) -> DataFrame:
    return train_model_job(spark, root, "svm")


def run_train_knn_job(spark: SparkSession, root: str) -> DataFrame:
    return train_model_job(spark, root, "knn")


def run_train_random_forest_job(spark: SparkSession, root: str) -> DataFrame:
    return train_model_job(spark, root, "random_forest")


def run_train_mlp_job(spark: SparkSession, root: str) -> DataFrame:
    return train_model_job(spark, root, "mlp")


def exported_network(eligible: DataFrame, features: Sequence[str], penalty: float = 0.0001) -> DataFrame:
    """layer, unit, input, value: the weights of a network trained on all rows, for use elsewhere.
    ``penalty`` is shared among the rows, so more rows weigh more against it. Empty if a class is absent."""
    spark = eligible.sparkSession
    classes = {r["label"]: r["count"] for r in eligible.groupBy("label").count().collect()}
    if len(classes) < 2:
        return spark.createDataFrame([], WEIGHT_SCHEMA)
    model = ML.fit_mlp(eligible, features, NetworkSettings(penalty=penalty / sum(classes.values())))
    return spark.createDataFrame(weight_rows(model.extra["layers"]), WEIGHT_SCHEMA)


def run_mlp_weights(spark: SparkSession, root: str) -> DataFrame:
    return exported_network(*load_eligible(spark, root))


def run_train_all_job(spark: SparkSession, root: str) -> DataFrame:
    return train_all_job(spark, root)


def run_logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    eligible, features = load_eligible(spark, root)
    work = new_work_dir(spark, "logistic_fit")
    split = shared_split(spark, eligible, work)
    model = ML.fit_logistic(split.where(F.col("part") == "train"), features)
    return spark.createDataFrame(ML.logistic_coefficients(model), "feature string, coefficient double")


def knn_pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Neighbour pairs of pending rows among all eligible rows, standardised
    with the eligible rows' statistics, plus the eligible rows."""
    features = catalogue_features(read_table(spark, root, "feature_catalogue"))
    mr = read_table(spark, root, "merge_requests")
    train = materialized(distinct_deliveries(eligible_rows(mr, features), "row_id"))
    pending = materialized(distinct_deliveries(pending_rows(mr, features), "row_id"))
    params = standard_scale_params(train, features)
    scaled_train = apply_scale(train, params)
    return neighbours.knn_join(apply_scale(pending, params), scaled_train, features), scaled_train


def run_knn_join(spark: SparkSession, root: str) -> DataFrame:
    return knn_pairs(spark, root)[0]


def run_knn_classify(spark: SparkSession, root: str) -> DataFrame:
    pairs, train = knn_pairs(spark, root)
    scores = neighbours.knn_scores(pairs, train)
    return scores.select(F.col("query_row_id").alias("row_id"), "probability",
                         decision(F.col("probability")).alias("decision"))


def run_model_save_load(spark: SparkSession, root: str, name: str = "logistic") -> DataFrame:
    """Fits a model, saves it, loads it in a new session and scores every
    eligible row with both copies."""
    work = new_work_dir(spark, "save_load")
    eligible, features = load_eligible(spark, root)
    split = shared_split(spark, eligible, work)
    model = ML.fit_model(name, split.where(F.col("part") == "train"), features)
    path = os.path.join(work, "model")
    ML.save_model(model, path)
    ML.save_model(model, path)  # a second save replaces the first
    other = spark.newSession()
    loaded = ML.load_model(other, path)
    rows = other.read.parquet(os.path.join(work, "split"))
    saved = model.score(eligible).withColumnRenamed("probability", "probability_saved")
    again = loaded.score(rows).withColumnRenamed("probability", "probability_loaded")
    return saved.join(again, "row_id")


def run_batch_score(spark: SparkSession, root: str, name: str = "logistic") -> DataFrame:
    """Scores every pending MR version with a saved model."""
    work = new_work_dir(spark, "batch_score")
    eligible, features = load_eligible(spark, root)
    split = shared_split(spark, eligible, work)
    path = os.path.join(work, "model")
    ML.save_model(ML.fit_model(name, split.where(F.col("part") == "train"), features), path)
    model = ML.load_model(spark, path)
    pending = pending_rows(read_distinct(spark, root, "merge_requests"), features)
    return model.score(pending).select("row_id", F.lit(name).alias("model"), "probability",
                                       decision(F.col("probability")).alias("decision"))


def model_facts(spark: SparkSession, models_dir: str, registry: Sequence[str] = REGISTRY) -> DataFrame:
    """Training rows of every saved model, kNN's k and the SVM's support vectors."""
    facts = []
    for name in registry:
        model = ML.load_model(spark, os.path.join(models_dir, name))
        if model is not None:
            facts.append((name, "train_rows", model.train_rows))
            facts += [(name, fact, int(model.extra[fact])) for fact in ("k", "support_vectors") if fact in model.extra]
    return spark.createDataFrame(facts, "model string, fact string, value long")


def run_model_facts(spark: SparkSession, root: str) -> DataFrame:
    """Trains every model, then states the facts of the saved ones."""
    work = new_work_dir(spark, "model_facts")
    train_all_job(spark, root, work)
    return model_facts(spark, os.path.join(work, "models"))


def run_compare_models_job(spark: SparkSession, root: str) -> DataFrame:
    """Trains every model on all batches but the newest, then compares them on that one."""
    work = new_work_dir(spark, "compare")
    train_all_job(spark, root, work, newest_batch=False)
    features = catalogue_features(read_table(spark, root, "feature_catalogue"))
    return compare_models_job(spark, read_table(spark, root, "merge_requests"),
                              os.path.join(work, "models"), os.path.join(work, "runs"), features)


def run_walk_forward_job(spark: SparkSession, root: str) -> DataFrame:
    features = catalogue_features(read_table(spark, root, "feature_catalogue"))
    month = F.trunc("created_at", "month").alias("month")
    eligible = materialized(eligible_rows(read_distinct(spark, root, "merge_requests"), features, month))
    return walk_forward(eligible, features, new_work_dir(spark, "walk_forward"))
