"""Reports over logged training runs and exported model parameters.

Training logs hold one row per boosting round (at most a thousand per run),
and parameter exports one row per feature (and hidden unit); the per-run
windows here therefore see bounded groups, while runs spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewgate.sources.tables import read_table

TOP_FEATURES = 15
PATIENCE = 50
# Largest feature catalogue broadcast to the tasks that describe features.
MAX_CATALOGUE_ROWS = 10_000


def current_rounds(log: DataFrame) -> DataFrame:
    """One row per (run_id, round): the latest logged_at (ties: greater valid_auc),
    with ``logged`` the number of rows seen for the pair."""
    best = F.max_by(F.struct("model", "train_auc", "valid_auc"),
                    F.struct("logged_at", F.coalesce("valid_auc", F.lit(float("-inf")))))
    return (log.groupBy("run_id", "round")
            .agg(best.alias("k"), F.count(F.lit(1)).alias("logged"))
            .select("run_id", "round", "k.model", "k.train_auc", "k.valid_auc", "logged"))


def early_stopping(log: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """run_id, model, stop_round, best_round, best_valid_auc, train_auc_at_best.

    Over the rounds with a validation AUC, in round order: the best round is
    the first to reach the highest AUC so far (strict gains only); training
    stops at the first round ``patience`` logged rounds after the best one
    without a gain, else at the last round.
    """
    rounds = current_rounds(log)
    scored = rounds.where(F.col("valid_auc").isNotNull())
    by_run = Window.partitionBy("run_id").orderBy("round")
    prefix = by_run.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = (scored
            .withColumn("pos", F.row_number().over(by_run))
            .withColumn("prev_max", F.max("valid_auc").over(prefix)))
    gain = F.col("prev_max").isNull() | (F.col("valid_auc") > F.col("prev_max"))
    step = step.withColumn("best_pos", F.max(F.when(gain, F.col("pos"))).over(upto))
    step = step.withColumn("stopping", (F.col("pos") - F.col("best_pos")) >= patience)
    # The stop is the first stopping position, else the last position.
    per_run = step.groupBy("run_id").agg(
        F.coalesce(F.min(F.when(F.col("stopping"), F.col("pos"))), F.max("pos")).alias("stop_pos"))
    at_stop = (step.join(per_run, "run_id").where(F.col("pos") == F.col("stop_pos"))
               .select("run_id", F.col("round").alias("stop_round"), F.col("best_pos")))
    best = step.select("run_id", F.col("pos").alias("best_pos"), F.col("round").alias("best_round"),
                       F.col("valid_auc").alias("best_valid_auc"), F.col("train_auc").alias("train_auc_at_best"))
    models = rounds.groupBy("run_id").agg(F.max("model").alias("model"))
    return (models.join(at_stop.join(best, ["run_id", "best_pos"]), "run_id", "left")
            .select("run_id", "model", "stop_round", "best_round", "best_valid_auc", "train_auc_at_best"))


def training_curve_summary(log: DataFrame) -> DataFrame:
    """run_id, model, rounds, restarts, last_round, final_valid_auc,
    peak_valid_auc, final_gap."""
    rounds = current_rounds(log)
    final = F.max_by(F.struct("valid_auc", "train_auc"),
                     F.when(F.col("valid_auc").isNotNull(), F.col("round")))
    return (rounds.groupBy("run_id")
            .agg(F.max("model").alias("model"), F.count(F.lit(1)).alias("rounds"),
                 F.count_if(F.col("logged") > 1).alias("restarts"),
                 F.max("round").alias("last_round"), final.alias("f"),
                 F.max("valid_auc").alias("peak_valid_auc"))
            .select("run_id", "model", "rounds", "restarts", "last_round",
                    F.col("f.valid_auc").alias("final_valid_auc"), "peak_valid_auc",
                    (F.col("f.train_auc") - F.col("f.valid_auc")).alias("final_gap")))


# Feature importance --------------------------------------------------------------

def small_catalogue(catalogue: DataFrame) -> DataFrame:
    """The catalogue as a size-checked table safe to broadcast."""
    rows = catalogue.select("ordinal", "feature", "feature_group", "description") \
        .limit(MAX_CATALOGUE_ROWS + 1).collect()
    if len(rows) > MAX_CATALOGUE_ROWS:
        raise ValueError("feature catalogue is larger than a configuration table can be")
    return F.broadcast(catalogue.sparkSession.createDataFrame(rows, catalogue.select(
        "ordinal", "feature", "feature_group", "description").schema))


def describe_features(features: DataFrame, catalogue: DataFrame) -> DataFrame:
    """feature, ordinal, feature_group, description (the name when missing)."""
    return (features.select("feature").distinct()
            .join(small_catalogue(catalogue), "feature", "left")
            .select("feature", "ordinal", "feature_group",
                    F.coalesce("description", "feature").alias("description")))


def _top_features(per_feature: DataFrame, catalogue: DataFrame, value: str, k: int) -> DataFrame:
    described = per_feature.join(small_catalogue(catalogue).select("feature", "ordinal", "description"),
                                 "feature", "left")
    w = Window.partitionBy("run_id").orderBy(F.desc(value), F.asc_nulls_last("ordinal"), F.asc("feature"))
    return (described.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .withColumn("description", F.coalesce("description", "feature")))


def gain_importance(params: DataFrame, catalogue: DataFrame, kind: str = "gain",
                    k: int = TOP_FEATURES) -> DataFrame:
    """run_id, rank, feature, importance, description: top k by ``kind`` value."""
    per = params.where(F.col("kind") == kind).select("run_id", "feature", F.col("value").alias("importance"))
    return _top_features(per, catalogue, "importance", k).select(
        "run_id", F.col("rank").cast("int"), "feature", "importance", "description")


def impurity_importance(params: DataFrame, catalogue: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    return gain_importance(params, catalogue, kind="impurity", k=k)


def coefficient_importance(params: DataFrame, catalogue: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """run_id, rank, feature, coefficient, abs_coefficient, description."""
    per = (params.where(F.col("kind") == "coefficient")
           .select("run_id", "feature", F.col("value").alias("coefficient"),
                   F.abs("value").alias("abs_coefficient")))
    return _top_features(per, catalogue, "abs_coefficient", k).select(
        "run_id", F.col("rank").cast("int"), "feature", "coefficient", "abs_coefficient", "description")


def weight_importance(params: DataFrame, catalogue: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """run_id, rank, feature, importance (mean |first-layer weight|), description."""
    per = (params.where(F.col("kind") == "layer1_weight")
           .groupBy("run_id", "feature").agg(F.avg(F.abs("value")).alias("importance")))
    return _top_features(per, catalogue, "importance", k).select(
        "run_id", F.col("rank").cast("int"), "feature", "importance", "description")


# Query entry points over a table folder ----------------------------------------

# Runs of all models --------------------------------------------------------------------

def compare_runs(status: DataFrame, old_job: int | None = None, new_job: int | None = None) -> DataFrame:
    """model, old_job, new_job, AUC and F1 of each and their change, and
    ``may_replace``: whether the new model is at least as good in both.

    Without ids, the two runs reported last are compared. A run is as old as
    its first report; of a model's reports in a run the latest counts.
    """
    if new_job is None or old_job is None:
        runs = status.groupBy("job_id").agg(F.min("reported_at").alias("first")).orderBy(F.desc("first"), F.desc("job_id"))
        last = [r.job_id for r in runs.limit(3).collect()]
        new_job = last[0] if new_job is None and last else new_job
        old_job = next((j for j in last if j != new_job), None) if old_job is None else old_job
    tp, fp, fn = F.col("r.tp"), F.col("r.fp"), F.col("r.fn")
    errors = 2 * tp + fp + fn
    ok = F.col("r.status") == "ok"
    latest = F.max_by(F.struct("status", "auc", "tp", "fp", "fn"), F.struct("reported_at", "status_id"))
    reports = (status.where(F.col("job_id").isin([j for j in (old_job, new_job) if j is not None]))
               .groupBy("job_id", "model").agg(latest.alias("r"))
               .select("job_id", "model", F.when(ok, F.col("r.auc")).alias("auc"),
                       F.when(ok, F.when(errors > 0, 2 * tp / errors).when(errors == 0, 0.0)).alias("f1")))

    def side(job: int | None, value: str):
        return F.max(F.when(F.col("job_id") == F.lit(job), F.col(value)))

    both = reports.groupBy("model").agg(*[
        side(job, value).alias(f"{name}_{value}") for name, job in (("old", old_job), ("new", new_job)) for value in ("auc", "f1")])
    better = [F.col(f"new_{v}") >= F.coalesce(f"old_{v}", f"new_{v}") for v in ("auc", "f1")]
    return both.select(
        "model", F.lit(old_job).cast("bigint").alias("old_job"), F.lit(new_job).cast("bigint").alias("new_job"),
        "old_auc", "new_auc", (F.col("new_auc") - F.col("old_auc")).alias("auc_change"),
        "old_f1", "new_f1", (F.col("new_f1") - F.col("old_f1")).alias("f1_change"),
        F.coalesce(better[0] & better[1], F.lit(False)).alias("may_replace"))


def run_compare_runs(spark: SparkSession, root: str) -> DataFrame:
    return compare_runs(read_table(spark, root, "run_status"))


def run_early_stopping(spark: SparkSession, root: str) -> DataFrame:
    return early_stopping(read_table(spark, root, "training_log"))


def run_training_curve_summary(spark: SparkSession, root: str) -> DataFrame:
    return training_curve_summary(read_table(spark, root, "training_log"))


def _params(spark: SparkSession, root: str):
    return read_table(spark, root, "model_params"), read_table(spark, root, "feature_catalogue")


def run_describe_features(spark: SparkSession, root: str) -> DataFrame:
    return describe_features(*_params(spark, root))


def run_gain_importance(spark: SparkSession, root: str) -> DataFrame:
    return gain_importance(*_params(spark, root))


def run_impurity_importance(spark: SparkSession, root: str) -> DataFrame:
    return impurity_importance(*_params(spark, root))


def run_coefficient_importance(spark: SparkSession, root: str) -> DataFrame:
    return coefficient_importance(*_params(spark, root))


def run_weight_importance(spark: SparkSession, root: str) -> DataFrame:
    return weight_importance(*_params(spark, root))
