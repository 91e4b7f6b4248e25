"""Evaluation of logged model scores: decisions, confusion counts, metrics,
histograms, exact ROC and AUC, sweeps, calibration and model comparison.

Evaluation rows are the current score of each (model, MR version): the
latest ``scored_at`` (ties: greater ``score_id``), with rows whose label or
probability is unknown left out. Every report aggregates with map-side
partial aggregates keyed by model, so one busy model never lands in one
task; the ordered statistics (ROC, AUC) go through value ranges
(:mod:`reviewgate.operators.ordered`) instead of a window over a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewgate.config import METRIC_BAR, REGISTRY, THRESHOLD
from reviewgate.functions.columns import (
    decision, histogram_bin, in_unit_interval, ratio_or_null, ratio_or_zero, utc_date,
)
from reviewgate.operators.ordered import running_totals
from reviewgate.session import materialized
from reviewgate.sources.tables import read_distinct, read_table


# Current scores -------------------------------------------------------------------

def current_scores(scores: DataFrame, count_scores: bool = True) -> DataFrame:
    """One row per (model, row_id): the latest score (ties: greater score_id).

    Repeated deliveries are identical, so taking the maximum needs no prior
    de-duplication; ``scores`` counts distinct score ids when asked.
    """
    kept = F.max_by(F.struct("model_version", "label", "probability", "scored_at"),
                    F.struct("scored_at", "score_id")).alias("k")
    aggs = [kept]
    if count_scores:
        aggs.append(F.count_distinct("score_id").alias("scores"))
    out = scores.groupBy("model", "row_id").agg(*aggs)
    cols = ["model", "row_id", "k.model_version", "k.label", "k.probability", "k.scored_at"]
    return out.select(*cols, *(["scores"] if count_scores else []))


def evaluation_rows(scores: DataFrame) -> DataFrame:
    """model, row_id, model_version, label, probability of current, complete scores."""
    return (current_scores(scores, count_scores=False)
            .where(F.col("label").isNotNull() & F.col("probability").isNotNull()))


def threshold_decisions(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """score_id, model, row_id, probability, decision."""
    return scores.select("score_id", "model", "row_id", "probability",
                         decision(F.col("probability"), threshold).alias("decision"))


def force_reject(scores: DataFrame, mr: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """score_id, decision, final, forced: reject any MR that touches payment
    code or whose build failed; a null flag does not force."""
    flags = mr.select("row_id", "involves_payment", "ci_build_passed")
    joined = scores.select("score_id", "row_id", "probability").join(flags, "row_id", "left")
    dec = decision(F.col("probability"), threshold)
    force = F.coalesce((F.col("involves_payment") == 1) | (F.col("ci_build_passed") == 0), F.lit(False))
    return joined.select(
        "score_id", dec.alias("decision"),
        F.when(force, F.lit(0)).otherwise(dec).alias("final"),
        (force & F.coalesce(dec == 1, F.lit(False))).alias("forced"))


# Confusion counts and the metrics built on them ------------------------------------

def confusion_counts(rows: DataFrame, keys: Sequence[str] = ("model",),
                     threshold: float = THRESHOLD) -> DataFrame:
    """keys, tn, fp, fn, tp, n."""
    pred = F.col("probability") >= F.lit(float(threshold))
    pos = F.col("label") == 1
    neg = F.col("label") == 0
    return rows.groupBy(*keys).agg(
        F.count_if(neg & ~pred).alias("tn"), F.count_if(neg & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"),
        F.count(F.lit(1)).alias("n"))


def metric_columns():
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return [
        ratio_or_zero(tp + tn, n).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def confusion_matrix(rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """model, actual, predicted, rows, row_share (four rows per model)."""
    c = confusion_counts(rows, threshold=threshold)
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("rows"),
                 ratio_or_null(F.col(name), F.col(other) + F.col(name)).alias("row_share"))
        for a, p, name, other in ((0, 0, "tn", "fp"), (0, 1, "fp", "tn"),
                                  (1, 0, "fn", "tp"), (1, 1, "tp", "fn"))
    ])
    return c.select("model", F.explode(cells).alias("c")).select("model", "c.*")


def classification_metrics(rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """model, n, accuracy, precision, recall, f1."""
    return confusion_counts(rows, threshold=threshold).select("model", "n", *metric_columns())


def probability_histogram(rows: DataFrame, bins: int = 20) -> DataFrame:
    """model, label, bin, rows for probabilities in 0..1."""
    return (rows.where(in_unit_interval(F.col("probability")))
            .groupBy("model", "label", histogram_bin(F.col("probability"), bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows")))


def calibration_table(rows: DataFrame, bins: int = 10) -> DataFrame:
    """model, bin, rows, mean_probability, positive_rate.

    Probabilities are summed as exact decimals (12 places), so the mean does
    not depend on the order in which partitions are added up."""
    p = F.col("probability")
    b = F.least(F.floor(p * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return (rows.where(in_unit_interval(p))
            .groupBy("model", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.sum(p.cast("decimal(30,12)")).cast("double") / F.count(F.lit(1))).alias("mean_probability"),
                 F.avg((F.col("label") == 1).cast("double")).alias("positive_rate")))


def threshold_sweep(rows: DataFrame, steps: int = 19, step: float = 0.05) -> DataFrame:
    """model, threshold, tp, fp, fn, tn, precision, recall, f1 for thresholds
    k * step, k = 1..steps, in one pass over the rows."""
    thresholds = [k * step for k in range(1, steps + 1)]
    p, y = F.col("probability"), F.col("label")
    aggs = [F.count_if(y == 1).alias("P"), F.count_if(y == 0).alias("N")]
    for k, t in enumerate(thresholds):
        aggs.append(F.count_if((y == 1) & (p >= F.lit(t))).alias(f"tp{k}"))
        aggs.append(F.count_if((y == 0) & (p >= F.lit(t))).alias(f"fp{k}"))
    per_model = rows.groupBy("model").agg(*aggs)
    points = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"tp{k}").alias("tp"), F.col(f"fp{k}").alias("fp"),
                 (F.col("P") - F.col(f"tp{k}")).alias("fn"), (F.col("N") - F.col(f"fp{k}")).alias("tn"))
        for k, t in enumerate(thresholds)
    ])
    long = per_model.select("model", F.explode(points).alias("s")).select("model", "s.*")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select("model", "threshold", "tp", "fp", "fn", "tn",
                       ratio_or_zero(tp, tp + fp).alias("precision"),
                       ratio_or_zero(tp, tp + fn).alias("recall"),
                       ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"))


# Exact ROC and AUC ---------------------------------------------------------------

def _per_score(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))


def roc_auc(rows: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """keys, positives, negatives, auc: the exact area under the ROC curve,
    a tied positive-negative pair counting one half; null with one class.

    The pair count is summed as an exact integer (DECIMAL(38,0)), so the
    result does not depend on summation order.
    """
    keys = list(keys)
    ordered = running_totals(_per_score(rows, keys), keys, "probability", ["neg"])
    neg_below = F.col("cum_neg") - F.col("neg")
    twice_u = (F.col("pos").cast("decimal(38,0)")
               * (2 * neg_below + F.col("neg")).cast("decimal(38,0)"))
    per_key = ordered.groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(twice_u).alias("twice_u"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when(pairs > 0, F.col("twice_u").cast("double") / (2.0 * pairs))
    return per_key.select(*keys, "positives", "negatives", auc.alias("auc"))


def roc_curve(rows: DataFrame) -> DataFrame:
    """model, point, threshold, fpr, tpr: one point per distinct probability in
    descending order after the origin, inner collinear points dropped."""
    per = materialized(_per_score(rows, ["model"]).withColumn("desc_order", -F.col("probability")))
    cum = running_totals(per, ["model"], "desc_order", ["pos", "neg"],
                         materialize=False)
    first = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    last = F.col("next_pos").isNull()
    straight = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    kept = cum.where(first | last | ~straight).withColumn("one", F.lit(1))
    numbered = running_totals(kept.select("model", "desc_order", "probability", "cum_pos", "cum_neg", "one"),
                              ["model"], "desc_order", ["one"])
    totals = per.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    points = numbered.select("model", F.col("cum_one").cast("int").alias("point"),
                             F.col("probability").alias("threshold"),
                             F.col("cum_neg").alias("fp"), F.col("cum_pos").alias("tp"))
    origin = totals.select("model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"))
    return (points.unionByName(origin).join(totals, "model")
            .select("model", "point", "threshold",
                    ratio_or_null(F.col("fp"), F.col("N")).alias("fpr"),
                    ratio_or_null(F.col("tp"), F.col("P")).alias("tpr")))


def approx_auc_binned(rows: DataFrame, bins: int = 10_000) -> DataFrame:
    """model, auc_estimate from per-model histograms of ``bins`` equal bins:
    pairs in the same bin count one half. The histogram is small and fixed in
    size, so its running sums need no value ranges."""
    p = F.least(F.greatest(F.col("probability"), F.lit(0.0)), F.lit(1.0))
    b = F.least(F.floor(p * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    hist = rows.groupBy("model", b.alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    w = Window.partitionBy("model").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    per = below.groupBy("model").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("u"))
    pairs = F.col("P").cast("double") * F.col("N").cast("double")
    return per.select("model", F.when(pairs > 0, F.col("u") / pairs).alias("auc_estimate"))


# Comparison across models ------------------------------------------------------------

def registry_ordinal(model, registry: Sequence[str] = REGISTRY):
    """1-based registry position; null for a model outside the registry."""
    expr = None
    for i, name in enumerate(registry, start=1):
        expr = F.when(model == name, F.lit(i)) if expr is None else expr.when(model == name, F.lit(i))
    return expr


def model_comparison(rows: DataFrame, registry: Sequence[str] = REGISTRY) -> DataFrame:
    """model, ordinal, accuracy, precision, recall, f1, auc per model present;
    models outside the registry follow it, by name."""
    metrics = classification_metrics(rows).drop("n")
    auc = roc_auc(rows).select("model", "auc")
    joined = metrics.join(auc, "model")
    known = registry_ordinal(F.col("model"), registry)
    # At most one row per model: the ordering window runs on the small result.
    extra = F.dense_rank().over(Window.partitionBy(known.isNull()).orderBy("model"))
    return joined.select(
        "model", F.coalesce(known, F.lit(len(registry)) + extra).cast("int").alias("ordinal"),
        "accuracy", "precision", "recall", "f1", "auc")


def metric_report(comparison: DataFrame, bar: float = METRIC_BAR) -> DataFrame:
    """model, metric, value, meets_bar (value >= bar; null when value is)."""
    names = ("accuracy", "precision", "recall", "f1", "auc")
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names])
    long = comparison.select("model", F.explode(cells).alias("c")).select("model", "c.*")
    return long.withColumn("meets_bar", F.col("value") >= F.lit(bar))


def model_version_comparison(rows: DataFrame) -> DataFrame:
    """model, model_version, n, f1, auc."""
    keys = ["model", "model_version"]
    counts = confusion_counts(rows, keys=keys)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    auc = roc_auc(rows, keys=keys).select(*keys, "auc")
    return counts.join(auc, keys).select(
        *keys, "n", ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"), "auc")


def best_model_selection(comparison: DataFrame) -> DataFrame:
    """model, auc, runner_up, gap: the highest AUC, ties to the earlier model."""
    # At most one row per model, so this ordering runs on a tiny table.
    w = Window.orderBy(F.desc("auc"), F.asc("ordinal"))
    ranked = comparison.where(F.col("auc").isNotNull()).withColumn("pos", F.row_number().over(w))
    top = ranked.agg(
        F.max(F.when(F.col("pos") == 1, F.col("model"))).alias("model"),
        F.max(F.when(F.col("pos") == 1, F.col("auc"))).alias("auc"),
        F.max(F.when(F.col("pos") == 2, F.col("model"))).alias("runner_up"),
        F.max(F.when(F.col("pos") == 2, F.col("auc"))).alias("runner_up_auc"))
    return top.select("model", "auc", "runner_up", (F.col("auc") - F.col("runner_up_auc")).alias("gap"))


def metrics_by_repo(rows: DataFrame, mr: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """model, repo, n, accuracy, f1 of current scores joined to their MR."""
    joined = rows.join(mr.select("row_id", "repo"), "row_id")
    c = confusion_counts(joined, keys=("model", "repo"), threshold=threshold)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    return c.select("model", "repo", "n", ratio_or_zero(tp + tn, n).alias("accuracy"),
                    ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"))


def score_drift_daily(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """model, day, scores, mean_probability, merge_share over every score."""
    p = F.col("probability")
    return (scores.where(p.isNotNull())
            .groupBy("model", utc_date(F.col("scored_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("scores"), F.avg(p).alias("mean_probability"),
                 F.avg((p >= F.lit(float(threshold))).cast("double")).alias("merge_share")))


# Query entry points over a table folder ------------------------------------------------

def _rows(spark: SparkSession, root: str) -> DataFrame:
    return evaluation_rows(read_table(spark, root, "score_log"))


def run_score_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    return current_scores(read_table(spark, root, "score_log"))


def run_threshold_decision(spark: SparkSession, root: str) -> DataFrame:
    return threshold_decisions(read_distinct(spark, root, "score_log"))


def run_force_reject(spark: SparkSession, root: str) -> DataFrame:
    return force_reject(read_distinct(spark, root, "score_log"),
                        read_distinct(spark, root, "merge_requests"))


def run_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return confusion_matrix(_rows(spark, root))


def run_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return classification_metrics(_rows(spark, root))


def run_probability_histogram(spark: SparkSession, root: str) -> DataFrame:
    return probability_histogram(_rows(spark, root))


def run_calibration_table(spark: SparkSession, root: str) -> DataFrame:
    return calibration_table(_rows(spark, root))


def run_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return threshold_sweep(_rows(spark, root))


def run_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return roc_auc(_rows(spark, root))


def run_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return roc_curve(_rows(spark, root))


def run_approx_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    return approx_auc_binned(_rows(spark, root))


def run_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return model_comparison(_rows(spark, root))


def run_metric_report(spark: SparkSession, root: str) -> DataFrame:
    return metric_report(model_comparison(_rows(spark, root)))


def run_model_version_comparison(spark: SparkSession, root: str) -> DataFrame:
    return model_version_comparison(_rows(spark, root))


def run_best_model_selection(spark: SparkSession, root: str) -> DataFrame:
    return best_model_selection(model_comparison(_rows(spark, root)))


def run_metrics_by_repo(spark: SparkSession, root: str) -> DataFrame:
    return metrics_by_repo(_rows(spark, root), read_distinct(spark, root, "merge_requests"))


def run_score_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    return score_drift_daily(read_distinct(spark, root, "score_log"))
