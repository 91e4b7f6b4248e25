"""Profiles of the MR feature table: per-feature statistics, correlation with
the review label, and approximate distinct counts and quantiles.

Per-feature statistics are one wide aggregation (a few running moments per
feature) turned into one row per feature afterwards, so the table is read
once whatever the number of features. Approximate statistics use sketches
(HyperLogLog++, Greenwald-Khanna) whose size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewgate.config import FEATURES, LABEL, PENDING
from reviewgate.functions.columns import author_key
from reviewgate.functions.rules import feature_column
from reviewgate.operators.ordered import running_totals
from reviewgate.session import materialized
from reviewgate.sources.tables import catalogue_features, read_distinct, read_table


def _long_form(one_row: DataFrame, features: Sequence[str], fields) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f).alias("feature"),
                                 *[expr(f).alias(name) for name, expr in fields])
                        for i, f in enumerate(features)])
    return one_row.select(F.explode(entries).alias("e")).select("e.*")


def feature_summary_stats(mr: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """ordinal, feature, non_null, nulls, mean, stddev (population), min_value, max_value."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(features):
        x = feature_column(f).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    one = mr.agg(*aggs)
    idx = {f: i for i, f in enumerate(features)}
    fields = [
        ("non_null", lambda f: F.col(f"n{idx[f]}")),
        ("nulls", lambda f: F.col("_rows") - F.col(f"n{idx[f]}")),
        ("mean", lambda f: F.col(f"m{idx[f]}")),
        ("stddev", lambda f: F.col(f"s{idx[f]}")),
        ("min_value", lambda f: F.col(f"lo{idx[f]}")),
        ("max_value", lambda f: F.col(f"hi{idx[f]}")),
    ]
    return _long_form(one, features, fields)


def feature_label_correlation(mr: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """feature, ordinal, pairs, correlation (Pearson; null when a side is
    constant), rank by |correlation| (ties to the smaller ordinal, nulls last)."""
    labelled = mr.where(F.col(LABEL).isin(0, 1))
    y = F.col(LABEL).cast("double")
    aggs = []
    for i, f in enumerate(features):
        x = feature_column(f).cast("double")
        yy = F.when(x.isNotNull(), y)
        aggs += [F.count(x).alias(f"n{i}"), F.corr(x, yy).alias(f"r{i}"),
                 F.stddev_pop(x).alias(f"sx{i}"), F.stddev_pop(yy).alias(f"sy{i}")]
    one = labelled.agg(*aggs)
    idx = {f: i for i, f in enumerate(features)}

    def corr(f):
        i = idx[f]
        return F.when((F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0), F.col(f"r{i}"))

    long = _long_form(one, features, [("pairs", lambda f: F.col(f"n{idx[f]}")), ("correlation", corr)])
    # One row per feature: the ranking window runs over the 50-row result.
    w = Window.orderBy(F.asc(F.col("correlation").isNull()), F.desc(F.abs("correlation")), "ordinal")
    return long.select("feature", "ordinal", "pairs", "correlation",
                       F.row_number().over(w).cast("int").alias("rank"))


def approx_distinct_authors(mr: DataFrame, rsd: float = 0.01) -> DataFrame:
    """repo, authors: HyperLogLog++ estimate of distinct normalised authors."""
    return mr.groupBy("repo").agg(
        F.approx_count_distinct(author_key(F.col("author")), rsd).alias("authors"))


def approx_quantiles(df: DataFrame, key: str, value: str, out: str,
                     quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """key, q, out: approximate quantiles of ``value`` per ``key``; the rank
    error is at most 1/accuracy of the group size."""
    qs = list(quantiles)
    per = (df.where(F.col(value).isNotNull()).groupBy(key)
           .agg(F.percentile_approx(value, qs, accuracy).alias("v")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("x"))
    return (per.select(key, F.explode(pairs).alias("p"))
            .select(key, F.col("p.q").alias("q"), F.col("p.x").cast("int").alias(out)))


# Query entry points over a table folder ----------------------------------------

def feature_drift(mr: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How far pending rows differ from labelled ones, per catalogue feature:
    row counts and null shares of both sides, and the largest difference
    between their cumulative distributions (0: alike, 1: apart).

    Rows are counted per feature and value before they are sorted, so no
    task sorts the rows of a whole feature.
    """
    features = catalogue_features(catalogue)
    sides = mr.where(F.col(LABEL).isin(0, 1, PENDING)).select(
        (F.col(LABEL) == PENDING).cast("int").alias("pending"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("v"))
    counted = sides.groupBy("v.feature", "v.value").agg(
        F.count_if(F.col("pending") == 0).alias("labelled"), F.count_if(F.col("pending") == 1).alias("waiting"))
    counted = materialized(counted)
    known = F.col("value").isNotNull()
    totals = counted.groupBy("feature").agg(
        F.sum(F.when(known, F.col("labelled")).otherwise(0)).alias("labelled_rows"),
        F.sum(F.when(known, F.col("waiting")).otherwise(0)).alias("pending_rows"),
        F.sum("labelled").alias("all_labelled"), F.sum("waiting").alias("all_pending"))
    running = running_totals(counted.where(known), ["feature"], "value", ["labelled", "waiting"], materialize=False)
    gap = F.abs(F.col("cum_labelled") / F.col("labelled_rows") - F.col("cum_waiting") / F.col("pending_rows"))
    both = (F.col("labelled_rows") > 0) & (F.col("pending_rows") > 0)
    distance = running.join(totals, "feature").where(both).groupBy("feature").agg(F.max(gap).alias("distance"))

    def null_share(rows: str, known_rows: str):
        return F.when(F.col(rows) > 0, (F.col(rows) - F.col(known_rows)) / F.col(rows))

    return (catalogue.select("feature", "ordinal").join(totals, "feature", "left").join(distance, "feature", "left")
            .select("feature", "ordinal", F.coalesce("labelled_rows", F.lit(0)).alias("labelled_rows"),
                    F.coalesce("pending_rows", F.lit(0)).alias("pending_rows"),
                    null_share("all_labelled", "labelled_rows").alias("labelled_null_share"),
                    null_share("all_pending", "pending_rows").alias("pending_null_share"), "distance"))


def run_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return feature_drift(read_distinct(spark, root, "merge_requests"), read_table(spark, root, "feature_catalogue"))


def _features(spark: SparkSession, root: str) -> list[str]:
    return catalogue_features(read_table(spark, root, "feature_catalogue"))


def run_feature_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return feature_summary_stats(read_distinct(spark, root, "merge_requests"), _features(spark, root))


def run_feature_label_correlation(spark: SparkSession, root: str) -> DataFrame:
    return feature_label_correlation(read_distinct(spark, root, "merge_requests"), _features(spark, root))


def run_approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_authors(read_distinct(spark, root, "merge_requests"))


def run_approx_changed_lines_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantiles(read_distinct(spark, root, "merge_requests"), "repo",
                            "total_changed_lines", "lines")
