"""Reports over labelled MR versions: label counts, rule statistics, and
per-repository, per-author, per-month and per-batch views.

Each report is one pass over the de-duplicated MR table with map-side
partial aggregation, so hot repositories or authors only add rows to a
partial aggregate, never to one task. Ordered steps (ranks, running totals)
run on the small aggregated result, never on the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewgate.config import LABEL, PENDING
from reviewgate.functions import rules as R
from reviewgate.functions.columns import (
    MICROS_PER_DAY, MICROS_PER_HOUR, author_key, ratio_or_null, utc_month,
)
from reviewgate.operators.labelling import CASCADE, incremental_label, with_cascade
from reviewgate.sources.tables import read_distinct, read_table


def _labelled():
    return F.col(LABEL).isin(0, 1)


def _unpivot_one_row(df: DataFrame, entries: list[tuple]) -> DataFrame:
    """Explodes a one-row aggregate into rows; ``entries`` are column lists."""
    return df.select(F.explode(F.array(*[F.struct(*cols) for cols in entries])).alias("r")).select("r.*")


# Label counts -----------------------------------------------------------------

def label_distribution(mr: DataFrame) -> DataFrame:
    """label, rows, share of all distinct rows, for each label value present."""
    counts = mr.groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # over at most a handful of label values
    return counts.select("label", "rows", (F.col("rows") / total).alias("share"))


def label_method_counts(labelled: DataFrame) -> DataFrame:
    """by_rule, by_score, total, kept from an incremental labelling run."""
    agg = labelled.agg(
        F.count_if(F.col("method") == "rule").alias("by_rule"),
        F.count_if(F.col("method") == "score").alias("by_score"),
        F.count_if(F.col("method") == "kept").alias("kept"),
    )
    return agg.select("by_rule", "by_score", (F.col("by_rule") + F.col("by_score")).alias("total"), "kept")


def class_balance(labelled: DataFrame, low: float = 0.30, high: float = 0.70) -> DataFrame:
    """labelled, accepts, accept_share, verdict ('low', 'balanced', 'high')."""
    agg = labelled.agg(
        F.count_if(F.col("label").isin(0, 1)).alias("labelled"),
        F.count_if(F.col("label") == 1).alias("accepts"),
    )
    share = ratio_or_null(F.col("accepts"), F.col("labelled"))
    return agg.select(
        "labelled", "accepts", share.alias("accept_share"),
        F.when(share.isNull(), F.lit(None).cast("string"))
        .when(share < low, F.lit("low")).when(share > high, F.lit("high"))
        .otherwise(F.lit("balanced")).alias("verdict"),
    )


def top_reasons(labelled: DataFrame, k: int = 5) -> DataFrame:
    """label, rank, reason, rows: the k commonest reasons per label among rows
    labelled in this run; ties go to the reason seen at the smaller row_id."""
    groups = (labelled.where(F.col("method").isin("rule", "score"))
              .groupBy("label", "reason")
              .agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row")))
    w = Window.partitionBy("label").orderBy(F.desc("rows"), F.asc("first_row"))
    return (groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "reason", "rows"))


# Rule statistics ----------------------------------------------------------------

def rule_hit_counts(mr: DataFrame) -> DataFrame:
    """rule, holds, decides, label for R01..R27 and the SCORE fallback."""
    cascaded = with_cascade(mr)
    decided = F.col(f"{CASCADE}.rule")
    aggs = []
    for rule in R.RULES:
        aggs.append(F.count_if(R.rule_predicate(rule)).alias(f"h_{rule.code}"))
        aggs.append(F.count_if(decided == rule.code).alias(f"d_{rule.code}"))
    aggs.append(F.count_if(decided == R.SCORE_RULE).alias("d_SCORE"))
    one = cascaded.agg(*aggs)
    entries = [(F.lit(r.code).alias("rule"), F.col(f"h_{r.code}").alias("holds"),
                F.col(f"d_{r.code}").alias("decides"), F.lit(r.label).alias("label"))
               for r in R.RULES]
    entries.append((F.lit(R.SCORE_RULE).alias("rule"), F.col("d_SCORE").alias("holds"),
                    F.col("d_SCORE").alias("decides"), F.lit(None).cast("int").alias("label")))
    return _unpivot_one_row(one, entries)


def score_band_histogram(mr: DataFrame) -> DataFrame:
    """score, rows, fallback_rows, passes."""
    score = R.merge_score()
    return (with_cascade(mr)
            .groupBy(score.alias("score"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(f"{CASCADE}.rule") == R.SCORE_RULE).alias("fallback_rows"))
            .select("score", "rows", "fallback_rows", (F.col("score") >= R.SCORE_PASS).alias("passes")))


def rule_vs_human_agreement(mr: DataFrame) -> DataFrame:
    """human_label, rule_label, rows, share: the 2x2 table over human-labelled rows."""
    rule_label = F.col(f"{CASCADE}.label")
    human = F.col(LABEL)
    one = with_cascade(mr.where(_labelled())).agg(*[
        F.count_if((human == h) & (rule_label == r)).alias(f"c{h}{r}") for h in (0, 1) for r in (0, 1)
    ])
    total = sum((F.col(f"c{h}{r}") for h in (0, 1) for r in (0, 1)), F.lit(0))
    entries = [(F.lit(h).alias("human_label"), F.lit(r).alias("rule_label"),
                F.col(f"c{h}{r}").alias("rows"),
                ratio_or_null(F.col(f"c{h}{r}"), total).alias("share"))
               for h in (0, 1) for r in (0, 1)]
    return _unpivot_one_row(one, entries)


def rule_precision(mr: DataFrame) -> DataFrame:
    """rule, rule_label, decided, agreeing, agreement: for every rule (and the
    scorecard, split by its pass or fail) that decides at least one
    human-labelled MR version, how often reviewers reached the same label.
    A rule with low agreement is a candidate for retuning."""
    cascaded = with_cascade(mr.where(_labelled()))
    rule, rule_label = F.col(f"{CASCADE}.rule"), F.col(f"{CASCADE}.label")
    counts = cascaded.groupBy(rule.alias("rule"), rule_label.alias("rule_label")).agg(
        F.count(F.lit(1)).alias("decided"),
        F.count_if(F.col(LABEL) == rule_label).alias("agreeing"))
    return counts.select("rule", "rule_label", "decided", "agreeing",
                         ratio_or_null(F.col("agreeing"), F.col("decided")).alias("agreement"))


# Slices by repository, author and month ------------------------------------------

def repo_label_rates(mr: DataFrame) -> DataFrame:
    """repo, rows, rule_accept_share, human_labelled, human_accept_share."""
    return (with_cascade(mr).groupBy("repo")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(f"{CASCADE}.label") == 1).alias("rule_accepts"),
                 F.count_if(_labelled()).alias("human_labelled"),
                 F.count_if(F.col(LABEL) == 1).alias("human_accepts"))
            .select("repo", "rows",
                    (F.col("rule_accepts") / F.col("rows")).alias("rule_accept_share"),
                    "human_labelled",
                    ratio_or_null(F.col("human_accepts"), F.col("human_labelled")).alias("human_accept_share")))


def author_acceptance(mr: DataFrame) -> DataFrame:
    """Per normalised author: mrs, versions, human_labelled, human_accepts,
    accept_share, repos."""
    return (mr.groupBy(author_key(F.col("author")).alias("author"))
            .agg(F.count_distinct("mr_id").alias("mrs"),
                 F.count(F.lit(1)).alias("versions"),
                 F.count_if(_labelled()).alias("human_labelled"),
                 F.count_if(F.col(LABEL) == 1).alias("human_accepts"),
                 F.count_distinct("repo").alias("repos"))
            .select("author", "mrs", "versions", "human_labelled", "human_accepts",
                    ratio_or_null(F.col("human_accepts"), F.col("human_labelled")).alias("accept_share"),
                    "repos"))


def monthly_label_trend(mr: DataFrame) -> DataFrame:
    """month, rows, rule_accepts, accept_share, top_reject_rule.

    One aggregation to (month, deciding rule, label) counts; the month
    totals and the most frequent rejecting rule come from that small table.
    """
    per_rule = (with_cascade(mr)
                .groupBy(utc_month(F.col("created_at")).alias("month"),
                         F.col(f"{CASCADE}.rule").alias("rule"),
                         F.col(f"{CASCADE}.label").alias("label"))
                .agg(F.count(F.lit(1)).alias("n")))
    totals = per_rule.groupBy("month").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("rule_accepts"),
    )
    # SCORE sorts after every rule code when counts tie.
    order = F.when(F.col("rule") == R.SCORE_RULE, F.lit("~")).otherwise(F.col("rule"))
    w = Window.partitionBy("month").orderBy(F.desc("n"), order)
    top = (per_rule.where(F.col("label") == 0)
           .withColumn("pos", F.row_number().over(w)).where(F.col("pos") == 1)
           .select("month", F.col("rule").alias("top_reject_rule")))
    return (totals.join(top, "month", "left")
            .select("month", F.col("rows").cast("long"), F.col("rule_accepts").cast("long"),
                    (F.col("rule_accepts") / F.col("rows")).alias("accept_share"),
                    "top_reject_rule"))


def mr_version_label_changes(mr: DataFrame) -> DataFrame:
    """For MRs with two or more versions: first and newest rule label."""
    order = F.struct("created_at", "loaded_at", "row_id")
    outcome = F.struct(F.col(f"{CASCADE}.label").alias("label"), F.col(f"{CASCADE}.reason").alias("reason"))
    per_mr = (with_cascade(mr).groupBy("mr_id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.min_by(outcome, order).alias("first"),
                   F.max_by(outcome, order).alias("latest"))
              .where(F.col("versions") >= 2))
    return per_mr.select(
        "mr_id", "versions", F.col("first.label").alias("first_label"),
        F.col("latest.label").alias("latest_label"),
        (F.col("first.label") != F.col("latest.label")).alias("changed"),
        F.col("latest.reason").alias("latest_reason"))


# Delivery health -------------------------------------------------------------------

def late_arrival_report(mr: DataFrame, late_after_micros: int = MICROS_PER_DAY) -> DataFrame:
    """batch, rows, late_rows (delay over a day), max_delay_hours."""
    delay = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("created_at"))
    return (mr.groupBy("batch")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > late_after_micros).alias("late_rows"),
                 F.max(delay).alias("max_delay"))
            .select("batch", "rows", "late_rows",
                    (F.col("max_delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours")))


def duplicate_delivery_report(mr_raw: DataFrame, replies_raw: DataFrame,
                              scores_raw: DataFrame) -> DataFrame:
    """table_name, rows, distinct_keys, repeated_rows, extra_keys per raw table."""
    def one(df: DataFrame, name: str, key: str, extra: str | None) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys")]
        aggs.append(F.count_distinct(extra).alias("extra_keys") if extra
                    else F.lit(None).cast("long").alias("extra_keys"))
        return df.agg(*aggs).select(
            F.lit(name).alias("table_name"), "rows", "distinct_keys",
            (F.col("rows") - F.col("distinct_keys")).alias("repeated_rows"), "extra_keys")
    return (one(mr_raw, "merge_requests", "row_id", "mr_id")
            .unionByName(one(replies_raw, "llm_replies", "reply_id", None))
            .unionByName(one(scores_raw, "score_log", "score_id", None)))


def pending_backlog_by_batch(mr: DataFrame) -> DataFrame:
    """batch, pending, labelled, unknown, cumulative_pending (in batch-name order)."""
    per_batch = mr.groupBy("batch").agg(
        F.count_if(F.col(LABEL) == PENDING).alias("pending"),
        F.count_if(_labelled()).alias("labelled"),
        F.count_if(F.col(LABEL).isNull()).alias("unknown"),
    )
    # One row per batch: the running total runs over the small per-batch table.
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.withColumn("cumulative_pending", F.sum("pending").over(w))


# Query entry points over a table folder ------------------------------------------

def _mr(spark: SparkSession, root: str) -> DataFrame:
    return read_distinct(spark, root, "merge_requests")


def run_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return label_distribution(_mr(spark, root))


def run_label_method_counts(spark: SparkSession, root: str) -> DataFrame:
    return label_method_counts(incremental_label(_mr(spark, root)))


def run_class_balance(spark: SparkSession, root: str) -> DataFrame:
    return class_balance(incremental_label(_mr(spark, root)))


def run_top_reasons(spark: SparkSession, root: str) -> DataFrame:
    return top_reasons(incremental_label(_mr(spark, root)))


def run_rule_precision(spark: SparkSession, root: str) -> DataFrame:
    return rule_precision(_mr(spark, root))


def run_rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return rule_hit_counts(_mr(spark, root))


def run_score_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    return score_band_histogram(_mr(spark, root))


def run_rule_vs_human_agreement(spark: SparkSession, root: str) -> DataFrame:
    return rule_vs_human_agreement(_mr(spark, root))


def run_repo_label_rates(spark: SparkSession, root: str) -> DataFrame:
    return repo_label_rates(_mr(spark, root))


def run_author_acceptance(spark: SparkSession, root: str) -> DataFrame:
    return author_acceptance(_mr(spark, root))


def run_monthly_label_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_label_trend(_mr(spark, root))


def run_mr_version_label_changes(spark: SparkSession, root: str) -> DataFrame:
    return mr_version_label_changes(_mr(spark, root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(_mr(spark, root))


def run_duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_delivery_report(read_table(spark, root, "merge_requests"),
                                     read_table(spark, root, "llm_replies"),
                                     read_table(spark, root, "score_log"))


def run_pending_backlog_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return pending_backlog_by_batch(_mr(spark, root))
