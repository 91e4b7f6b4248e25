"""Rule labelling of MR versions.

All operators here are narrow projections or filters: no shuffle beyond the
de-duplication of repeated deliveries, and the cascade runs inside one
generated code block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.config import FEATURES, LABEL, PENDING
from reviewgate.functions import rules as R
from reviewgate.sources.tables import catalogue_features, read_distinct, read_table

CASCADE = "_cascade"


def with_cascade(mr: DataFrame) -> DataFrame:
    """Adds the cascade outcome struct (label, reason, rule) as ``_cascade``."""
    return mr.withColumn(CASCADE, R.cascade())


def rule_cascade(mr: DataFrame) -> DataFrame:
    """row_id, label, reason, rule: the first rule that holds, else the scorecard."""
    return with_cascade(mr).select(
        "row_id",
        F.col(f"{CASCADE}.label").alias("label"),
        F.col(f"{CASCADE}.reason").alias("reason"),
        F.col(f"{CASCADE}.rule").alias("rule"),
    )


def merge_scores(mr: DataFrame) -> DataFrame:
    """row_id, raw_score (before clamping), score (0..100)."""
    raw = R.raw_score()
    return mr.select("row_id", raw.alias("raw_score"), R.clamp_score(raw).alias("score"))


def with_incremental_label(mr: DataFrame, skip_labeled: bool = True) -> DataFrame:
    """Adds ``label``, ``reason`` and ``method`` to every row.

    With ``skip_labeled`` only pending rows (label -1) are labelled by the
    cascade; every other row, a null label included, keeps its label with a
    null reason and method 'kept'. Without it every row is relabelled.
    Applying it to its own output changes no label.
    """
    label, reason, rule = (F.col(f"{CASCADE}.{part}") for part in ("label", "reason", "rule"))
    method = F.when(rule == R.SCORE_RULE, F.lit("score")).otherwise(F.lit("rule"))
    pending = (F.col(LABEL) == PENDING) if skip_labeled else F.lit(True)
    return with_cascade(mr).withColumns({
        "label": F.when(pending, label).otherwise(F.col(LABEL)),
        "reason": F.when(pending, reason),
        "method": F.when(pending, method).otherwise(F.lit("kept")),
    }).drop(CASCADE)


def incremental_label(mr: DataFrame, skip_labeled: bool = True) -> DataFrame:
    """row_id, label, reason, method."""
    return with_incremental_label(mr, skip_labeled).select("row_id", "label", "reason", "method")


def labelled_filter(mr: DataFrame) -> DataFrame:
    """Drops pending rows (label -1); a null label is kept."""
    return mr.where(F.col(LABEL).isNull() | (F.col(LABEL) != PENDING))


def feature_vector(features: Sequence[str] = FEATURES):
    """The features as ARRAY<DOUBLE> in the given order; nulls stay in place."""
    return F.array(*[F.col(f).cast("double") for f in features])


def feature_projection(mr: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """row_id, features (ARRAY<DOUBLE> in catalogue order), label."""
    return mr.select("row_id", feature_vector(features).alias("features"),
                     F.col(LABEL).alias("label"))


def complete_features(features: Sequence[str] = FEATURES):
    """True when none of the features is null (or NaN)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & R.feature_column(f).isNotNull()
    return cond


# Query entry points over a table folder -------------------------------------

def run_rule_cascade(spark: SparkSession, root: str) -> DataFrame:
    return rule_cascade(read_distinct(spark, root, "merge_requests"))


def run_merge_score(spark: SparkSession, root: str) -> DataFrame:
    return merge_scores(read_distinct(spark, root, "merge_requests"))


def run_incremental_label(spark: SparkSession, root: str) -> DataFrame:
    return incremental_label(read_distinct(spark, root, "merge_requests"))


def run_labelled_filter(spark: SparkSession, root: str) -> DataFrame:
    mr = read_distinct(spark, root, "merge_requests")
    return labelled_filter(mr).select("row_id", "mr_id", LABEL)


def run_feature_projection(spark: SparkSession, root: str) -> DataFrame:
    features = catalogue_features(read_table(spark, root, "feature_catalogue"))
    return feature_projection(read_distinct(spark, root, "merge_requests"), features)
