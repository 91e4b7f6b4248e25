"""Which pending MRs may merge without human review.

Each MR is judged by its current version: the best model that has scored it
decides, and payment code or a failed build always sends it to a reviewer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.config import LABEL, PENDING, REGISTRY
from reviewgate.functions.columns import decision
from reviewgate.operators import metrics as M
from reviewgate.operators.metrics_sql import AUC, EVAL_ROWS
from reviewgate.session import new_work_dir
from reviewgate.sources.tables import read_table

COLUMNS = ("mr_id", "row_id", "model", "probability", "decision", "forced")


def pending_mrs(mr: DataFrame) -> DataFrame:
    """mr_id, row_id and the two review flags of MRs whose newest version is pending."""
    newest = F.max_by(F.struct("row_id", LABEL, "involves_payment", "ci_build_passed"), F.struct("created_at", "loaded_at", "row_id"))
    return (mr.groupBy("mr_id").agg(newest.alias("m")).where(F.col(f"m.{LABEL}") == PENDING)
            .select("mr_id", "m.row_id", "m.involves_payment", "m.ci_build_passed"))


def merge_decisions(mr: DataFrame, scores: DataFrame) -> DataFrame:
    """mr_id, row_id, model, probability, decision, forced for each pending MR.

    Models are ranked by AUC, then by registry order, then by name; unscored MRs are not merged.
    """
    current = M.current_scores(scores, count_scores=False).where(F.col("probability").isNotNull())
    auc = M.roc_auc(M.evaluation_rows(scores)).select("model", "auc")
    order = F.coalesce(M.registry_ordinal(F.col("model"), REGISTRY), F.lit(len(REGISTRY) + 1))
    ranked = current.join(auc, "model", "left").withColumn("rank", F.struct(
        F.col("auc").isNull(), -F.coalesce("auc", F.lit(0.0)), order, "model"))
    best = ranked.groupBy("row_id").agg(F.min_by(F.struct("model", "probability"), "rank").alias("s"))
    wanted = F.coalesce(decision(F.col("s.probability")), F.lit(0))
    barred = F.coalesce(F.col("involves_payment") == 1, F.lit(False)) | F.coalesce(F.col("ci_build_passed") == 0, F.lit(False))
    return pending_mrs(mr).join(best, "row_id", "left").select(
        "mr_id", "row_id", "s.model", "s.probability", F.when(barred, 0).otherwise(wanted).cast("int").alias("decision"),
        ((wanted == 1) & barred).alias("forced"))


def auto_merge_job(mr: DataFrame, scores: DataFrame, out: str) -> DataFrame:
    """Writes the MRs to merge (``merge``) and the reviewers' queue (``review``) under ``out``; returns both."""
    spark = mr.sparkSession
    decided = os.path.join(out, "decided")
    merge_decisions(mr, scores).write.mode("overwrite").parquet(decided)
    rows = spark.read.parquet(decided)
    rows.where("decision = 1").write.mode("overwrite").parquet(os.path.join(out, "merge"))
    rows.where("decision = 0").write.mode("overwrite").parquet(os.path.join(out, "review"))
    return rows.select(*COLUMNS)


def run_auto_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return auto_merge_job(read_table(spark, root, "merge_requests"), read_table(spark, root, "score_log"),
                          new_work_dir(spark, "auto_merge_job"))


AUTO_MERGE_SQL = f"""WITH {EVAL_ROWS}, {AUC},
newest AS (SELECT DISTINCT ON (mr_id) * FROM merge_requests ORDER BY mr_id, created_at DESC, loaded_at DESC, row_id DESC),
latest AS (SELECT DISTINCT ON (model, row_id) * FROM score_log ORDER BY model, row_id, scored_at DESC, score_id DESC),
ranked AS (SELECT l.row_id, l.model, l.probability, row_number() OVER (
             PARTITION BY l.row_id ORDER BY a.auc DESC NULLS LAST,
             coalesce(list_position(['gbdt', 'logistic', 'svm', 'knn', 'random_forest', 'mlp'], l.model), 99), l.model) AS k
           FROM latest l LEFT JOIN auc a ON a.model = l.model WHERE l.probability IS NOT NULL),
judged AS (SELECT n.mr_id, n.row_id, r.model, r.probability, coalesce(r.probability >= 0.6, false) AS wanted,
                  coalesce(n.involves_payment = 1, false) OR coalesce(n.ci_build_passed = 0, false) AS barred
           FROM newest n LEFT JOIN ranked r ON r.row_id = n.row_id AND r.k = 1 WHERE n.can_auto_merge = -1)
SELECT mr_id, row_id, model, probability, CAST(wanted AND NOT barred AS INTEGER) AS decision, wanted AND barred AS forced FROM judged"""
