"""The nightly labelling jobs.

rule_label_job reads the raw MR table with its declared schema, labels every
pending version by the rule cascade, and writes three things to the folders
it is given: the raw table with the new labels (all columns), the labelled
training table (labels 0 and 1 only) and the label reports. When nothing is
pending it writes nothing. The labelled rows are written once and every
later step reads them back, so the cascade runs once and a lost executor
never recomputes it from the raw deliveries. The raw table is replaced last, by a new
version beside the old one: a run that stops, even during that write, leaves
the table as it was with its rows pending, and the next run writes everything again.

llm_label_job relabels every MR version from the chat service's stored
replies: it renders the prompt table, writes the relabelled table (all MR
columns, the raw table untouched), the label audit and the outcome counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.config import LABEL, MR_SCHEMA, PENDING
from reviewgate.operators import label_reports as LR
from reviewgate.operators import replies as RP
from reviewgate.operators.labelling import with_incremental_label
from reviewgate.session import materialized, new_work_dir
from reviewgate.sources.csv_io import write_csv
from reviewgate.sources.tables import distinct_deliveries, read_table
from reviewgate.sources.versions import replace_table

RULE_JOB_COLUMNS = ("row_id", "mr_id", LABEL, "reason", "method")
LLM_JOB_COLUMNS = ("row_id", "mr_id", LABEL, "outcome", "reason")
RULE_JOB_SCHEMA = "row_id bigint, mr_id string, can_auto_merge int, reason string, method string"


def rule_label_job(spark: SparkSession, mr_raw: DataFrame, out: str, raw_path: str | None = None) -> DataFrame:
    """Labels pending rows; writes ``run`` (all columns with reason and
    method), ``labelled`` and ``reports/*`` under ``out``, and last the MR
    columns with the new labels to ``raw`` under ``out``, or as a new version
    of the table ``raw_path``, which may be the one that was read (see ``sources/versions.py``). Returns row_id, mr_id, can_auto_merge,
    reason, method of every row labelled 0 or 1, or no rows when nothing was pending."""
    if not mr_raw.where(F.col(LABEL) == PENDING).limit(1).count():
        return spark.createDataFrame([], RULE_JOB_SCHEMA)
    mr = distinct_deliveries(mr_raw, "row_id")
    run_path = os.path.join(out, "run")
    (with_incremental_label(mr).drop(LABEL).withColumnRenamed("label", LABEL)
     .select(*MR_SCHEMA.fieldNames(), "reason", "method")
     .write.mode("overwrite").parquet(run_path))
    written = spark.read.parquet(run_path)
    labelled = written.where(F.col(LABEL).isin(0, 1))
    labelled.select(*MR_SCHEMA.fieldNames()).write.mode("overwrite").parquet(os.path.join(out, "labelled"))
    LR.label_distribution(written).write.mode("overwrite").parquet(
        os.path.join(out, "reports", "label_distribution"))
    LR.label_method_counts(written.withColumnRenamed(LABEL, "label")).write.mode("overwrite").parquet(
        os.path.join(out, "reports", "label_method_counts"))
    relabelled = written.select(*MR_SCHEMA.fieldNames())
    if raw_path:
        replace_table(relabelled, raw_path)
    else:
        relabelled.write.mode("overwrite").parquet(os.path.join(out, "raw"))
    return labelled.select(*RULE_JOB_COLUMNS)


def llm_label_job(spark: SparkSession, mr_raw: DataFrame, replies: DataFrame,
                  catalogue: DataFrame | None, out: str) -> DataFrame:
    """Relabels every MR version from the stored replies; writes ``prompts``,
    ``labelled``, ``audit`` and ``reports/llm_outcome_counts`` under ``out``.
    The audit is a CSV table. Returns row_id, mr_id, can_auto_merge, outcome, reason per MR version."""
    mr = materialized(distinct_deliveries(mr_raw, "row_id"))
    RP.prompt_table(mr, RP.catalogue_groups(catalogue)).write.mode("overwrite").parquet(
        os.path.join(out, "prompts"))
    parsed_path = os.path.join(out, "parsed")
    RP.parsed_replies(replies).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    labelled_path = os.path.join(out, "labelled")
    (RP.llm_label(mr, parsed).select(*MR_SCHEMA.fieldNames(), "outcome", "reason")
     .write.mode("overwrite").parquet(labelled_path))
    write_csv(RP.label_audit(mr, parsed), os.path.join(out, "audit"))
    RP.llm_outcome_counts(parsed).write.mode("overwrite").parquet(
        os.path.join(out, "reports", "llm_outcome_counts"))
    return spark.read.parquet(labelled_path).select(*LLM_JOB_COLUMNS)


# Query entry points over a table folder ---------------------------------------

def run_rule_label_job(spark: SparkSession, root: str) -> DataFrame:
    return rule_label_job(spark, read_table(spark, root, "merge_requests"),
                          new_work_dir(spark, "rule_label_job"))


def run_llm_label_job(spark: SparkSession, root: str) -> DataFrame:
    return llm_label_job(spark, read_table(spark, root, "merge_requests"),
                         read_table(spark, root, "llm_replies"),
                         read_table(spark, root, "feature_catalogue"),
                         new_work_dir(spark, "llm_label_job"))
