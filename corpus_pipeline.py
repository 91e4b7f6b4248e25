"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is
written as Parquet and read again for the next stage, so a stopped run loses
one stage at most. All but the last return the columns of ``documents``, with
``n_chars`` counted anew where the text changes. ``folder`` holds the tables that a stage
needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm import line_dedup, near_dedup, packing, quality_rules, secret_scan
from reviewgate.llm.tables import read, small_batches
from reviewgate.session import new_work_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; the classifier learns from the labelled ones among ``docs``."""
    model = quality_rules.fit(docs, read(spark, folder, "labels"))
    return docs.where(quality_rules.keeps("text", model))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go."""
    cleaned = line_dedup.remove_repeated_lines(docs, removed_column="removed lines")
    left = cleaned.where((F.col("removed lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    others = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = docs.withColumn("text", secret_scan.redact("text"))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the training sequences."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        with small_batches(spark):
            stage(spark, docs, folder).write.parquet(f"{work}/{name}.parquet")
        docs = read(spark, work, name)
    return docs
