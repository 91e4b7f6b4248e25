"""Structured Streaming versions of the labelling and monitoring jobs.

Each job reads a raw table as a stream of delivered files, keeps its
progress in a checkpoint folder under the shared checkpoint directory, and
writes each micro-batch to a folder of its own. A restart that runs a batch
again replaces that folder, so nothing is lost or counted twice:

* streaming_rule_label: new deliveries are labelled by the rule cascade and
  stored by the day they were loaded;
* streaming_llm_outcomes: one state row per asked MR version holds its
  chosen call so far; every micro-batch writes the changed rows, and now and
  then one batch gathers the newest row of every MR version, so that reports
  never read more than one such snapshot and the few batches after it;
* streaming_score_metrics: each micro-batch stores the ids of its new scores
  by day, and their counts per (model, actual, predicted).

Deliveries may come late by any time and repeat at any time: a row counts as
seen if the sink holds it. Copies of a row are identical and so fall on one
day, which is the only part of the sink that a batch is compared with.

``available_now`` runs process everything present and stop, which is how a
nightly deployment and the tests run them; a long-running deployment drops
the trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.config import SCHEMAS, THRESHOLD
from reviewgate.functions import rules as R
from reviewgate.functions.columns import decision
from reviewgate.operators.replies import llm_outcome_counts, parsed_replies
from reviewgate.session import new_work_dir

def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of one table as a stream, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if os.path.isfile(path):
        # A table stored as one file: a pattern that names only that file.
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _stored(spark: SparkSession, sink: str) -> DataFrame | None:
    """What earlier micro-batches have written; None before the first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.parquet(sink)


def new_rows(batch: DataFrame, batch_id: int, sink: str, key: str, time: str) -> DataFrame:
    """One copy of each row of the micro-batch that no earlier batch has
    stored, with its ``day``. Only days that the batch holds are read."""
    once = batch.dropDuplicates([key]).withColumn("day", F.to_date(time))
    stored = _stored(batch.sparkSession, sink)
    if stored is None:
        return once
    days = [r.day for r in once.select("day").distinct().collect()]
    seen = stored.where((F.col("batch_id") < batch_id) & F.col("day").isin(days)).select(key, "day")
    return once.join(seen, [key, "day"], "left_anti")


def _write(rows: DataFrame, sink: str, batch_id: int, *by: str) -> None:
    if by:  # else each task would write a file for each value; large values are still shared among tasks
        rows = rows.hint("rebalance", *by)
    rows.write.mode("overwrite").partitionBy(*by).parquet(os.path.join(sink, f"batch_id={batch_id}"))


# Rule labelling ---------------------------------------------------------------

LABEL_SCHEMA = "row_id bigint, mr_id string, label int, reason string, loaded_at timestamp, day date, batch_id int"


def label_deliveries(deliveries: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Labels a stream of deliveries into the sink; returns row_id, mr_id,
    label, reason, loaded_at of every delivery there."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cascade = R.cascade()
        labelled = new_rows(batch, batch_id, sink, "row_id", "loaded_at").select(
            "row_id", "mr_id", cascade["label"].alias("label"), cascade["reason"].alias("reason"), "loaded_at", "day")
        _write(labelled, sink, batch_id, "day")

    _run(deliveries.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)
    return deliveries.sparkSession.read.schema(LABEL_SCHEMA).parquet(sink).drop("day", "batch_id")


def streaming_rule_label(spark: SparkSession, root: str, sink: str, checkpoint: str,
                         available_now: bool = True) -> DataFrame:
    return label_deliveries(table_stream(spark, root, "merge_requests"), sink, checkpoint, available_now)


# Service outcomes -------------------------------------------------------------

def chosen_call_stream(replies: DataFrame) -> DataFrame:
    """row_id and the call that decides its outcome so far: the latest 200
    call, else the latest call (copies of a call are identical, so seeing
    one twice changes nothing)."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    call = F.struct("reply_id", "row_id", "attempt", "status", "body")
    return (replies.groupBy("row_id")
            .agg(F.max_by(call, F.struct(ok, "attempt", "reply_id")).alias("call")))


# Every so many micro-batches, one also gathers the newest calls of all earlier ones.
BATCHES_A_SNAPSHOT = 20


def newest_calls(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """row_id and its newest chosen call: the last snapshot and the batches
    after it; with ``before``, only what was stored ahead of that batch."""
    changes = spark.read.parquet(os.path.join(sink, "changes"))
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    snapshots = _stored(spark, os.path.join(sink, "snapshots"))
    if snapshots is not None:
        usable = snapshots if before is None else snapshots.where(F.col("batch_id") < before)
        last = usable.agg(F.max("batch_id")).first()[0]
        if last is not None:
            changes = changes.where(F.col("batch_id") >= last).unionByName(
                snapshots.where(F.col("batch_id") == last).withColumn("batch_id", F.lit(last - 1)))
    return changes.groupBy("row_id").agg(F.max_by("call", "batch_id").alias("call"))


def store_outcomes(replies: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   batches_a_snapshot: int = BATCHES_A_SNAPSHOT) -> DataFrame:
    """Keeps the chosen call per asked MR version of a stream of replies;
    returns asked, succeeded, failed, accepted, rejected over the calls seen so far."""
    spark = replies.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % batches_a_snapshot == 0:
            _write(newest_calls(batch.sparkSession, sink, batch_id), os.path.join(sink, "snapshots"), batch_id)
        _write(batch.select("row_id", "call"), os.path.join(sink, "changes"), batch_id)

    _run(chosen_call_stream(replies).writeStream.foreachBatch(write_batch).outputMode("update")
         .option("checkpointLocation", checkpoint), available_now)
    return llm_outcome_counts(parsed_replies(newest_calls(spark, sink).select("call.*"))).select(
        "asked", "succeeded", "failed", "accepted", "rejected")


def streaming_llm_outcomes(spark: SparkSession, root: str, sink: str, checkpoint: str,
                           available_now: bool = True) -> DataFrame:
    return store_outcomes(table_stream(spark, root, "llm_replies"), sink, checkpoint, available_now)


# Score metrics ----------------------------------------------------------------

CELLS = [(a, p) for a in (0, 1) for p in (0, 1)]


COUNT_COLUMNS = [f"n_{a}_{p}" for a, p in CELLS]


def confusion_counts(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """model and one count per (actual, predicted) cell, ``n_<a>_<p>``, over
    scores with a label and a probability."""
    known = scores.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    predicted = decision(F.col("probability"), threshold)
    return known.groupBy("model").agg(*[
        F.count_if((F.col("label") == a) & (predicted == p)).alias(f"n_{a}_{p}") for a, p in CELLS])


def confusion_cells(counts: DataFrame) -> DataFrame:
    """model, actual, predicted, rows: the four cells of every model, zeros included."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"n_{a}_{p}").alias("rows"))
        for a, p in CELLS]))
    return counts.select("model", cells.alias("c")).select(
        "model", "c.actual", "c.predicted", F.col("c.rows").cast("long").alias("rows"))


def count_scores(scores: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Counts a stream of scores; returns the cells over all scores seen.

    The ids of a batch are stored before its counts. A batch that runs again
    is compared with earlier batches only, so it replaces both with the same rows.
    """
    seen, counts = os.path.join(sink, "seen"), os.path.join(sink, "counts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, batch_id, seen, "score_id", "scored_at").persist()
        _write(fresh.select("score_id", "day"), seen, batch_id, "day")
        _write(confusion_counts(fresh), counts, batch_id)
        fresh.unpersist()

    _run(scores.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)
    totals = scores.sparkSession.read.parquet(counts).groupBy("model").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    return confusion_cells(totals)


def streaming_score_metrics(spark: SparkSession, root: str, sink: str, checkpoint: str,
                            available_now: bool = True) -> DataFrame:
    return count_scores(table_stream(spark, root, "score_log"), sink, checkpoint, available_now)


# Query entry points over a table folder ---------------------------------------

def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    work = new_work_dir(spark, name)
    return os.path.join(work, "sink"), os.path.join(work, "checkpoint")


def run_streaming_rule_label(spark: SparkSession, root: str) -> DataFrame:
    return streaming_rule_label(spark, root, *_paths(spark, "streaming_rule_label"))


def run_streaming_llm_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return streaming_llm_outcomes(spark, root, *_paths(spark, "streaming_llm_outcomes"))


def run_streaming_score_metrics(spark: SparkSession, root: str) -> DataFrame:
    return streaming_score_metrics(spark, root, *_paths(spark, "streaming_score_metrics"))
