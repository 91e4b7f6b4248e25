"""Author history features, computed from the MR table itself.

Each MR gets what was known about its author when it was opened: earlier MRs,
recent ones, days since the first in the repository and their mean size.
MRs opened later never change a row, so the features can be used for training
without looking ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewgate.functions.columns import MICROS_PER_DAY, author_key
from reviewgate.sources.tables import read_table

RECENT_DAYS = 30


def opened_mrs(mr: DataFrame) -> DataFrame:
    """The earliest version of each MR: mr_id, author (normalised), repo, opened
    (microseconds) and size. Copies of a version change nothing."""
    first = F.min_by(F.struct("author", "repo", "created_at", "total_changed_lines"), F.struct("created_at", "loaded_at", "row_id"))
    return mr.groupBy("mr_id").agg(first.alias("m")).select(
        "mr_id", author_key(F.col("m.author")).alias("author"), "m.repo",
        F.unix_micros("m.created_at").alias("opened"), F.col("m.total_changed_lines").alias("size"))


def author_history(mr: DataFrame) -> DataFrame:
    """mr_id, author, author_total_mrs, author_mrs_last_30d, is_first_mr,
    author_days_in_repo and author_avg_mr_size of every MR as it was opened.

    One author's MRs are sorted in one task, with five narrow columns each.
    """
    by_time = Window.partitionBy("author").orderBy("opened")
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    recent = by_time.rangeBetween(-RECENT_DAYS * MICROS_PER_DAY, -1)
    since = F.col("opened") - F.min("opened").over(Window.partitionBy("author", "repo"))
    before = F.count("*").over(earlier)
    return opened_mrs(mr).select(
        "mr_id", "author", (before + 1).alias("author_total_mrs"), F.count("*").over(recent).alias("author_mrs_last_30d"),
        (before == 0).cast("int").alias("is_first_mr"), F.floor(since / MICROS_PER_DAY).alias("author_days_in_repo"),
        F.avg("size").over(earlier).alias("author_avg_mr_size"))


def run_author_history_job(spark: SparkSession, root: str) -> DataFrame:
    return author_history(read_table(spark, root, "merge_requests"))


AUTHOR_HISTORY_SQL = """
WITH first AS (
  SELECT DISTINCT ON (mr_id) mr_id, lower(regexp_replace(author, '^\\s+|\\s+$', '', 'g')) AS author, repo, created_at,
         total_changed_lines AS size
  FROM merge_requests ORDER BY mr_id, created_at, loaded_at, row_id)
SELECT m.mr_id, any_value(m.author) AS author, count(e.mr_id) + 1 AS author_total_mrs,
       count(e.mr_id) FILTER (WHERE e.created_at >= m.created_at - INTERVAL 720 HOURS) AS author_mrs_last_30d,
       CAST(count(e.mr_id) = 0 AS INTEGER) AS is_first_mr,
       CAST(coalesce((epoch_us(any_value(m.created_at)) - min(epoch_us(e.created_at)) FILTER (WHERE e.repo = m.repo))
                     // 86400000000, 0) AS BIGINT) AS author_days_in_repo,
       avg(e.size) AS author_avg_mr_size
FROM first m LEFT JOIN first e ON e.author = m.author AND e.created_at < m.created_at
GROUP BY m.mr_id"""
