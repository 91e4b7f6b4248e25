"""Tables that are replaced as a whole, without a moment in which they are missing.

A new version of the table at ``<path>`` is written to
``<path>/_versions/v=<number>`` and counts only once a marker file stands in it. Readers take the newest
version with a marker, or the files of ``<path>`` itself while there is none. A
writer that stops, even in the middle of a file, leaves the version before it in
force. Older versions stay until their owner removes them, so jobs
that still read one are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _numbers(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The numbers of all ``v=<number>`` in a folder, and whether each is committed."""
    fs, root = _hadoop_path(spark, folder)
    if not (fs.exists(root) and fs.getFileStatus(root).isDirectory()):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return {int(n[2:]): fs.exists(_hadoop_path(spark, f"{folder}/{n}/{MARKER}")[1]) for n in names if n.startswith("v=")}


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(n for n, done in _numbers(spark, folder).items() if done)


def commit(spark: SparkSession, version: str) -> None:
    """Puts the version in this folder into force."""
    fs, marker = _hadoop_path(spark, f"{version}/{MARKER}")
    fs.create(marker, True).close()


def current_path(spark: SparkSession, path: str) -> str:
    """Where the files of the table at ``path`` are now."""
    fs, table = _hadoop_path(spark, path)
    if not (fs.exists(table) and fs.getFileStatus(table).isDirectory()):
        return path
    found = committed_versions(spark, f"{path}/_versions")
    return f"{path}/_versions/v={found[-1]}/table" if found else path


def replace_table(df: DataFrame, path: str) -> None:
    """Makes ``df`` the content of the table at ``path``, from which ``df`` may itself be read."""
    spark = df.sparkSession
    version = f"{path}/_versions/v={max(_numbers(spark, f'{path}/_versions'), default=0) + 1}"
    df.write.parquet(f"{version}/table")
    commit(spark, version)
