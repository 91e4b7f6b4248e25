"""Jobs that stop and start again, models judged on rows they have not seen,
the audit's CSV files, and the memory of the neighbour search."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from reviewgate.learners import neighbours
from reviewgate.plans import labelling_jobs, training
from reviewgate.session import new_work_dir
from reviewgate.sources.csv_io import read_csv
from reviewgate.sources.tables import catalogue_features, distinct_deliveries, read_table


@pytest.mark.parametrize("during", [False, True])
def test_rule_label_job_in_place_survives_a_stop_at_each_write(spark, tiny_root, monkeypatch, during):
    """Stopped after each write, or in the middle of it: then a task of the write fails (made up for the test)."""
    write, writes = DataFrameWriter.parquet, []

    def stopping(self, path, *args, **kwargs):
        writes.append(path)
        stop = len(writes) == stop_at
        if stop and during:
            fails = F.when(F.spark_partition_id() >= 0, F.raise_error(F.lit("made-up failure"))).isNull()
            write(self._df.where(fails).write.mode("overwrite"), path)
        write(self, path, *args, **kwargs)
        if stop:
            raise RuntimeError("made-up stop")

    def run(out: str, root: str) -> None:
        raw = read_table(spark, root, "merge_requests")
        labelling_jobs.rule_label_job(spark, raw, out, f"{root}/merge_requests.parquet")

    def tables(out: str, root: str) -> list:
        found = [read_table(spark, root, "merge_requests")]
        found += [spark.read.parquet(os.path.join(out, p)) for p in ("labelled", "reports/label_distribution", "reports/label_method_counts")]
        return [sorted(map(str, t.collect())) for t in found]

    want = None
    for stop_at in (None, 1, 2, 3, 4, 5):
        out, root = new_work_dir(spark, "in_place"), new_work_dir(spark, "raw_tables")
        read_table(spark, tiny_root, "merge_requests").write.parquet(f"{root}/merge_requests.parquet")
        writes.clear()
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", stopping)
            if stop_at:
                with pytest.raises(Exception, match="made-up"):
                    run(out, root)
            else:
                run(out, root)
        run(out, root)
        want = want or tables(out, root)
        assert tables(out, root) == want and not any("can_auto_merge=-1" in row for row in want[0])


def test_models_are_compared_on_a_batch_that_none_was_trained_on(spark, small_root):
    """A made-up delivery: a fifth of the rows arrive as a newest batch."""
    root = new_work_dir(spark, "compare_unseen")
    mr = distinct_deliveries(read_table(spark, small_root, "merge_requests"), "row_id")
    newest = F.when(F.xxhash64("row_id") % 5 == 0, "99991231_000000").otherwise(F.col("batch"))
    mr.withColumn("batch", newest).write.parquet(f"{root}/merge_requests.parquet")
    read_table(spark, small_root, "feature_catalogue").write.parquet(f"{root}/feature_catalogue.parquet")
    training.train_all_job(spark, root, root, ["logistic"], newest_batch=False)
    features = catalogue_features(read_table(spark, root, "feature_catalogue"))
    [row] = training.compare_models_job(spark, read_table(spark, root, "merge_requests"), f"{root}/models", f"{root}/runs", features).collect()
    [run] = os.listdir(f"{root}/runs")
    tested = spark.read.parquet(f"{root}/runs/{run}/scores/logistic")
    assert {r.label for r in tested.select("label").distinct().collect()} == {0, 1}
    assert tested.join(spark.read.parquet(f"{root}/split"), "row_id").count() == 0
    assert row.auc > 0.6 and row.accuracy > 0


def test_neighbour_search_memory_does_not_grow_with_training_rows():
    rng = np.random.default_rng(0)
    queries = np.round(rng.normal(size=(700, 8)), 1)  # rounded, so that distances tie

    def searched(n: int):
        train = np.round(rng.normal(size=(n, 8)), 1)
        tracemalloc.start()
        nearest = neighbours.Nearest(np.arange(len(queries)), queries, 5)
        for start in range(0, n, neighbours.BLOCK_ROWS):
            block = slice(start, start + neighbours.BLOCK_ROWS)
            nearest.see(np.arange(n)[block], train[block])
        found = nearest.pairs().to_pandas()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return train, found, peak

    small, large = searched(20_000), searched(200_000)
    assert large[2] < 1.2 * small[2]
    train, found, _ = small
    for q in range(0, len(queries), 50):
        distance = np.sqrt(((train - queries[q]) ** 2).sum(1))
        assert found[found.query_row_id == q].train_row_id.tolist() == np.lexsort((np.arange(len(train)), distance))[:5].tolist()


def test_walk_forward_models_see_no_later_month(spark):
    """Made-up rows in four months; the first lacks a class, and in a second
    run the last month has other labels."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        x = float(rng.normal())
        month = i // 100
        rows.append((i, int(x + rng.normal() / 2 > 0) if month else 1, x, f"2024-0{month + 1}-01"))
    changed = [(i, 1 - y if m == "2024-04-01" else y, x, m) for i, y, x, m in rows]
    results = []
    for data in (rows, changed):
        eligible = spark.createDataFrame(data, "row_id bigint, label int, x double, month string").withColumn("month", F.to_date("month"))
        found = training.walk_forward(eligible, ["x"], new_work_dir(spark, "walk_forward_test")).orderBy("month").collect()
        results.append([(str(r.month), r.train_rows, r.test_rows, r.accuracy, r.auc) for r in found])
    assert [r[:3] for r in results[0]] == [("2024-03-01", 200, 100), ("2024-04-01", 300, 100)]
    assert results[0][0] == results[1][0] and results[0][1][4] > 0.8 > 0.2 > results[1][1][4]
