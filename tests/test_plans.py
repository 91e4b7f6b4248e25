"""Plan shape: labelling and decisions stay inside generated JVM code (no
Python evaluation), scans read only the columns a query uses, and ordered
statistics never window over all of a model's rows in one task."""

from __future__ import annotations

import re

import pytest

from reviewgate.operators import labelling as L
from reviewgate.operators import metrics as M


def executed_plan(df) -> str:
    """The final physical plan, after adaptive execution ran it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [L.run_rule_cascade, L.run_merge_score, L.run_incremental_label,
                                   M.run_threshold_decision, M.run_force_reject])
def test_no_python_in_labelling_and_decisions(spark, tiny_root, query):
    plan = executed_plan(query(spark, tiny_root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_reads_only_needed_columns(spark, tiny_root):
    plan = executed_plan(L.run_merge_score(spark, tiny_root))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "mr_title" not in read and "created_at" not in read


@pytest.mark.parametrize("query", [M.run_roc_auc, M.run_roc_curve])
def test_ordered_windows_are_split_by_value_range(spark, tiny_root, query):
    plan = executed_plan(query(spark, tiny_root))
    # A window by model alone may only run over the per-range totals (at most
    # one row per value range), never over the rows themselves.
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for spec, order in windows:
        keys = [k.split("#")[0].strip() for k in spec.split(",")]
        assert keys != ["model"] or order.startswith("_range"), (spec, order)
