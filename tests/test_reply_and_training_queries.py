"""Reply parsing and training reports against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest
from reviewgate.operators import training_reports as TR
from reviewgate.operators import training_reports_sql as TS

from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("query,sql", [(TR.run_impurity_importance, TS.IMPURITY_IMPORTANCE_SQL),
                                       (TR.run_weight_importance, TS.WEIGHT_IMPORTANCE_SQL)])
def test_rare_parameter_kinds_match_sql_on_a_larger_table(spark, query, sql):
    root = data_dir("sf0.1")
    assert query(spark, root).count() > 0
    assert_same_rows(query(spark, root), root, sql)
