"""Feature profiles against SQL, and approximate statistics against exact ones."""

from __future__ import annotations

import pytest

from reviewgate.operators import profiling as P
from reviewgate.operators import profiling_sql as PS

from conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("query,sql", [(P.run_feature_summary_stats, PS.FEATURE_SUMMARY_STATS_SQL),
                                       (P.run_feature_label_correlation, PS.FEATURE_LABEL_CORRELATION_SQL)])
def test_matches_sql(spark, small_root, query, sql):
    assert_same_rows(query(spark, small_root), small_root, sql)


def test_distinct_authors_within_bound(spark, small_root):
    got = {r.repo: r.authors for r in P.run_approx_distinct_authors(spark, small_root).collect()}
    exact = dict(duck_rows(small_root, """
        SELECT repo, COUNT(DISTINCT lower(regexp_replace(author, '^\\s+|\\s+$', '', 'g')))
        FROM merge_requests GROUP BY repo"""))
    assert got.keys() == exact.keys()
    for repo, n in exact.items():
        assert abs(got[repo] - n) <= max(0.05 * n, 2), (repo, got[repo], n)


def _rank_ok(values: list[int], q: float, x: int) -> bool:
    n = len(values)
    below = sum(v < x for v in values)
    at_most = sum(v <= x for v in values)
    slack = 0.01 * n
    return below - slack <= q * n <= at_most + slack


def test_changed_lines_quantiles_within_rank_bound(spark, small_root):
    rows = P.run_approx_changed_lines_quantiles(spark, small_root).collect()
    values: dict[str, list[int]] = {}
    for repo, v in duck_rows(small_root, """SELECT repo, total_changed_lines FROM
            (SELECT DISTINCT ON (row_id) * FROM merge_requests) WHERE total_changed_lines IS NOT NULL"""):
        values.setdefault(repo, []).append(v)
    assert len(rows) == 3 * len(values)
    for r in rows:
        assert _rank_ok(values[r.repo], r.q, r.lines), r
