"""DuckDB SQL stating what the feature profiles return."""

from reviewgate.config import FEATURES

MR_ROWS = "mr AS (SELECT DISTINCT ON (row_id) * FROM merge_requests)"


def _summary_sql() -> str:
    parts = [f"""SELECT {i} AS ordinal, '{f}' AS feature, COUNT({f}) AS non_null, COUNT(*) - COUNT({f}) AS nulls,
       AVG({f}::DOUBLE) AS mean, STDDEV_POP({f}::DOUBLE) AS stddev,
       MIN({f}::DOUBLE) AS min_value, MAX({f}::DOUBLE) AS max_value FROM mr"""
             for i, f in enumerate(FEATURES, start=1)]
    return f"WITH {MR_ROWS}\n" + "\nUNION ALL ".join(parts)


def _correlation_sql() -> str:
    parts = [f"""SELECT '{f}' AS feature, {i} AS ordinal, COUNT({f}) AS pairs,
       CASE WHEN STDDEV_POP({f}::DOUBLE) > 0 AND STDDEV_POP(CASE WHEN {f} IS NOT NULL THEN can_auto_merge END) > 0
            THEN CORR({f}::DOUBLE, can_auto_merge::DOUBLE) END AS correlation
FROM mr WHERE can_auto_merge IN (0, 1)"""
             for i, f in enumerate(FEATURES, start=1)]
    return (f"WITH {MR_ROWS}, c AS (" + "\nUNION ALL ".join(parts) + ")\n"
            "SELECT feature, ordinal, pairs, correlation, CAST(ROW_NUMBER() OVER ("
            "ORDER BY correlation IS NULL, abs(correlation) DESC, ordinal) AS INTEGER) AS rank FROM c")


# Per-feature count, nulls, mean, population deviation, minimum and maximum.
FEATURE_SUMMARY_STATS_SQL = _summary_sql()

# Pearson correlation of each feature with the human label, ranked by strength.
FEATURE_LABEL_CORRELATION_SQL = _correlation_sql()


def _drift_sql() -> str:
    columns = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, can_auto_merge = -1 AS waiting FROM sides" for f in FEATURES)
    return f"""WITH {MR_ROWS}, sides AS (SELECT * FROM mr WHERE can_auto_merge IN (-1, 0, 1)), v AS ({columns}),
totals AS (SELECT feature, count(value) FILTER (WHERE NOT waiting) AS l, count(value) FILTER (WHERE waiting) AS p,
                  count(*) FILTER (WHERE NOT waiting) AS al, count(*) FILTER (WHERE waiting) AS ap FROM v GROUP BY feature),
steps AS (SELECT feature, value, count(*) FILTER (WHERE NOT waiting) AS dl, count(*) FILTER (WHERE waiting) AS dp
          FROM v WHERE value IS NOT NULL GROUP BY feature, value),
running AS (SELECT feature, sum(dl) OVER w AS cl, sum(dp) OVER w AS cp FROM steps
            WINDOW w AS (PARTITION BY feature ORDER BY value)),
gaps AS (SELECT feature, max(abs(cl / l - cp / p)) AS distance FROM running JOIN totals USING (feature) WHERE l > 0 AND p > 0 GROUP BY feature)
SELECT c.feature, c.ordinal, coalesce(l, 0) AS labelled_rows, coalesce(p, 0) AS pending_rows,
       CASE WHEN al > 0 THEN (al - l) / al END AS labelled_null_share, CASE WHEN ap > 0 THEN (ap - p) / ap END AS pending_null_share,
       distance
FROM feature_catalogue c LEFT JOIN totals USING (feature) LEFT JOIN gaps USING (feature)"""


FEATURE_DRIFT_SQL = _drift_sql()
