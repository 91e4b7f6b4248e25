"""DuckDB SQL stating what standardisation and the exact neighbour search
return, built from the configured feature list; tests compare with it."""

from reviewgate.config import FEATURES

_COMPLETE = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)

# Distinct MR versions with no missing feature, split into labelled (0/1)
# rows, which fit the scaler and form the neighbour pool, and pending rows.
ROWS = f"""mr AS (SELECT DISTINCT ON (row_id) * FROM merge_requests WHERE {_COMPLETE}),
labelled AS (SELECT * FROM mr WHERE can_auto_merge IN (0, 1)),
pending AS (SELECT * FROM mr WHERE can_auto_merge = -1)"""

# Mean and population deviation (1 where it is 0) of every feature.
STATS = "stats AS (SELECT " + ", ".join(
    f"AVG({f}) AS m_{f}, CASE WHEN COALESCE(STDDEV_POP({f}), 0) = 0 THEN 1 ELSE STDDEV_POP({f}) END AS s_{f}"
    for f in FEATURES) + " FROM labelled)"


def _z_vector(alias: str) -> str:
    return "[" + ", ".join(f"({alias}.{f} - m_{f}) / s_{f}" for f in FEATURES) + f"]::DOUBLE[{len(FEATURES)}]"


STANDARD_SCALE_SQL = f"""WITH {ROWS}, {STATS}
SELECT row_id, feature, z FROM (
  SELECT l.row_id, UNNEST([{", ".join(repr(f) for f in FEATURES)}]) AS feature,
         UNNEST({_z_vector("l")}::DOUBLE[]) AS z
  FROM labelled l, stats)"""

NEIGHBOURS = f"""tz AS (SELECT t.row_id, t.can_auto_merge AS label, {_z_vector("t")} AS v FROM labelled t, stats),
qz AS (SELECT q.row_id, {_z_vector("q")} AS v FROM pending q, stats),
ranked AS (
  SELECT qz.row_id AS query_row_id, tz.row_id AS train_row_id, tz.label,
         array_distance(qz.v, tz.v) AS distance,
         ROW_NUMBER() OVER (PARTITION BY qz.row_id ORDER BY array_distance(qz.v, tz.v), tz.row_id) AS rank
  FROM qz, tz),
nearest AS (SELECT * FROM ranked WHERE rank <= 5)"""

KNN_JOIN_SQL = f"""WITH {ROWS}, {STATS}, {NEIGHBOURS}
SELECT query_row_id, CAST(rank AS INTEGER) AS rank, train_row_id, distance FROM nearest"""

KNN_CLASSIFY_SQL = f"""WITH {ROWS}, {STATS}, {NEIGHBOURS}
SELECT query_row_id AS row_id, AVG(label) AS probability,
       CAST(CASE WHEN AVG(label) >= 0.6 THEN 1 ELSE 0 END AS INTEGER) AS decision
FROM nearest GROUP BY query_row_id"""
