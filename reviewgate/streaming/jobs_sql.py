"""DuckDB SQL stating the final result of each streaming job once the whole
table has streamed through; tests compare the sinks with it."""

from reviewgate.operators.labelling_sql import CASCADE_CTES
from reviewgate.operators.replies_sql import PARSED

STREAMING_RULE_LABEL_SQL = f"""WITH {CASCADE_CTES}
SELECT row_id, mr_id, rule_label AS label, rule_reason AS reason, loaded_at FROM cascaded"""

STREAMING_LLM_OUTCOMES_SQL = f"""WITH {PARSED}
SELECT COUNT(*) AS asked,
       COUNT(*) FILTER (WHERE outcome IN ('accept', 'reject')) AS succeeded,
       COUNT(*) FILTER (WHERE outcome IN ('parse_failure', 'api_failure')) AS failed,
       COUNT(*) FILTER (WHERE outcome = 'accept') AS accepted,
       COUNT(*) FILTER (WHERE outcome = 'reject') AS rejected
FROM final"""

STREAMING_SCORE_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM score_log
           WHERE label IS NOT NULL AND probability IS NOT NULL),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS c(actual, predicted)),
counts AS (SELECT model, label AS actual, CASE WHEN probability >= 0.6 THEN 1 ELSE 0 END AS predicted,
                  COUNT(*) AS n FROM s GROUP BY ALL)
SELECT m.model, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(COALESCE(counts.n, 0) AS BIGINT) AS rows
FROM (SELECT DISTINCT model FROM s) m CROSS JOIN cells c
LEFT JOIN counts ON counts.model = m.model AND counts.actual = c.actual AND counts.predicted = c.predicted"""
