"""DuckDB SQL stating what the labelling jobs return, over the raw tables
registered as views; tests compare the jobs with it."""

from reviewgate.operators.labelling_sql import CASCADE_CTES, INCREMENTAL
from reviewgate.operators.replies_sql import MR_ROWS, PARSED

RULE_LABEL_JOB_SQL = f"""WITH {CASCADE_CTES}, {INCREMENTAL}
SELECT row_id, mr_id, CAST(label AS INTEGER) AS can_auto_merge, reason, method
FROM incremental
WHERE label IN (0, 1) AND EXISTS (SELECT 1 FROM mr WHERE can_auto_merge = -1)"""

LLM_LABEL_JOB_SQL = f"""WITH {PARSED}, {MR_ROWS}
SELECT mr.row_id, mr.mr_id,
       CAST(CASE WHEN f.outcome IN ('accept', 'reject') THEN f.label ELSE -1 END AS INTEGER) AS can_auto_merge,
       COALESCE(f.outcome, 'api_failure') AS outcome,
       CASE WHEN f.outcome IN ('accept', 'reject') THEN f.reason END AS reason
FROM mr LEFT JOIN final f USING (row_id)"""
