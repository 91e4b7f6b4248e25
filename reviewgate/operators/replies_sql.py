"""DuckDB SQL stating what the chat-service reply queries return."""

# One row per asked MR version: the status-200 reply with the highest attempt,
# its content parsed and the label validated.
PARSED = r"""chosen AS (
  SELECT row_id, body FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY row_id
                                 ORDER BY COALESCE(status = 200, false) DESC, attempt DESC, reply_id DESC) AS pos
    FROM llm_replies) WHERE pos = 1 AND status = 200),
asked AS (SELECT DISTINCT row_id FROM llm_replies),
valid_body AS (
  SELECT row_id, COALESCE(regexp_matches(body, '^\s*\{\s*\}\s*$'), false) AS empty_body,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM chosen),
content AS (
  SELECT row_id, empty_body,
    CASE WHEN json_type(doc, '$.choices[0].message.content') = 'VARCHAR'
         THEN regexp_replace(json_extract_string(doc, '$.choices[0].message.content'), '^\s+|\s+$', '', 'g')
    END AS t0
  FROM valid_body),
answer AS (
  SELECT row_id, empty_body,
    CASE WHEN starts_with(t0, '```')
         THEN regexp_replace(replace(replace(t0, '```json', ''), '```', ''), '^\s+|\s+$', '', 'g')
         ELSE t0 END AS t1
  FROM content),
valid_answer AS (SELECT row_id, empty_body, CASE WHEN json_valid(t1) THEN t1 END AS t2 FROM answer),
objects AS (SELECT row_id, empty_body, CASE WHEN json_type(t2) = 'OBJECT' THEN t2 END AS t FROM valid_answer),
typed AS (
  SELECT row_id, empty_body, t, json_type(t, '$.label') AS ltype, json_type(t, '$.reason') AS rtype
  FROM objects),
labelled AS (
  SELECT row_id, empty_body,
    CASE ltype
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract(t, '$.label')::VARCHAR = 'true' THEN 1 ELSE 0 END
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(t, '$.label') AS BIGINT)
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(t, '$.label') AS BIGINT)
      WHEN 'DOUBLE' THEN CAST(trunc(CAST(json_extract_string(t, '$.label') AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(t, '$.label'), '^\s*[+-]?[0-9]+(_[0-9]+)*\s*$')
                               THEN TRY_CAST(regexp_replace(json_extract_string(t, '$.label'), '[\s_+]', '', 'g') AS BIGINT) END
    END AS raw_label,
    CASE WHEN rtype IS NULL THEN 'unknown' WHEN rtype = 'NULL' THEN NULL
         WHEN rtype = 'VARCHAR' THEN json_extract_string(t, '$.reason')
         ELSE json_extract(t, '$.reason')::VARCHAR END AS raw_reason
  FROM typed),
parsed AS (
  SELECT a.row_id,
    CASE WHEN l.row_id IS NULL OR l.empty_body THEN 'api_failure'
         WHEN COALESCE(l.raw_label IN (0, 1), false) = false THEN 'parse_failure'
         WHEN l.raw_label = 1 THEN 'accept' ELSE 'reject' END AS outcome,
    l.raw_label, l.raw_reason
  FROM asked a LEFT JOIN labelled l USING (row_id)),
final AS (
  SELECT row_id, outcome,
    CAST(CASE WHEN outcome IN ('accept', 'reject') THEN raw_label ELSE -1 END AS INTEGER) AS label,
    CASE WHEN outcome IN ('accept', 'reject') THEN raw_reason END AS reason
  FROM parsed)"""

MR_ROWS = "mr AS (SELECT DISTINCT ON (row_id) * FROM merge_requests)"

PARSED_REPLIES_SQL = f"""WITH {PARSED}
SELECT row_id, label, reason, outcome FROM final"""

REPLY_INGEST_SQL = r"""
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM llm_replies),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY row_id
                 ORDER BY COALESCE(status = 200, false) DESC, attempt DESC, reply_id DESC) AS pos FROM r),
agg AS (SELECT row_id, COUNT(*) AS attempts,
               BOOL_OR(COALESCE(status = 200 AND NOT regexp_matches(body, '^\s*\{\s*\}\s*$'), false)) AS succeeded
        FROM r GROUP BY row_id)
SELECT row_id, attempts, reply_id AS final_reply_id, status AS final_status, succeeded
FROM agg JOIN ranked USING (row_id) WHERE pos = 1"""

LLM_LABEL_SQL = f"""WITH {PARSED}, {MR_ROWS}
SELECT mr.row_id, mr.can_auto_merge AS old_label,
       CAST(CASE WHEN f.outcome IN ('accept', 'reject') THEN f.label ELSE -1 END AS INTEGER) AS can_auto_merge
FROM mr LEFT JOIN final f USING (row_id)"""

LABEL_AUDIT_SQL = f"""WITH {PARSED}, {MR_ROWS}
SELECT f.row_id, mr.mr_id, f.label,
  CASE f.outcome WHEN 'accept' THEN 'mergeable' WHEN 'reject' THEN 'not_mergeable'
                 WHEN 'parse_failure' THEN 'parse_failed' ELSE 'api_failed' END AS result,
  CASE f.outcome WHEN 'parse_failure' THEN 'unparseable reply' WHEN 'api_failure' THEN 'call failed'
                 ELSE f.reason END AS reason
FROM final f LEFT JOIN mr USING (row_id)"""

LLM_OUTCOME_COUNTS_SQL = f"""WITH {PARSED}
SELECT COUNT(*) AS asked,
       COUNT(*) FILTER (WHERE outcome IN ('accept', 'reject')) AS succeeded,
       COUNT(*) FILTER (WHERE outcome IN ('parse_failure', 'api_failure')) AS failed,
       COUNT(*) FILTER (WHERE outcome = 'accept') AS accepted,
       COUNT(*) FILTER (WHERE outcome = 'reject') AS rejected,
       COUNT(*) FILTER (WHERE outcome = 'parse_failure') AS parse_failures,
       COUNT(*) FILTER (WHERE outcome = 'api_failure') AS api_failures
FROM final"""

LLM_RETRY_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM llm_replies),
per_row AS (SELECT row_id, COUNT(*) AS n, BOOL_OR(COALESCE(status = 200, false)) AS ok FROM r GROUP BY row_id),
totals AS (SELECT COUNT(*) AS asked_rows, COUNT(*) FILTER (WHERE n >= 10 AND NOT ok) AS exhausted_rows,
                  SUM(n) AS all_calls FROM per_row),
per_status AS (SELECT status, COUNT(*) AS calls, COUNT(DISTINCT row_id) AS rows_affected FROM r GROUP BY status)
SELECT status, calls, rows_affected, asked_rows, exhausted_rows, all_calls / asked_rows AS mean_attempts
FROM per_status, totals"""

LLM_VS_RULE_AGREEMENT_SQL_TEMPLATE = """WITH {parsed}, {cascade},
both_labels AS (SELECT c.rule_label, f.label AS llm_label FROM final f JOIN cascaded c USING (row_id)
                WHERE f.outcome IN ('accept', 'reject')),
cells AS (SELECT r AS rule_label, m AS llm_label FROM (VALUES (0), (1)) a(r), (VALUES (0), (1)) b(m)),
counts AS (SELECT rule_label, llm_label, COUNT(*) AS rows FROM both_labels GROUP BY ALL)
SELECT CAST(c.rule_label AS INTEGER) AS rule_label, CAST(c.llm_label AS INTEGER) AS llm_label,
       COALESCE(rows, 0) AS rows,
       CASE WHEN SUM(COALESCE(rows, 0)) OVER () > 0 THEN COALESCE(rows, 0) / SUM(COALESCE(rows, 0)) OVER () END
         AS share
FROM cells c LEFT JOIN counts USING (rule_label, llm_label)"""


def _agreement_sql() -> str:
    from reviewgate.operators.labelling_sql import CASCADE_CTES
    return LLM_VS_RULE_AGREEMENT_SQL_TEMPLATE.format(parsed=PARSED, cascade=CASCADE_CTES)


LLM_VS_RULE_AGREEMENT_SQL = _agreement_sql()

LLM_VS_HUMAN_AGREEMENT_SQL = f"""WITH {PARSED}, {MR_ROWS},
cells AS (SELECT h AS human_label, m AS llm_label FROM (VALUES (0), (1)) a(h), (VALUES (0), (1)) b(m)),
counts AS (SELECT mr.can_auto_merge AS human_label, f.label AS llm_label, COUNT(*) AS rows
           FROM final f JOIN mr USING (row_id)
           WHERE mr.can_auto_merge IN (0, 1) AND f.outcome IN ('accept', 'reject') GROUP BY ALL)
SELECT CAST(c.human_label AS INTEGER) AS human_label, CAST(c.llm_label AS INTEGER) AS llm_label,
       COALESCE(rows, 0) AS rows,
       CASE WHEN SUM(COALESCE(rows, 0)) OVER () > 0
            THEN COALESCE(rows, 0) / SUM(COALESCE(rows, 0)) OVER () END AS share
FROM cells c LEFT JOIN counts USING (human_label, llm_label)"""
