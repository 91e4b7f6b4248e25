"""DuckDB SQL stating what the label reports return (see labelling_sql)."""

from reviewgate.operators.labelling_sql import CASCADE_CTES, INCREMENTAL, MR_ROWS

LABEL_DISTRIBUTION_SQL = f"""WITH {MR_ROWS}
SELECT can_auto_merge AS label, COUNT(*) AS rows,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM mr GROUP BY can_auto_merge"""

LABEL_METHOD_COUNTS_SQL = f"""WITH {CASCADE_CTES}, {INCREMENTAL}
SELECT COUNT(*) FILTER (WHERE method = 'rule') AS by_rule,
       COUNT(*) FILTER (WHERE method = 'score') AS by_score,
       COUNT(*) FILTER (WHERE method IN ('rule', 'score')) AS total,
       COUNT(*) FILTER (WHERE method = 'kept') AS kept
FROM incremental"""

CLASS_BALANCE_SQL = f"""WITH {CASCADE_CTES}, {INCREMENTAL},
counts AS (SELECT COUNT(*) FILTER (WHERE label IN (0, 1)) AS labelled,
                  COUNT(*) FILTER (WHERE label = 1) AS accepts FROM incremental)
SELECT labelled, accepts,
       CASE WHEN labelled > 0 THEN accepts / labelled END AS accept_share,
       CASE WHEN labelled = 0 THEN NULL WHEN accepts / labelled < 0.30 THEN 'low'
            WHEN accepts / labelled > 0.70 THEN 'high' ELSE 'balanced' END AS verdict
FROM counts"""

TOP_REASONS_SQL = f"""WITH {CASCADE_CTES}, {INCREMENTAL},
groups AS (SELECT label, reason, COUNT(*) AS rows, MIN(row_id) AS first_row
           FROM incremental WHERE method IN ('rule', 'score') GROUP BY label, reason),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY label ORDER BY rows DESC, first_row) AS rank
           FROM groups)
SELECT label, CAST(rank AS INTEGER) AS rank, reason, rows FROM ranked WHERE rank <= 5"""

RULE_HIT_COUNTS_SQL = f"""WITH {CASCADE_CTES},
holds AS (
  SELECT 'R01' AS rule, COUNT(*) FILTER (WHERE has_only_doc_change = 1) AS holds, 1 AS label FROM mr
  UNION ALL SELECT 'R02', COUNT(*) FILTER (WHERE has_only_test_change = 1 AND ci_unit_test_passed = 1), 1 FROM mr
  UNION ALL SELECT 'R03', COUNT(*) FILTER (WHERE (is_repo_owner = 1 OR is_maintainer = 1)
      AND total_changed_lines <= 30 AND changed_files_count <= 2 AND ci_build_passed = 1
      AND ci_unit_test_passed = 1), 1 FROM mr
  UNION ALL SELECT 'R04', COUNT(*) FILTER (WHERE is_core_contributor = 1 AND total_changed_lines <= 50
      AND changed_files_count <= 3 AND ci_build_passed = 1 AND ci_unit_test_passed = 1
      AND ci_lint_passed = 1), 1 FROM mr
  UNION ALL SELECT 'R05', COUNT(*) FILTER (WHERE author_total_mrs >= 50 AND author_merge_rate_30d >= 0.85
      AND author_revert_rate_30d <= 0.03 AND total_changed_lines <= 100 AND changed_files_count <= 5
      AND ci_build_passed = 1 AND has_unit_test = 1 AND unit_test_coverage >= 70), 1 FROM mr
  UNION ALL SELECT 'R06', COUNT(*) FILTER (WHERE involves_payment = 1), 0 FROM mr
  UNION ALL SELECT 'R07', COUNT(*) FILTER (WHERE ci_build_passed = 0), 0 FROM mr
  UNION ALL SELECT 'R08', COUNT(*) FILTER (WHERE involves_pii = 1), 0 FROM mr
  UNION ALL SELECT 'R09', COUNT(*) FILTER (WHERE has_breaking_change = 1), 0 FROM mr
  UNION ALL SELECT 'R10', COUNT(*) FILTER (WHERE has_database_migration = 1), 0 FROM mr
  UNION ALL SELECT 'R11', COUNT(*) FILTER (WHERE security_vulnerabilities > 0), 0 FROM mr
  UNION ALL SELECT 'R12', COUNT(*) FILTER (WHERE total_changed_lines > 500), 0 FROM mr
  UNION ALL SELECT 'R13', COUNT(*) FILTER (WHERE changed_files_count > 15), 0 FROM mr
  UNION ALL SELECT 'R14', COUNT(*) FILTER (WHERE is_first_mr = 1 AND total_changed_lines > 50), 0 FROM mr
  UNION ALL SELECT 'R15', COUNT(*) FILTER (WHERE author_total_mrs < 3), 0 FROM mr
  UNION ALL SELECT 'R16', COUNT(*) FILTER (WHERE ci_unit_test_passed = 0), 0 FROM mr
  UNION ALL SELECT 'R17', COUNT(*) FILTER (WHERE code_lines_ratio > 0.7 AND has_unit_test = 0), 0 FROM mr
  UNION ALL SELECT 'R18', COUNT(*) FILTER (WHERE test_coverage_change < -15), 0 FROM mr
  UNION ALL SELECT 'R19', COUNT(*) FILTER (WHERE has_todo_or_fixme = 1), 0 FROM mr
  UNION ALL SELECT 'R20', COUNT(*) FILTER (WHERE lint_issues_count > 15), 0 FROM mr
  UNION ALL SELECT 'R21', COUNT(*) FILTER (WHERE code_smells_count > 15), 0 FROM mr
  UNION ALL SELECT 'R22', COUNT(*) FILTER (WHERE involves_auth = 1 OR involves_security = 1), 0 FROM mr
  UNION ALL SELECT 'R23', COUNT(*) FILTER (WHERE modifies_critical_file = 1), 0 FROM mr
  UNION ALL SELECT 'R24', COUNT(*) FILTER (WHERE has_api_change = 1 AND is_maintainer = 0), 0 FROM mr
  UNION ALL SELECT 'R25', COUNT(*) FILTER (WHERE total_changed_lines > 200 AND unit_test_coverage < 60), 0 FROM mr
  UNION ALL SELECT 'R26', COUNT(*) FILTER (WHERE has_new_dependency = 1 AND is_core_contributor = 0), 0 FROM mr
  UNION ALL SELECT 'R27', COUNT(*) FILTER (WHERE author_total_mrs >= 10 AND author_merge_rate_30d >= 0.75
      AND total_changed_lines <= 300 AND changed_files_count <= 8 AND ci_build_passed = 1
      AND ci_unit_test_passed = 1 AND ci_lint_passed = 1), 1 FROM mr
  UNION ALL SELECT 'SCORE', COUNT(*) FILTER (WHERE rule = 'SCORE'), NULL FROM cascaded),
decides AS (SELECT rule, COUNT(*) AS decides FROM cascaded GROUP BY rule)
SELECT h.rule, h.holds, COALESCE(d.decides, 0) AS decides, CAST(h.label AS INTEGER) AS label
FROM holds h LEFT JOIN decides d USING (rule)"""

SCORE_BAND_HISTOGRAM_SQL = f"""WITH {CASCADE_CTES}
SELECT CAST(score AS INTEGER) AS score, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rule = 'SCORE') AS fallback_rows, score >= 60 AS passes
FROM cascaded GROUP BY score"""

RULE_VS_HUMAN_AGREEMENT_SQL = f"""WITH {CASCADE_CTES},
cells AS (SELECT h AS human_label, r AS rule_label FROM (VALUES (0), (1)) a(h), (VALUES (0), (1)) b(r)),
counts AS (SELECT can_auto_merge AS human_label, rule_label, COUNT(*) AS rows
           FROM cascaded WHERE can_auto_merge IN (0, 1) GROUP BY ALL)
SELECT CAST(c.human_label AS INTEGER) AS human_label, CAST(c.rule_label AS INTEGER) AS rule_label,
       COALESCE(rows, 0) AS rows,
       CASE WHEN SUM(COALESCE(rows, 0)) OVER () > 0
            THEN COALESCE(rows, 0) / SUM(COALESCE(rows, 0)) OVER () END AS share
FROM cells c LEFT JOIN counts USING (human_label, rule_label)"""

REPO_LABEL_RATES_SQL = f"""WITH {CASCADE_CTES}
SELECT repo, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rule_label = 1) / COUNT(*) AS rule_accept_share,
       COUNT(*) FILTER (WHERE can_auto_merge IN (0, 1)) AS human_labelled,
       CASE WHEN COUNT(*) FILTER (WHERE can_auto_merge IN (0, 1)) > 0
            THEN COUNT(*) FILTER (WHERE can_auto_merge = 1)
                 / COUNT(*) FILTER (WHERE can_auto_merge IN (0, 1)) END AS human_accept_share
FROM cascaded GROUP BY repo"""

AUTHOR_ACCEPTANCE_SQL = f"""WITH {MR_ROWS},
keyed AS (SELECT *, lower(regexp_replace(author, '^\\s+|\\s+$', '', 'g')) AS author_key FROM mr)
SELECT author_key AS author, COUNT(DISTINCT mr_id) AS mrs, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE can_auto_merge IN (0, 1)) AS human_labelled,
       COUNT(*) FILTER (WHERE can_auto_merge = 1) AS human_accepts,
       CASE WHEN COUNT(*) FILTER (WHERE can_auto_merge IN (0, 1)) > 0
            THEN COUNT(*) FILTER (WHERE can_auto_merge = 1)
                 / COUNT(*) FILTER (WHERE can_auto_merge IN (0, 1)) END AS accept_share,
       COUNT(DISTINCT repo) AS repos
FROM keyed GROUP BY author_key"""

MONTHLY_LABEL_TREND_SQL = f"""WITH {CASCADE_CTES},
m AS (SELECT *, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month FROM cascaded),
totals AS (SELECT month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE rule_label = 1) AS rule_accepts
           FROM m GROUP BY month),
rejects AS (SELECT month, rule, COUNT(*) AS n FROM m WHERE rule_label = 0 GROUP BY month, rule),
top AS (SELECT month, rule FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY month
                    ORDER BY n DESC, CASE WHEN rule = 'SCORE' THEN 1 ELSE 0 END, rule) AS pos
          FROM rejects) WHERE pos = 1)
SELECT t.month, t.rows, t.rule_accepts, t.rule_accepts / t.rows AS accept_share,
       top.rule AS top_reject_rule
FROM totals t LEFT JOIN top USING (month)"""

MR_VERSION_LABEL_CHANGES_SQL = f"""WITH {CASCADE_CTES},
ordered AS (SELECT mr_id, rule_label, rule_reason,
              ROW_NUMBER() OVER (PARTITION BY mr_id ORDER BY created_at, loaded_at, row_id) AS first_pos,
              ROW_NUMBER() OVER (PARTITION BY mr_id ORDER BY created_at DESC, loaded_at DESC, row_id DESC)
                AS last_pos,
              COUNT(*) OVER (PARTITION BY mr_id) AS versions
            FROM cascaded)
SELECT f.mr_id, f.versions, f.rule_label AS first_label, l.rule_label AS latest_label,
       f.rule_label <> l.rule_label AS changed, l.rule_reason AS latest_reason
FROM ordered f JOIN ordered l ON f.mr_id = l.mr_id AND f.first_pos = 1 AND l.last_pos = 1
WHERE f.versions >= 2"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {MR_ROWS},
d AS (SELECT batch, epoch_us(loaded_at) - epoch_us(created_at) AS delay FROM mr)
SELECT batch, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       MAX(delay) / 3600000000.0::DOUBLE AS max_delay_hours
FROM d GROUP BY batch"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT 'merge_requests' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT row_id) AS distinct_keys,
       COUNT(*) - COUNT(DISTINCT row_id) AS repeated_rows, COUNT(DISTINCT mr_id) AS extra_keys
FROM merge_requests
UNION ALL
SELECT 'llm_replies', COUNT(*), COUNT(DISTINCT reply_id), COUNT(*) - COUNT(DISTINCT reply_id), NULL
FROM llm_replies
UNION ALL
SELECT 'score_log', COUNT(*), COUNT(DISTINCT score_id), COUNT(*) - COUNT(DISTINCT score_id), NULL
FROM score_log"""

PENDING_BACKLOG_BY_BATCH_SQL = f"""WITH {MR_ROWS},
b AS (SELECT batch, COUNT(*) FILTER (WHERE can_auto_merge = -1) AS pending,
             COUNT(*) FILTER (WHERE can_auto_merge IN (0, 1)) AS labelled,
             COUNT(*) FILTER (WHERE can_auto_merge IS NULL) AS unknown
      FROM mr GROUP BY batch)
SELECT batch, pending, labelled, unknown,
       CAST(SUM(pending) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_pending
FROM b"""

RULE_PRECISION_SQL = f"""WITH {CASCADE_CTES}
SELECT rule, rule_label, COUNT(*) AS decided,
       COUNT(*) FILTER (WHERE can_auto_merge = rule_label) AS agreeing,
       COUNT(*) FILTER (WHERE can_auto_merge = rule_label) / COUNT(*) AS agreement
FROM cascaded WHERE can_auto_merge IN (0, 1) GROUP BY rule, rule_label"""
