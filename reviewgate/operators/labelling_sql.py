"""DuckDB SQL stating what the rule-labelling queries return, written from the
rule and scorecard tables independently of the Spark column builders. Tests
run it over the same Parquet tables (registered as views) and compare."""

# One row per delivered MR version.
MR_ROWS = "mr AS (SELECT DISTINCT ON (row_id) * FROM merge_requests)"

# The scorecard: base 50 plus the first matching band of each term, clamped.
SCORED = """scored AS (
  SELECT *, LEAST(GREATEST(raw_score, 0), 100) AS score FROM (
    SELECT *, CAST(50
      + CASE WHEN author_total_mrs >= 20 THEN 10 WHEN author_total_mrs >= 10 THEN 5 ELSE 0 END
      + CASE WHEN author_merge_rate_30d >= 0.7 THEN 5 ELSE 0 END
      + CASE WHEN author_revert_rate_30d <= 0.05 THEN 5 ELSE 0 END
      + CASE WHEN total_changed_lines <= 50 THEN 15 WHEN total_changed_lines <= 100 THEN 10
             WHEN total_changed_lines <= 200 THEN 5 ELSE -10 END
      + CASE WHEN changed_files_count <= 3 THEN 5 WHEN changed_files_count > 10 THEN -5 ELSE 0 END
      + CASE WHEN ci_build_passed = 1 THEN 5 ELSE -15 END
      + CASE WHEN ci_unit_test_passed = 1 THEN 5 ELSE -10 END
      + CASE WHEN ci_lint_passed = 1 THEN 5 ELSE 0 END
      + CASE WHEN has_unit_test = 1 THEN 5 ELSE 0 END
      + CASE WHEN unit_test_coverage >= 80 THEN 5 WHEN unit_test_coverage >= 60 THEN 3 ELSE 0 END
      + CASE WHEN lint_issues_count = 0 THEN 5 WHEN lint_issues_count > 10 THEN -5 ELSE 0 END
      + CASE WHEN code_smells_count <= 5 THEN 5 WHEN code_smells_count > 10 THEN -5 ELSE 0 END
      + CASE WHEN security_vulnerabilities > 0 THEN -20 ELSE 0 END AS INTEGER) AS raw_score
    FROM mr))"""

# The ordered rule cascade: code of the first rule that holds, else SCORE.
RULED = """ruled AS (
  SELECT *, CASE
    WHEN has_only_doc_change = 1 THEN 'R01'
    WHEN has_only_test_change = 1 AND ci_unit_test_passed = 1 THEN 'R02'
    WHEN (is_repo_owner = 1 OR is_maintainer = 1) AND total_changed_lines <= 30
         AND changed_files_count <= 2 AND ci_build_passed = 1 AND ci_unit_test_passed = 1 THEN 'R03'
    WHEN is_core_contributor = 1 AND total_changed_lines <= 50 AND changed_files_count <= 3
         AND ci_build_passed = 1 AND ci_unit_test_passed = 1 AND ci_lint_passed = 1 THEN 'R04'
    WHEN author_total_mrs >= 50 AND author_merge_rate_30d >= 0.85 AND author_revert_rate_30d <= 0.03
         AND total_changed_lines <= 100 AND changed_files_count <= 5 AND ci_build_passed = 1
         AND has_unit_test = 1 AND unit_test_coverage >= 70 THEN 'R05'
    WHEN involves_payment = 1 THEN 'R06'
    WHEN ci_build_passed = 0 THEN 'R07'
    WHEN involves_pii = 1 THEN 'R08'
    WHEN has_breaking_change = 1 THEN 'R09'
    WHEN has_database_migration = 1 THEN 'R10'
    WHEN security_vulnerabilities > 0 THEN 'R11'
    WHEN total_changed_lines > 500 THEN 'R12'
    WHEN changed_files_count > 15 THEN 'R13'
    WHEN is_first_mr = 1 AND total_changed_lines > 50 THEN 'R14'
    WHEN author_total_mrs < 3 THEN 'R15'
    WHEN ci_unit_test_passed = 0 THEN 'R16'
    WHEN code_lines_ratio > 0.7 AND has_unit_test = 0 THEN 'R17'
    WHEN test_coverage_change < -15 THEN 'R18'
    WHEN has_todo_or_fixme = 1 THEN 'R19'
    WHEN lint_issues_count > 15 THEN 'R20'
    WHEN code_smells_count > 15 THEN 'R21'
    WHEN involves_auth = 1 OR involves_security = 1 THEN 'R22'
    WHEN modifies_critical_file = 1 THEN 'R23'
    WHEN has_api_change = 1 AND is_maintainer = 0 THEN 'R24'
    WHEN total_changed_lines > 200 AND unit_test_coverage < 60 THEN 'R25'
    WHEN has_new_dependency = 1 AND is_core_contributor = 0 THEN 'R26'
    WHEN author_total_mrs >= 10 AND author_merge_rate_30d >= 0.75 AND total_changed_lines <= 300
         AND changed_files_count <= 8 AND ci_build_passed = 1 AND ci_unit_test_passed = 1
         AND ci_lint_passed = 1 THEN 'R27'
    ELSE 'SCORE' END AS rule
  FROM scored)"""

# Label and reason of each rule code.
CASCADED = """cascaded AS (
  SELECT *,
    CAST(CASE WHEN rule IN ('R01','R02','R03','R04','R05','R27') THEN 1
              WHEN rule = 'SCORE' THEN CASE WHEN score >= 60 THEN 1 ELSE 0 END
              ELSE 0 END AS INTEGER) AS rule_label,
    CASE rule
      WHEN 'R01' THEN 'docs_only' WHEN 'R02' THEN 'tests_only' WHEN 'R03' THEN 'owner_small_change'
      WHEN 'R04' THEN 'core_small_change' WHEN 'R05' THEN 'senior_well_tested' WHEN 'R06' THEN 'payment'
      WHEN 'R07' THEN 'build_failed' WHEN 'R08' THEN 'personal_data' WHEN 'R09' THEN 'breaking_change'
      WHEN 'R10' THEN 'db_migration' WHEN 'R11' THEN 'vulnerability' WHEN 'R12' THEN 'too_many_lines'
      WHEN 'R13' THEN 'too_many_files' WHEN 'R14' THEN 'large_first_mr' WHEN 'R15' THEN 'new_author'
      WHEN 'R16' THEN 'tests_failed' WHEN 'R17' THEN 'untested_code' WHEN 'R18' THEN 'coverage_drop'
      WHEN 'R19' THEN 'todo_left' WHEN 'R20' THEN 'lint_issues' WHEN 'R21' THEN 'code_smells'
      WHEN 'R22' THEN 'auth_or_security' WHEN 'R23' THEN 'critical_file'
      WHEN 'R24' THEN 'api_by_non_maintainer' WHEN 'R25' THEN 'large_low_coverage'
      WHEN 'R26' THEN 'dependency_by_non_core' WHEN 'R27' THEN 'experienced_ci_green'
      ELSE CASE WHEN score >= 60 THEN 'score_pass(' || score || ')'
                ELSE 'score_fail(' || score || ')' END END AS rule_reason
  FROM ruled)"""

# Every MR version with its scorecard and rule outcome.
CASCADE_CTES = ",\n".join([MR_ROWS, SCORED, RULED, CASCADED])

# Incremental labelling: pending rows get the cascade outcome, others are kept.
INCREMENTAL = """incremental AS (
  SELECT *,
    CASE WHEN can_auto_merge = -1 THEN rule_label ELSE can_auto_merge END AS label,
    CASE WHEN can_auto_merge = -1 THEN rule_reason END AS reason,
    CASE WHEN can_auto_merge = -1 THEN CASE WHEN rule = 'SCORE' THEN 'score' ELSE 'rule' END
         ELSE 'kept' END AS method
  FROM cascaded)"""

RULE_CASCADE_SQL = f"""WITH {CASCADE_CTES}
SELECT row_id, rule_label AS label, rule_reason AS reason, rule FROM cascaded"""

MERGE_SCORE_SQL = f"""WITH {MR_ROWS}, {SCORED}
SELECT row_id, raw_score, CAST(score AS INTEGER) AS score FROM scored"""

INCREMENTAL_LABEL_SQL = f"""WITH {CASCADE_CTES}, {INCREMENTAL}
SELECT row_id, label, reason, method FROM incremental"""

LABELLED_FILTER_SQL = f"""WITH {MR_ROWS}
SELECT row_id, mr_id, can_auto_merge FROM mr WHERE can_auto_merge IS NULL OR can_auto_merge <> -1"""

FEATURE_PROJECTION_SQL = f"""WITH {MR_ROWS}
SELECT row_id, [
  total_changed_lines, added_lines, deleted_lines, changed_files_count, max_file_changed_lines,
  code_files_count, test_files_count, has_only_test_change, has_only_doc_change, code_lines_ratio,
  modified_methods_count, max_method_complexity, max_method_lines, max_nesting_level,
  has_new_dependency, has_database_migration, has_api_change, has_breaking_change, has_unit_test,
  unit_test_coverage, test_coverage_change, new_test_count, test_to_code_ratio, ci_build_passed,
  ci_unit_test_passed, ci_lint_passed, lint_issues_count, security_vulnerabilities,
  code_smells_count, author_total_mrs, author_mrs_last_30d, author_merge_rate_30d,
  author_revert_rate_30d, is_first_mr, is_core_contributor, author_days_in_repo,
  author_avg_mr_size, author_bug_fix_count_30d, commit_count, avg_commit_size,
  commit_message_quality, repo_importance_score, is_repo_owner, is_maintainer, involves_payment,
  involves_pii, involves_auth, involves_security, modifies_critical_file, has_todo_or_fixme
]::DOUBLE[] AS features, can_auto_merge AS label FROM mr"""
