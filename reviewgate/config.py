"""Configuration shared by every job: the MR feature list, model registry,
decision threshold and the declared schemas of the input tables.

Operators take these as arguments with the values here as defaults, so a
team can change the feature list or the threshold without touching code.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 MR features in the order every job uses (catalogue ordinal 1..50).
FEATURES: tuple[str, ...] = (
    "total_changed_lines", "added_lines", "deleted_lines", "changed_files_count",
    "max_file_changed_lines", "code_files_count", "test_files_count",
    "has_only_test_change", "has_only_doc_change", "code_lines_ratio",
    "modified_methods_count", "max_method_complexity", "max_method_lines",
    "max_nesting_level", "has_new_dependency", "has_database_migration",
    "has_api_change", "has_breaking_change", "has_unit_test", "unit_test_coverage",
    "test_coverage_change", "new_test_count", "test_to_code_ratio", "ci_build_passed",
    "ci_unit_test_passed", "ci_lint_passed", "lint_issues_count",
    "security_vulnerabilities", "code_smells_count", "author_total_mrs",
    "author_mrs_last_30d", "author_merge_rate_30d", "author_revert_rate_30d",
    "is_first_mr", "is_core_contributor", "author_days_in_repo", "author_avg_mr_size",
    "author_bug_fix_count_30d", "commit_count", "avg_commit_size",
    "commit_message_quality", "repo_importance_score", "is_repo_owner", "is_maintainer",
    "involves_payment", "involves_pii", "involves_auth", "involves_security",
    "modifies_critical_file", "has_todo_or_fixme",
)

# Features stored as DOUBLE; every other feature is an INT.
DOUBLE_FEATURES: frozenset[str] = frozenset({
    "code_lines_ratio", "max_method_complexity", "unit_test_coverage",
    "test_coverage_change", "test_to_code_ratio", "author_merge_rate_30d",
    "author_revert_rate_30d", "commit_message_quality", "repo_importance_score",
})

LABEL = "can_auto_merge"
PENDING = -1

# Model registry, in the order reports list the models.
REGISTRY: tuple[str, ...] = ("gbdt", "logistic", "svm", "knn", "random_forest", "mlp")

# Probability at or above which a model's score means "may merge".
THRESHOLD = 0.6

# Metric value that a report marks as good enough.
METRIC_BAR = 0.8

# Seed of the shared train/test split.
SPLIT_SEED = 2024
TEST_FRACTION = 0.2


def _mr_schema() -> T.StructType:
    fields = [
        T.StructField("row_id", T.LongType()),
        T.StructField("mr_id", T.StringType()),
        T.StructField("mr_title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("repo", T.StringType()),
    ]
    for name in FEATURES:
        kind = T.DoubleType() if name in DOUBLE_FEATURES else T.IntegerType()
        fields.append(T.StructField(name, kind))
    fields += [
        T.StructField(LABEL, T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
    ]
    return T.StructType(fields)


MR_SCHEMA = _mr_schema()

REPLY_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

TRAINING_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("train_auc", T.DoubleType()),
    T.StructField("valid_auc", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

MODEL_PARAMS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("feature_group", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("description", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "merge_requests": MR_SCHEMA,
    "llm_replies": REPLY_SCHEMA,
    "score_log": SCORE_SCHEMA,
    "training_log": TRAINING_LOG_SCHEMA,
    "model_params": MODEL_PARAMS_SCHEMA,
    "feature_catalogue": CATALOGUE_SCHEMA,
}
