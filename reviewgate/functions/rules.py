"""The MR labelling rules and the merge scorecard, as data compiled to columns.

A cascade of 27 ordered rules decides most MR versions: the first rule that
holds gives the label and a reason code. Accepting rules R01-R05 come first,
so they win over every rejecting rule. When no rule holds, the merge
scorecard decides: 60 points or more accept.

Every predicate compiles to one Spark expression, so labelling is a single
narrow projection inside whole-stage code generation. A null feature makes
every comparison on it false (SQL three-valued logic inside ``CASE WHEN``),
and NaN in a DOUBLE feature is treated as null, so missing values never fire
a rule by accident.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewgate.config import DOUBLE_FEATURES

Accessor = Callable[[str], Column]


def feature_column(name: str) -> Column:
    """A feature as the rules see it: NaN in a DOUBLE feature reads as null."""
    col = F.col(name)
    if name in DOUBLE_FEATURES:
        return F.nanvl(col, F.lit(None).cast("double"))
    return col


@dataclass(frozen=True)
class Rule:
    code: str
    label: int
    reason: str
    predicate: Callable[[Accessor], Column]


# The ordered rule cascade: code, label, reason code, predicate.
RULES: tuple[Rule, ...] = (
    Rule("R01", 1, "docs_only", lambda c: c("has_only_doc_change") == 1),
    Rule("R02", 1, "tests_only",
         lambda c: (c("has_only_test_change") == 1) & (c("ci_unit_test_passed") == 1)),
    Rule("R03", 1, "owner_small_change",
         lambda c: ((c("is_repo_owner") == 1) | (c("is_maintainer") == 1))
         & (c("total_changed_lines") <= 30) & (c("changed_files_count") <= 2)
         & (c("ci_build_passed") == 1) & (c("ci_unit_test_passed") == 1)),
    Rule("R04", 1, "core_small_change",
         lambda c: (c("is_core_contributor") == 1) & (c("total_changed_lines") <= 50)
         & (c("changed_files_count") <= 3) & (c("ci_build_passed") == 1)
         & (c("ci_unit_test_passed") == 1) & (c("ci_lint_passed") == 1)),
    Rule("R05", 1, "senior_well_tested",
         lambda c: (c("author_total_mrs") >= 50) & (c("author_merge_rate_30d") >= 0.85)
         & (c("author_revert_rate_30d") <= 0.03) & (c("total_changed_lines") <= 100)
         & (c("changed_files_count") <= 5) & (c("ci_build_passed") == 1)
         & (c("has_unit_test") == 1) & (c("unit_test_coverage") >= 70)),
    Rule("R06", 0, "payment", lambda c: c("involves_payment") == 1),
    Rule("R07", 0, "build_failed", lambda c: c("ci_build_passed") == 0),
    Rule("R08", 0, "personal_data", lambda c: c("involves_pii") == 1),
    Rule("R09", 0, "breaking_change", lambda c: c("has_breaking_change") == 1),
    Rule("R10", 0, "db_migration", lambda c: c("has_database_migration") == 1),
    Rule("R11", 0, "vulnerability", lambda c: c("security_vulnerabilities") > 0),
    Rule("R12", 0, "too_many_lines", lambda c: c("total_changed_lines") > 500),
    Rule("R13", 0, "too_many_files", lambda c: c("changed_files_count") > 15),
    Rule("R14", 0, "large_first_mr",
         lambda c: (c("is_first_mr") == 1) & (c("total_changed_lines") > 50)),
    Rule("R15", 0, "new_author", lambda c: c("author_total_mrs") < 3),
    Rule("R16", 0, "tests_failed", lambda c: c("ci_unit_test_passed") == 0),
    Rule("R17", 0, "untested_code",
         lambda c: (c("code_lines_ratio") > 0.7) & (c("has_unit_test") == 0)),
    Rule("R18", 0, "coverage_drop", lambda c: c("test_coverage_change") < -15),
    Rule("R19", 0, "todo_left", lambda c: c("has_todo_or_fixme") == 1),
    Rule("R20", 0, "lint_issues", lambda c: c("lint_issues_count") > 15),
    Rule("R21", 0, "code_smells", lambda c: c("code_smells_count") > 15),
    Rule("R22", 0, "auth_or_security",
         lambda c: (c("involves_auth") == 1) | (c("involves_security") == 1)),
    Rule("R23", 0, "critical_file", lambda c: c("modifies_critical_file") == 1),
    Rule("R24", 0, "api_by_non_maintainer",
         lambda c: (c("has_api_change") == 1) & (c("is_maintainer") == 0)),
    Rule("R25", 0, "large_low_coverage",
         lambda c: (c("total_changed_lines") > 200) & (c("unit_test_coverage") < 60)),
    Rule("R26", 0, "dependency_by_non_core",
         lambda c: (c("has_new_dependency") == 1) & (c("is_core_contributor") == 0)),
    Rule("R27", 1, "experienced_ci_green",
         lambda c: (c("author_total_mrs") >= 10) & (c("author_merge_rate_30d") >= 0.75)
         & (c("total_changed_lines") <= 300) & (c("changed_files_count") <= 8)
         & (c("ci_build_passed") == 1) & (c("ci_unit_test_passed") == 1)
         & (c("ci_lint_passed") == 1)),
)

# Code of the scorecard fallback in place of a rule code.
SCORE_RULE = "SCORE"

# Scorecard: base points, then per term its ordered bands (comparison,
# bound, points) and the points when no band matches; clamped to 0..100.
SCORE_BASE = 50
SCORE_MIN, SCORE_MAX = 0, 100
SCORE_PASS = 60
SCORE_TERMS: tuple[tuple[str, tuple[tuple[str, float, int], ...], int], ...] = (
    ("author_total_mrs", ((">=", 20, 10), (">=", 10, 5)), 0),
    ("author_merge_rate_30d", ((">=", 0.7, 5),), 0),
    ("author_revert_rate_30d", (("<=", 0.05, 5),), 0),
    ("total_changed_lines", (("<=", 50, 15), ("<=", 100, 10), ("<=", 200, 5)), -10),
    ("changed_files_count", (("<=", 3, 5), (">", 10, -5)), 0),
    ("ci_build_passed", (("==", 1, 5),), -15),
    ("ci_unit_test_passed", (("==", 1, 5),), -10),
    ("ci_lint_passed", (("==", 1, 5),), 0),
    ("has_unit_test", (("==", 1, 5),), 0),
    ("unit_test_coverage", ((">=", 80, 5), (">=", 60, 3)), 0),
    ("lint_issues_count", (("==", 0, 5), (">", 10, -5)), 0),
    ("code_smells_count", (("<=", 5, 5), (">", 10, -5)), 0),
    ("security_vulnerabilities", ((">", 0, -20),), 0),
)

_OPS = {">=": operator.ge, "<=": operator.le, ">": operator.gt, "<": operator.lt,
        "==": operator.eq}


def rule_predicate(rule: Rule, accessor: Accessor = feature_column) -> Column:
    """The rule's predicate with null counted as false."""
    return F.coalesce(rule.predicate(accessor), F.lit(False))


def raw_score(accessor: Accessor = feature_column) -> Column:
    """Scorecard before clamping (an INT in -20..125)."""
    total = F.lit(SCORE_BASE)
    for feature, bands, otherwise in SCORE_TERMS:
        term = None
        for op, bound, points in bands:
            cond = _OPS[op](accessor(feature), F.lit(bound))
            term = F.when(cond, F.lit(points)) if term is None else term.when(cond, F.lit(points))
        total = total + term.otherwise(F.lit(otherwise))
    return total.cast("int")


def clamp_score(raw: Column) -> Column:
    return F.least(F.greatest(raw, F.lit(SCORE_MIN)), F.lit(SCORE_MAX)).cast("int")


def merge_score(accessor: Accessor = feature_column) -> Column:
    """Scorecard clamped to 0..100."""
    return clamp_score(raw_score(accessor))


def cascade(rules: tuple[Rule, ...] = RULES, accessor: Accessor = feature_column,
            score: Column | None = None) -> Column:
    """STRUCT<label INT, reason STRING, rule STRING> of the first rule that holds,
    else of the scorecard fallback."""
    score = merge_score(accessor) if score is None else score
    fallback = F.struct(
        F.when(score >= SCORE_PASS, F.lit(1)).otherwise(F.lit(0)).alias("label"),
        F.when(score >= SCORE_PASS, F.format_string("score_pass(%d)", score))
        .otherwise(F.format_string("score_fail(%d)", score)).alias("reason"),
        F.lit(SCORE_RULE).alias("rule"),
    )
    expr = None
    for rule in rules:
        outcome = F.struct(F.lit(rule.label).alias("label"), F.lit(rule.reason).alias("reason"),
                           F.lit(rule.code).alias("rule"))
        cond = rule.predicate(accessor)
        expr = F.when(cond, outcome) if expr is None else expr.when(cond, outcome)
    return fallback if expr is None else expr.otherwise(fallback)
