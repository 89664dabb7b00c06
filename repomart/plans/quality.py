"""Data quality rules for the processed table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from repomart.plans.cleaning import FLAG_COLUMNS, IS_COMPLETE

# SQL predicates that every row must satisfy. A null result counts as a violation.
ROW_RULES = {
    "critical_not_null": IS_COMPLETE,
    "language_filled": "primary_language IS NOT NULL",
    "license_filled": "license IS NOT NULL",
    "star_tier_filled": "star_tier IS NOT NULL",
    "flags_filled": " AND ".join(
        f"{flag} IS NOT NULL" for flag in (*FLAG_COLUMNS, "is_active")
    ),
    "stars_non_negative": "stars >= 0",
    "forks_non_negative": "forks >= 0",
    "open_issues_non_negative": "open_issues >= 0",
    "fork_ratio_non_negative": "fork_ratio >= 0",
    "stars_per_day_non_negative": "stars_per_day >= 0",
    "age_days_positive": "age_days > 0",
    "score_in_range": "popularity_score BETWEEN 0 AND 100",
    "quarter_valid": "created_quarter IN ('Q1', 'Q2', 'Q3', 'Q4')",
}


def quality_report(repos: DataFrame, rules: Mapping[str, str] = ROW_RULES) -> DataFrame:
    """Return violation counts, with one row per rule and one for ``full_name`` uniqueness.

    All row-level rules are evaluated in one pass. The uniqueness check needs a shuffle, so it reads only ``full_name``.
    """
    violation_exprs = (
        f"count_if(({condition}) IS NOT TRUE) AS {rule}"
        for rule, condition in rules.items()
    )
    distinct_name_count = (
        repos.select("full_name").distinct().selectExpr("count(*)").scalar()
    )
    return (
        repos.selectExpr("count(*) AS rows_checked", *violation_exprs)
        .withColumn("full_name_unique", col("rows_checked") - distinct_name_count)
        .unpivot(["rows_checked"], ["full_name_unique", *rules], "rule", "violations")
        .selectExpr("rule", "rows_checked", "violations", "violations = 0 AS passed")
    )
