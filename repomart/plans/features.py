"""Row-level features derived from cleaned repositories: timestamps, ratios, tiers, topics and flags.

Column expressions are immutable and session-independent, so each set is built once and cached.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, month, quarter, year

from repomart.functions.numbers import safe_divide, round_half_even
from repomart.functions.text import split_entries
from repomart.functions.tiers import SIZE_TIERS, STAR_TIERS
from repomart.functions.times import (
    timestamp_literal,
    parse_instant,
    utc_date,
    whole_days_between,
)
from repomart.plans.cleaning import NO_LICENSE

# Thresholds for the activity flags, in whole days.
ACTIVE_DAYS = 90
RECENT_DAYS = 30
STALE_DAYS = 365

DAYS_PER_YEAR = 365.25
ORGANIZATION = "Organization"


def enrich(repos: DataFrame, as_of: datetime) -> DataFrame:
    """Add all derived columns except the popularity score, which depends on the whole catalogue."""
    return with_derived_features(with_topics(with_timestamps(repos)), as_of)


def with_derived_features(repos: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add date parts, ratios, tiers, flags and ages. Timestamp columns must already be parsed."""
    return with_ages(repos.withColumns(_static_feature_columns()), as_of)


def with_timestamps(repos: DataFrame) -> DataFrame:
    """Parse the three timestamp columns from strings to UTC timestamps. Unparseable values become null."""
    return repos.withColumns(_timestamp_columns())


def with_topics(repos: DataFrame) -> DataFrame:
    """Split the comma-separated topics into ``topics_list`` and add ``topics_count`` and ``has_topics``."""
    return with_topic_count(repos.withColumn("topics_list", _topics_list()))


def with_topic_count(repos: DataFrame) -> DataFrame:
    """Add ``topics_count`` and ``has_topics``, derived from ``topics_list``."""
    return repos.selectExpr(
        "*", "size(topics_list) AS topics_count", "size(topics_list) > 0 AS has_topics"
    )


def with_ages(repos: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add or replace the columns that depend on ``as_of``. Null timestamps yield null metrics and false flags."""
    with_as_of = repos.withColumn(
        "as_of", timestamp_literal(as_of) if isinstance(as_of, datetime) else as_of
    )
    return (
        with_as_of.withColumns(_elapsed_days())
        .withColumns(_age_columns())
        .drop("as_of")
    )


@cache
def _timestamp_columns() -> dict[str, Column]:
    return {
        name: parse_instant(col(name))
        for name in ("created_at", "updated_at", "pushed_at")
    }


@cache
def _topics_list() -> Column:
    return split_entries(col("topics"))


@cache
def _static_feature_columns() -> dict[str, Column]:
    created_date = utc_date("created_at")
    stars = col("stars")
    has_license = col("license") != NO_LICENSE
    return {
        "created_year": year(created_date),
        "created_month": month(created_date),
        "created_quarter": concat(lit("Q"), quarter(created_date)),
        "fork_ratio": round_half_even(safe_divide(col("forks"), stars), 4),
        "issues_per_star": round_half_even(safe_divide(col("open_issues"), stars), 6),
        "star_tier": STAR_TIERS.label_of(stars),
        "size_tier": SIZE_TIERS.label_of(col("size_kb")),
        "is_org": col("owner_type").eqNullSafe(ORGANIZATION),
        "has_license": has_license,
        "is_open_source_friendly": has_license & col("has_wiki"),
    }


@cache
def _elapsed_days() -> dict[str, Column]:
    return {
        "age_days": whole_days_between("created_at", "as_of"),
        "days_since_update": whole_days_between("updated_at", "as_of"),
        "days_since_push": whole_days_between("pushed_at", "as_of"),
    }


@cache
def _age_columns() -> dict[str, Column]:
    age_days = col("age_days")
    return {
        "age_years": round_half_even(age_days / DAYS_PER_YEAR, 1),
        "stars_per_day": round_half_even(safe_divide(col("stars"), age_days), 2),
        "forks_per_day": round_half_even(safe_divide(col("forks"), age_days), 4),
        "is_active": expr(f"coalesce(days_since_push <= {ACTIVE_DAYS}, false)"),
        "is_recently_updated": expr(
            f"coalesce(days_since_update <= {RECENT_DAYS}, false)"
        ),
        "is_stale": expr(f"coalesce(days_since_push > {STALE_DAYS}, false)"),
    }
