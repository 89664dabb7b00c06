"""Queries on deliveries, listings and individual repositories: cleaning, auditing and derived columns."""

from pyspark.sql import DataFrame, SparkSession

from repomart.plans import cleaning, score
from repomart.queries.inputs import (
    load_cleaned,
    delivery,
    load_enriched,
    materialize_columns,
)
from repomart.sources.deliveries import file_checks
from repomart.sources.tables import DELIVERIES, LISTINGS


def extract_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header and count records that are valid or have too few or too many fields."""
    return file_checks(DELIVERIES.read(spark, data_dir))


def extract_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and records rejected by the extract job, with the rejection reason and raw text."""
    return delivery(spark, data_dir).refusals()


def dedupe_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by name, keeping the first in source order and counting occurrences."""
    return cleaning.first_listings_with_counts(
        LISTINGS.read(spark, data_dir), "domain", "stars", "source_file"
    )


def clean_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid repository, with counts and flags cast, defaults filled in and labels trimmed."""
    return load_cleaned(spark, data_dir)


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings dropped during cleaning, with the rejection reason."""
    return cleaning.rejected_listings(LISTINGS.read(spark, data_dir))


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, duplicate, invalid and retained listings."""
    return cleaning.row_audit(LISTINGS.read(spark, data_dir))


def repo_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's timestamps, creation period, age and activity flags."""
    columns = [
        "full_name",
        "created_at",
        "updated_at",
        "pushed_at",
        "created_year",
        "created_month",
        "created_quarter",
        "age_days",
        "age_years",
        "days_since_update",
        "days_since_push",
        "is_active",
        "is_recently_updated",
        "is_stale",
    ]
    return load_enriched(spark, data_dir).select(columns)


def repo_engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's forks and issues per star, and stars and forks per day since creation."""
    repos = load_enriched(spark, data_dir)
    return repos.select(
        "full_name", "fork_ratio", "issues_per_star", "stars_per_day", "forks_per_day"
    )


def repo_tiers_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's popularity and size tiers and its ownership and license flags."""
    repos = load_enriched(spark, data_dir)
    return repos.select(
        "full_name",
        "star_tier",
        "size_tier",
        "is_org",
        "has_license",
        "is_open_source_friendly",
    )


def repo_topic_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's topic array and topic count."""
    return load_enriched(spark, data_dir).select(
        "full_name", "topics_list", "topics_count", "has_topics"
    )


def score_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three caps used to normalize the popularity score."""
    return score.exact_caps(load_enriched(spark, data_dir))


def repo_popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's popularity score (0-100) and the underlying star, fork and topic counts."""
    return materialize_columns(
        spark,
        data_dir,
        ["full_name", "stars", "forks", "topics_count", "popularity_score"],
    )
