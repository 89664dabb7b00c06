"""Queries that build each of the load job's 16 tables directly from the listings."""

from pyspark.sql import DataFrame, SparkSession

from repomart.plans import marts, topics
from repomart.plans.matrix import StarMatrix
from repomart.queries.inputs import (
    load_cleaned,
    load_enriched,
    load_top_repos,
    load_processed,
    materialize_columns,
)
from repomart.sources.warehouse import Warehouse


def stg_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's detail table, with 41 analysis columns per repository."""
    return marts.staging(load_processed(spark, data_dir))


def int_language_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full set of statistics per language."""
    columns = [
        "primary_language",
        "stars",
        "forks",
        "fork_ratio",
        "age_years",
        "is_active",
        "topics_count",
        "popularity_score",
    ]
    return marts.language_stats(materialize_columns(spark, data_dir, columns))


def int_domain_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repository count and mean stars per domain and language."""
    return marts.by_domain_and_language(load_cleaned(spark, data_dir))


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 KPIs over the full dataset."""
    columns = [
        "domain",
        "primary_language",
        "stars",
        "forks",
        "open_issues",
        "age_years",
        "fork_ratio",
        "is_active",
        "is_org",
        "has_license",
        "popularity_score",
    ]
    return marts.kpis(materialize_columns(spark, data_dir, columns))


def mart_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per domain, including its share of total stars."""
    columns = [
        "domain",
        "stars",
        "forks",
        "age_years",
        "topics_count",
        "is_active",
        "is_org",
        "popularity_score",
    ]
    return marts.by_domain(materialize_columns(spark, data_dir, columns))


def mart_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity and activity measures per language."""
    columns = [
        "primary_language",
        "stars",
        "forks",
        "fork_ratio",
        "is_active",
        "popularity_score",
    ]
    return marts.by_language(materialize_columns(spark, data_dir, columns))


def mart_owner_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare organization-owned and user-owned repositories."""
    columns = ["owner_type", "stars", "is_active", "has_license", "popularity_score"]
    return marts.by_owner_type(materialize_columns(spark, data_dir, columns))


def mart_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most used licenses, each with its share of the repositories in that top 20."""
    return marts.top_licenses(
        materialize_columns(spark, data_dir, ["license", "stars", "popularity_score"])
    )


def mart_star_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per popularity tier."""
    columns = [
        "star_tier",
        "stars",
        "forks",
        "fork_ratio",
        "is_active",
        "is_org",
        "popularity_score",
    ]
    return marts.by_star_tier(materialize_columns(spark, data_dir, columns))


def mart_creation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories per creation quarter, with popularity, ownership and licensing measures."""
    columns = [
        "created_year",
        "created_quarter",
        "stars",
        "forks",
        "is_org",
        "has_license",
        "popularity_score",
    ]
    return marts.creation_trend(materialize_columns(spark, data_dir, columns))


def mart_activity_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active and stale repositories per domain."""
    return marts.activity_by_domain(load_enriched(spark, data_dir))


def mart_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement ratios and wiki, pages and projects usage per domain."""
    return marts.engagement(load_enriched(spark, data_dir))


def mart_topics_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most frequent topics."""
    return topics.top_topics(load_enriched(spark, data_dir))


def mart_default_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common default branch names."""
    return marts.top_branches(load_cleaned(spark, data_dir))


def mart_domain_language_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the domain-by-language star matrix as a wide table and read it back unpivoted."""
    matrix = StarMatrix.of_all_languages(load_cleaned(spark, data_dir))
    return matrix.cells(
        Warehouse.scratch(spark).replace("mart_domain_language_matrix", matrix.wide())
    )


def mart_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 repositories by stars, with their rank and main measures."""
    return marts.top_repos(load_top_repos(spark, data_dir, marts.TOP_REPOS))
