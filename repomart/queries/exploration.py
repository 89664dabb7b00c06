"""Exploratory queries: data profiling, leaderboards, and approximate aggregates for very large datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from repomart.plans import estimates, exploration, feed, leaderboards, score, topics
from repomart.plans.figures import PLOTTED_TOPICS
from repomart.plans.processing import process
from repomart.queries.inputs import (
    AS_OF,
    load_cleaned,
    load_enriched,
    materialize_columns,
)
from repomart.sources.tables import LISTINGS, SNAPSHOTS


def eda_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's size, domains, languages, and ranges of stars and creation years."""
    return exploration.overview(load_enriched(spark, data_dir))


def eda_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the processed table, omitting columns with no nulls."""
    # Only the null check matters for description, so truncate it to avoid shuffling the text.
    listings = LISTINGS.read(spark, data_dir).withColumn(
        "description", expr("left(description, 0)")
    )
    return exploration.null_counts(process(listings, AS_OF))


def eda_stars_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total stars per domain."""
    return exploration.stars_by_domain(load_cleaned(spark, data_dir))


def eda_top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 known languages by repository count."""
    return exploration.top_languages(load_cleaned(spark, data_dir))


def eda_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repository count and mean stars per creation year since 2010."""
    return exploration.yearly_trend(load_enriched(spark, data_dir))


def eda_stars_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of stars with 50 equal-width bins."""
    return exploration.stars_histogram(load_cleaned(spark, data_dir))


def eda_log_stars_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of stars with 50 equal-width bins on a log scale."""
    return exploration.log_stars_histogram(load_cleaned(spark, data_dir))


def eda_language_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stars by domain for the eight most common known languages."""
    return exploration.language_heatmap(load_cleaned(spark, data_dir))


def eda_owner_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of repositories and mean stars per owner type."""
    return exploration.owner_type_share(load_cleaned(spark, data_dir))


def eda_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories per popularity tier in ascending tier order, including empty tiers."""
    return exploration.tier_counts(load_enriched(spark, data_dir))


def eda_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent topics."""
    return topics.top_topics(load_enriched(spark, data_dir), PLOTTED_TOPICS)


def eda_activity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded percentages of active and stale repositories per domain."""
    return exploration.activity_rates(load_enriched(spark, data_dir))


def eda_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the top repository, domain and language and the key rates."""
    columns = [
        "row_id",
        "full_name",
        "domain",
        "primary_language",
        "stars",
        "fork_ratio",
        "age_years",
        "is_active",
        "is_stale",
        "is_org",
    ]
    return exploration.insights(materialize_columns(spark, data_dir, columns))


def domain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repositories assigned to one domain but also listed under another."""
    return leaderboards.domain_overlap(LISTINGS.read(spark, data_dir))


def top_repos_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most starred repositories per domain and language, with their share of the segment's stars."""
    columns = [
        "row_id",
        "full_name",
        "domain",
        "primary_language",
        "stars",
        "popularity_score",
    ]
    return leaderboards.top_repos_per_segment(
        materialize_columns(spark, data_dir, columns)
    )


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all owners by total stars across their repositories."""
    return leaderboards.owner_leaderboard(load_enriched(spark, data_dir))


def top_topics_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent topics per domain."""
    return topics.top_topics_per_domain(load_enriched(spark, data_dir))


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring topics into families."""
    return topics.topic_families(load_enriched(spark, data_dir))


def observed_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tracked repository's recent daily star growth with its lifetime average."""
    return feed.observed_growth(
        feed.clean_snapshots(SNAPSHOTS.read(spark, data_dir)),
        load_enriched(spark, data_dir),
    )


def approx_popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's popularity score using approximate caps."""
    repos = materialize_columns(
        spark, data_dir, ["full_name", "stars", "forks", "topics_count"]
    )
    return score.with_score(repos, score.approx_caps(repos))


def approx_language_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median stars per language and overall."""
    return estimates.language_medians(load_cleaned(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct repository, owner and topic counts in the raw listings, per domain and overall."""
    return estimates.distinct_counts(LISTINGS.read(spark, data_dir))


def approx_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent topics with approximate counts."""
    return estimates.top_topics(load_enriched(spark, data_dir))
