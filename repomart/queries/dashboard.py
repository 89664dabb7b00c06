"""Queries for the dashboard pages and the public results page."""

from pyspark.sql import DataFrame, SparkSession

from repomart.jobs.load import OUTPUTS
from repomart.jobs.parallel import parallel_map
from repomart.plans import (
    dashboard,
    decomposition,
    exploration,
    influencers,
    marts,
    segments,
    site,
    star_model,
    views,
)
from repomart.plans.measures import pre_aggregate
from repomart.plans.narrative import narrative
from repomart.queries.inputs import (
    load_cleaned,
    load_enriched,
    load_top_repos,
    materialize_columns,
)
from repomart.sources.storage import materialize
from repomart.sources.tables import VIEWS

_CARD_COLUMNS = (
    *views.SLICERS,
    "stars",
    "fork_ratio",
    "is_recently_updated",
    "is_org",
    "has_license",
    "popularity_score",
)


def bi_slice_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories that match each saved view's filters."""
    return views.slice_repos(
        load_enriched(spark, data_dir), VIEWS.read(spark, data_dir)
    )


def bi_measures_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven card measures for each saved view."""
    return views.measures_by_view(
        materialize_columns(spark, data_dir, _CARD_COLUMNS), VIEWS.read(spark, data_dir)
    )


def bi_measures_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card measures per saved view, grouped by each of the model's six dimension keys."""
    repos = materialize_columns(
        spark, data_dir, [*_CARD_COLUMNS, "license", "created_quarter"]
    )
    return views.measures_by_group(repos, VIEWS.read(spark, data_dir))


def bi_domain_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all domains by total stars with each saved view's filters applied."""
    return views.domain_rank(
        load_enriched(spark, data_dir), VIEWS.read(spark, data_dir)
    )


def bi_top_n_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved view's top repositories by stars, including ties."""
    repos = materialize_columns(spark, data_dir, [*views.SLICERS, "full_name", "stars"])
    return views.top_n_dense(repos, VIEWS.read(spark, data_dir))


def bi_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the main measures over domain, language, tier and owner type."""
    return dashboard.measures_cube(load_enriched(spark, data_dir))


def bi_yoy_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in the number of repositories created."""
    return dashboard.yoy_created(load_enriched(spark, data_dir))


def bi_cumulative_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of repositories by creation quarter."""
    return dashboard.cumulative_repos(load_enriched(spark, data_dir))


def bi_license_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all repositories for each of the top 20 licenses, with one bucket for the rest."""
    return dashboard.license_distribution(load_cleaned(spark, data_dir))


def bi_star_model_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each repository to the domain, language, owner type, license, tier and quarter marts."""
    columns = [
        "full_name",
        "domain",
        "primary_language",
        "owner_type",
        "license",
        "star_tier",
        "created_year",
        "created_quarter",
        "stars",
        "forks",
        "fork_ratio",
        "age_years",
        "topics_count",
        "is_active",
        "is_org",
        "has_license",
        "popularity_score",
    ]
    repos = materialize_columns(spark, data_dir, columns)
    dims = {
        rel.mart: OUTPUTS[rel.mart].build(repos).select(rel.columns)
        for rel in star_model.RELATIONSHIPS
    }
    return star_model.join_marts(
        repos, dict(zip(dims, parallel_map(spark, materialize, dims.values())))
    )


def bi_stars_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stars by domain, language and repository, with subtotals at each level."""
    return dashboard.stars_drilldown(load_cleaned(spark, data_dir))


def bi_stars_vs_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the stars vs. forks scatter plot, with a repository count per point."""
    return dashboard.stars_vs_forks(load_cleaned(spark, data_dir))


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 1,000 repositories per popularity tier to keep the scatter plot readable."""
    return dashboard.scatter_sample(
        materialize_columns(
            spark, data_dir, ["star_tier", "full_name", "stars", "forks"]
        )
    )


def decomposition_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's drill-down path through the attribute values with the most stars."""
    return decomposition.best_path(load_enriched(spark, data_dir))


def key_influencers_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute value's lift in mean stars over all other repositories."""
    return influencers.lift(load_enriched(spark, data_dir))


def key_influencers_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's effect on log stars, controlling for the other attributes."""
    return influencers.linear_model(load_enriched(spark, data_dir))


def key_influencers_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each repository to a learned segment, with a human-readable rule and predicted log stars."""
    return segments.segment_repos(
        materialize_columns(
            spark, data_dir, ["row_id", "full_name", "stars", *segments.FEATURES]
        )
    )


def kpi_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text summary of the KPIs."""
    columns = [
        "row_id",
        "full_name",
        "domain",
        "primary_language",
        "stars",
        "forks",
        "open_issues",
        "age_years",
        "fork_ratio",
        "is_active",
        "is_stale",
        "is_org",
        "has_license",
        "popularity_score",
    ]
    repos = materialize_columns(spark, data_dir, columns)
    return narrative(marts.kpis(repos), exploration.insights(repos))


def site_domain_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten domains by total stars, also ranked by mean stars and by activity."""
    measures = ["total_stars", "avg_days_push", "pct_active_repos", "pct_stale_repos"]
    domains = materialize(
        pre_aggregate(load_enriched(spark, data_dir), ["domain"], measures)
    )
    return site.domain_leaderboard(
        exploration.stars_by_domain(domains), marts.activity_by_domain(domains)
    )


def site_top_repos_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories with their size relative to the top-ranked one, status and score band."""
    return site.top_repos_card(
        marts.top_repos(load_top_repos(spark, data_dir, site.CARD_LENGTH))
    )
