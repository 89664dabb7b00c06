"""The staging table, intermediate tables and marts, all derived from the processed table.

Functions that only aggregate also accept pre-aggregated input (see ``measures``). Medians cannot be computed from
sums, so in that case functions that report a median also need the output of ``language_medians``.

In the marts a ``pct_`` column is a fraction from 0 to 1, except in the KPIs and the activity mart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc, concat_ws, desc, explode, lit

from repomart.functions.numbers import round_half_even
from repomart.operators.ranking import top_n
from repomart.plans.measures import (
    SHORT_PERCENTAGE_NAMES,
    median_stars,
    pre_aggregate,
    round_columns,
    share_of_total,
    summarize,
)

# Columns of the dashboard's detail table, in output order.
STAGING_COLUMNS = (
    "full_name",
    "repository_name",
    "domain",
    "primary_language",
    "stars",
    "forks",
    "watchers",
    "open_issues",
    "size_kb",
    "owner_login",
    "owner_type",
    "license",
    "has_wiki",
    "has_pages",
    "has_projects",
    "created_at",
    "updated_at",
    "pushed_at",
    "default_branch",
    "topics_count",
    "has_topics",
    "created_year",
    "created_month",
    "created_quarter",
    "age_days",
    "age_years",
    "days_since_update",
    "days_since_push",
    "fork_ratio",
    "issues_per_star",
    "stars_per_day",
    "forks_per_day",
    "is_active",
    "is_recently_updated",
    "is_stale",
    "star_tier",
    "size_tier",
    "is_org",
    "has_license",
    "is_open_source_friendly",
    "popularity_score",
)

# Columns of the top repositories table, in output order.
TOP_REPO_COLUMNS = (
    "full_name",
    "repository_name",
    "domain",
    "primary_language",
    "stars",
    "forks",
    "open_issues",
    "license",
    "owner_type",
    "age_years",
    "days_since_push",
    "fork_ratio",
    "stars_per_day",
    "topics_count",
    "is_active",
    "popularity_score",
    "star_tier",
)

# KPIs in output order, mapped to their decimal places (None for integer KPIs).
KPI_DECIMALS = {
    "total_repos": None,
    "total_stars": None,
    "total_forks": None,
    "avg_stars": 0,
    "median_stars": 0,
    "max_stars": None,
    "avg_age_years": 1,
    "pct_active_repos": 1,
    "pct_org_repos": 1,
    "pct_with_license": 1,
    "avg_fork_ratio": 4,
    "total_open_issues": None,
    "unique_languages": None,
    "unique_domains": None,
    "avg_popularity_score": 1,
}

TOP_REPOS = 200

SEGMENT_KEYS = ("domain", "primary_language")
QUARTER_KEYS = ("created_year", "created_quarter")


def staging(repos: DataFrame) -> DataFrame:
    """Select the analysis columns, excluding free-text and lineage columns."""
    return repos.selectExpr(*STAGING_COLUMNS)


def language_medians(repos: DataFrame) -> DataFrame:
    """Compute ``median_stars`` per language and for the whole catalogue (null language)."""
    counts = pre_aggregate(repos, ["primary_language", "stars"], ["nb_repos"])
    with_overall = counts.withColumn(
        "primary_language", explode(array("primary_language", lit(None)))
    )
    return median_stars(with_overall, ["primary_language"])


def language_stats(repos: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Compute the full set of statistics per language."""
    columns = [
        "nb_repos",
        "total_stars",
        "total_forks",
        "avg_stars",
        "median_stars",
        "avg_fork_ratio",
        "avg_age_years",
        "pct_active",
        "avg_topics",
        "avg_score",
    ]
    return _summarize_by_language(repos, medians, columns)


def by_domain_and_language(repos: DataFrame) -> DataFrame:
    """Compute the repository count and mean stars for each observed domain-language pair."""
    return summarize(repos, SEGMENT_KEYS, ["nb_repos", "avg_stars"], decimals=1)


def kpis(repos: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Return one row of KPIs for the whole catalogue."""
    overall_median = (
        median_stars(repos, [])
        if medians is None
        else medians.filter("primary_language IS NULL")
    )
    return _round_kpis(
        _aggregate_kpis(repos, []).withColumn(
            "median_stars", overall_median.select("median_stars").scalar()
        ),
        [],
    )


def kpis_per_group(repos: DataFrame, key: str) -> DataFrame:
    """Compute KPIs for multiple catalogues, with one row per value of ``key``."""
    return _round_kpis(
        _aggregate_kpis(repos, [key]).join(median_stars(repos, [key]), key), [key]
    )


def by_domain(repos: DataFrame) -> DataFrame:
    """Compute statistics per domain, including its share of total stars."""
    measures = [
        "nb_repos",
        "total_stars",
        "total_forks",
        "avg_stars",
        "max_stars",
        "avg_age_years",
        "pct_active",
        "avg_score",
        "avg_topics",
        "pct_org",
    ]
    summary = summarize(repos, ["domain"], measures, decimals=2)
    return summary.withColumn(
        "stars_share_pct", round_half_even(share_of_total("total_stars"), 2)
    )


def by_language(repos: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Summarize popularity and activity per language."""
    columns = [
        "nb_repos",
        "total_stars",
        "avg_stars",
        "median_stars",
        "avg_forks",
        "avg_fork_ratio",
        "pct_active",
        "avg_score",
    ]
    return _summarize_by_language(repos, medians, columns)


def by_owner_type(repos: DataFrame) -> DataFrame:
    """Compute statistics per owner type (organization or individual user)."""
    measures = [
        "nb_repos",
        "total_stars",
        "avg_stars",
        "avg_score",
        "pct_active",
        "pct_licensed",
    ]
    return summarize(repos, ["owner_type"], measures, decimals=2)


def top_licenses(repos: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most used licenses. Shares are relative to the returned rows, so they sum to 100."""
    summary = summarize(
        repos,
        ["license"],
        ["nb_repos", "total_stars", "avg_stars", "avg_score"],
        decimals=2,
    )
    share = round_half_even(share_of_total("nb_repos"), 2)
    return (
        most_common(summary, "license", n)
        .drop("rank")
        .withColumn("repos_share_pct", share)
    )


def by_star_tier(repos: DataFrame) -> DataFrame:
    """Compute statistics per popularity tier. Repositories without stars have no tier."""
    measures = [
        "nb_repos",
        "total_stars",
        "avg_stars",
        "avg_forks",
        "avg_fork_ratio",
        "avg_score",
        "pct_active",
        "pct_org",
    ]
    return summarize(repos, ["star_tier"], measures, decimals=2)


def creation_trend(repos: DataFrame) -> DataFrame:
    """Count repositories created per quarter, with popularity, ownership and licensing measures."""
    measures = [
        "nb_repos",
        "avg_stars",
        "avg_forks",
        "avg_score",
        "pct_org",
        "pct_licensed",
    ]
    return summarize(repos, QUARTER_KEYS, measures, decimals=2).withColumn(
        "label", quarter_label()
    )


def activity_by_domain(repos: DataFrame) -> DataFrame:
    """Compute counts and percentages of active and stale repositories per domain."""
    measures = [
        "nb_active",
        "nb_stale",
        "nb_repos",
        "avg_days_push",
        "pct_active_repos",
        "pct_stale_repos",
    ]
    summary = summarize(repos, ["domain"], measures, decimals=1)
    return summary.withColumnsRenamed(
        {"nb_repos": "nb_total", **SHORT_PERCENTAGE_NAMES}
    )


def engagement(repos: DataFrame) -> DataFrame:
    """Compute the means of per-repository ratios and the usage rates of wiki, pages and projects by domain."""
    measures = [
        "avg_fork_ratio",
        "avg_issues_per_star",
        "avg_stars_per_day",
        "avg_topics",
        "pct_has_wiki",
        "pct_has_pages",
        "pct_has_projects",
    ]
    return summarize(repos, ["domain"], measures, decimals=4).withColumnRenamed(
        "avg_topics", "avg_topics_count"
    )


def top_branches(repos: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most common default branch names."""
    summary = summarize(
        repos, ["default_branch"], ["nb_repos", "avg_stars"], decimals=1
    )
    return most_common(summary, "default_branch", n).drop("rank")


def top_repos(repos: DataFrame, n: int = TOP_REPOS) -> DataFrame:
    """Return the top ``n`` repositories ranked by stars, with their main measures."""
    return most_starred(repos, n).selectExpr("rank", *TOP_REPO_COLUMNS)


def most_starred(repos: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` repositories ranked by stars."""
    return top_n(repos, most_starred_first(), n)


def most_common(summary: DataFrame, label_column: str, n: int) -> DataFrame:
    """Return the top ``n`` summary rows ranked by ``nb_repos``, breaking ties by ascending ``label_column``."""
    return top_n(summary, [desc("nb_repos"), label_column], n)


def most_starred_first() -> list[Column]:
    """Return the sort order for descending stars, breaking ties by listing order."""
    return [desc("stars"), asc("row_id")]


def quarter_label() -> Column:
    """Format the creation quarter as a label, e.g. ``2015 Q4``."""
    return concat_ws(" ", *QUARTER_KEYS)


def _aggregate_kpis(repos: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = _without_median(KPI_DECIMALS)
    # Two distinct counts make Spark expand each row into three, so pre-aggregate to one row per segment.
    return summarize(
        pre_aggregate(repos, [*keys, *SEGMENT_KEYS], measures), keys, measures
    )


def _round_kpis(raw_kpis: DataFrame, keys: Sequence[str]) -> DataFrame:
    decimals = {
        name: places for name, places in KPI_DECIMALS.items() if places is not None
    }
    return round_columns(raw_kpis, decimals).selectExpr(*keys, *KPI_DECIMALS)


def _summarize_by_language(
    repos: DataFrame, medians: DataFrame | None, columns: Sequence[str]
) -> DataFrame:
    keys = ["primary_language"]
    group_medians = median_stars(repos, keys) if medians is None else medians
    return (
        summarize(repos, keys, _without_median(columns), decimals=2)
        .join(group_medians, keys)
        .select(*keys, *columns)
    )


def _without_median(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name != "median_stars"]
