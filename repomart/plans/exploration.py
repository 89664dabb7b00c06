"""Exploratory summaries of the processed table. Values are not rounded."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from repomart.functions.tiers import STAR_TIERS
from repomart.operators.histograms import histogram
from repomart.plans.cleaning import UNKNOWN_LANGUAGE
from repomart.plans.marts import SEGMENT_KEYS, most_common, most_starred_first
from repomart.plans.matrix import StarMatrix
from repomart.plans.measures import SHORT_PERCENTAGE_NAMES, share_of_total, summarize
from repomart.sources.literals import literal_table

# Earlier years have too few repositories to be worth plotting.
FIRST_TREND_YEAR = 2010


def overview(repos: DataFrame) -> DataFrame:
    """Return one row with the repository count, domains, language count, and star and creation year ranges."""
    segments = repos.groupBy(*SEGMENT_KEYS).agg(
        expr("count(*) AS nb_repos"),
        expr("min(stars) AS min_stars"),
        expr("max(stars) AS max_stars"),
        expr("min(created_year) AS min_year"),
        expr("max(created_year) AS max_year"),
    )
    return segments.selectExpr(
        "coalesce(sum(nb_repos), 0) AS nb_repos",
        "sort_array(collect_set(domain)) AS domains",
        "count(DISTINCT primary_language) AS nb_languages",
        "min(min_stars) AS min_stars",
        "max(max_stars) AS max_stars",
        "min(min_year) AS min_year",
        "max(max_year) AS max_year",
    )


def null_counts(table: DataFrame) -> DataFrame:
    """Count nulls per column in a single pass, omitting columns that have none."""
    counts = table.selectExpr(
        *(f"count_if(`{name}` IS NULL) AS `{name}`" for name in table.columns)
    )
    return counts.unpivot([], None, "column_name", "null_count").filter(
        "null_count > 0"
    )


def stars_by_domain(repos: DataFrame) -> DataFrame:
    """Sum stars per domain."""
    return summarize(repos, ["domain"], ["total_stars"])


def top_languages(repos: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` known languages, ranked by repository count."""
    language_counts = summarize(
        repos.filter(col("primary_language") != UNKNOWN_LANGUAGE),
        ["primary_language"],
        ["nb_repos"],
    )
    return most_common(language_counts, "primary_language", n).select(
        "rank", "primary_language", "nb_repos"
    )


def yearly_trend(repos: DataFrame, first_year: int = FIRST_TREND_YEAR) -> DataFrame:
    """Compute the repository count and mean stars per creation year."""
    return summarize(repos, ["created_year"], ["nb_repos", "avg_stars"]).filter(
        f"created_year >= {first_year}"
    )


def stars_histogram(repos: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of stars with equal-width bins."""
    return histogram(repos, "stars", bins, count="nb_repos")


def log_stars_histogram(repos: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of ``ln(1 + stars)`` with equal-width bins."""
    return histogram(repos, "stars", bins, count="nb_repos", scale=math.log1p)


def language_heatmap(repos: DataFrame, n: int = 8) -> DataFrame:
    """Sum stars for every domain-language pair, limited to the ``n`` most common known languages."""
    cells = StarMatrix.of_common_languages(repos, n).cells()
    return cells.selectExpr(
        "domain",
        "primary_language",
        "total_stars",
        "total_stars / 1000 AS stars_thousands",
    )


def owner_type_share(repos: DataFrame) -> DataFrame:
    """Compute the repository share and mean stars per owner type, excluding null owner types."""
    summary = summarize(repos, ["owner_type"], ["nb_repos", "avg_stars"])
    return summary.select(
        "owner_type",
        "nb_repos",
        share_of_total("nb_repos").alias("share_pct"),
        "avg_stars",
    )


def tier_counts(repos: DataFrame) -> DataFrame:
    """Count repositories per popularity tier, numbering tiers from the lowest. Empty tiers have a count of 0."""
    tiers = literal_table(
        repos.sparkSession,
        enumerate(STAR_TIERS.labels, 1),
        "tier_no int, star_tier string",
    )
    counts = tiers.join(
        summarize(repos, ["star_tier"], ["nb_repos"]), "star_tier", "left"
    )
    return counts.selectExpr(
        "tier_no", "star_tier", "coalesce(nb_repos, 0) AS nb_repos"
    )


def activity_rates(repos: DataFrame) -> DataFrame:
    """Compute the percentages of active and stale repositories per domain."""
    rates = summarize(repos, ["domain"], ["pct_active_repos", "pct_stale_repos"])
    return rates.withColumnsRenamed(SHORT_PERCENTAGE_NAMES)


def insights(repos: DataFrame) -> DataFrame:
    """Return one row with the top repository, domain and language and the key rates; all null for empty input."""
    measures = [
        "pct_active_repos",
        "pct_stale_repos",
        "pct_org_repos",
        "avg_stars",
        "avg_fork_ratio",
        "avg_age_years",
    ]
    rates = summarize(repos, [], measures).withColumnsRenamed(SHORT_PERCENTAGE_NAMES)
    top_values = {
        "repo": _first_value_subquery(
            repos,
            most_starred_first(),
            "struct(full_name AS top_repo, stars AS top_repo_stars)",
        ),
        "top_domain": _first_value_subquery(
            stars_by_domain(repos), [desc("total_stars"), asc("domain")], "domain"
        ),
        "top_language": top_languages(repos, 1).select("primary_language").scalar(),
    }
    return rates.withColumns(top_values).select(
        "repo.*", "top_domain", "top_language", *rates.columns
    )


def _first_value_subquery(
    df: DataFrame, order_by: list[Column], value_sql: str
) -> Column:
    return df.orderBy(*order_by).limit(1).selectExpr(value_sql).scalar()
