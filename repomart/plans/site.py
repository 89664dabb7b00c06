"""Metrics for the public results page, all computed from marts rather than detail rows."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, row_number, when

from repomart.functions.numbers import percent, round_half_even
from repomart.operators.ranking import top_n
from repomart.plans.exploration import FIRST_TREND_YEAR
from repomart.plans.marts import most_common

# The page's headline KPIs, in display order.
HEADLINE_KPIS = (
    "total_repos",
    "total_stars",
    "pct_active_repos",
    "unique_languages",
    "unique_domains",
)

# Minimum scores for the page's two upper colour bands.
HIGH_SCORE = 90
MIDDLE_SCORE = 70

CARD_LENGTH = 15


def summary(
    kpis: DataFrame, languages: DataFrame, creation_trend: DataFrame, topics: DataFrame
) -> DataFrame:
    """Return headline KPIs, the top 10 languages, creation years and the top 20 topics as numbered label/value rows."""
    stack_args = ", ".join(
        f"{position}, '{name}', double({name})"
        for position, name in enumerate(HEADLINE_KPIS, 1)
    )
    yearly_counts = (
        creation_trend.filter(f"created_year >= {FIRST_TREND_YEAR}")
        .groupBy("created_year")
        .sum("nb_repos")
    )
    sections = {
        "kpi": kpis.selectExpr(f"stack({len(HEADLINE_KPIS)}, {stack_args})"),
        "languages": most_common(languages, "primary_language", 10).select(
            "rank", "primary_language", "nb_repos"
        ),
        "years": yearly_counts.select(
            row_number().over(Window.orderBy("created_year")), "*"
        ),
        "topics": topics.filter("rank <= 20").select("rank", "topic", "frequency"),
    }
    return reduce(
        DataFrame.unionByName, (_section(name, df) for name, df in sections.items())
    )


def domain_leaderboard(
    domains: DataFrame, activity: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` domains by total stars, also ranked within that set by mean stars and by activity."""
    domain_metrics = domains.select("domain", "total_stars").join(activity, "domain")
    top_domains = top_n(
        domain_metrics, [desc("total_stars"), "domain"], n, rank="stars_rank"
    ).withColumn("avg_stars", round_half_even(expr("total_stars / nb_total"), 0))
    return top_domains.select(
        "domain",
        "stars_rank",
        "total_stars",
        "avg_stars",
        expr("row_number() OVER (ORDER BY avg_stars DESC, stars_rank) AS avg_rank"),
        "pct_active",
        round_half_even(expr("greatest(100 - pct_active - pct_stale, 0)"), 1).alias(
            "pct_between"
        ),
        "pct_stale",
        expr(
            "row_number() OVER (ORDER BY pct_active DESC, stars_rank) AS activity_rank"
        ),
    )


def top_repos_card(top_repos: DataFrame, n: int = CARD_LENGTH) -> DataFrame:
    """Return the top ``n`` repositories with their stars as a percentage of the maximum, a status and a score band."""
    pct_of_max = percent("stars", F.max("stars").over(Window.partitionBy()))
    score = col("popularity_score")
    return top_repos.filter(f"rank <= {n}").select(
        "rank",
        "full_name",
        "domain",
        "primary_language",
        "stars",
        "popularity_score",
        floor(pct_of_max + 0.5).cast("int").alias("share_of_max"),
        # The page has only two badges, so any repository that is not active is shown as stale.
        when(col("is_active"), "actif").otherwise("stale").alias("status"),
        when(score >= HIGH_SCORE, "high")
        .when(score >= MIDDLE_SCORE, "middle")
        .otherwise("low")
        .alias("score_band"),
    )


def _section(name: str, df: DataFrame) -> DataFrame:
    return df.toDF("position", "label", "value").selectExpr(
        f"'{name}' AS section",
        "position",
        "string(label) AS label",
        "double(value) AS value",
    )
