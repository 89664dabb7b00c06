"""Segment and owner leaderboards, and the overlap from repositories listed under multiple domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from repomart.functions.numbers import percent
from repomart.functions.text import strip
from repomart.operators.order_statistics import with_descending_rank
from repomart.operators.ranking import top_n_per_group
from repomart.plans.cleaning import with_validation_flags, first_listings_with_counts
from repomart.plans.marts import SEGMENT_KEYS, most_starred_first
from repomart.plans.measures import summarize
from repomart.sources.storage import materialize


def top_repos_per_segment(repos: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most starred repositories per domain and language, with their share of the segment's stars."""
    top_repos = top_n_per_group(repos, SEGMENT_KEYS, most_starred_first(), n)
    return top_repos.join(
        summarize(repos, SEGMENT_KEYS, ["total_stars"]), list(SEGMENT_KEYS)
    ).select(
        *SEGMENT_KEYS,
        "rank",
        "full_name",
        "stars",
        "popularity_score",
        percent("stars", "total_stars").alias("share_pct")
    )


def owner_leaderboard(repos: DataFrame) -> DataFrame:
    """Rank all owners by total stars, including each owner's totals and most starred repository."""
    repos_with_owner = repos.dropna(subset=["owner_login"])
    owner_totals = repos_with_owner.groupBy("owner_login").agg(
        count("*").alias("nb_repos"),
        count_if("is_active").alias("nb_active"),
        count_distinct("domain").alias("nb_domains"),
        F.sum("stars").alias("total_stars"),
        F.sum("forks").alias("total_forks"),
        expr("min_by(full_name, struct(-stars, row_id)) AS top_repo"),
    )
    return with_descending_rank(
        materialize(owner_totals), "total_stars", rank="stars_rank"
    )


def domain_overlap(listings: DataFrame) -> DataFrame:
    """Count cross-listed repositories and their stars for each pair of credited domain and other listed domain."""
    duplicates = first_listings_with_counts(
        with_validation_flags(listings), "is_valid", "domain", "stars"
    ).filter("times_listed > 1")
    credited = duplicates.filter("is_valid").select(
        "full_name", strip("domain").alias("credited_domain"), "stars"
    )
    listed_domains = listings.select(
        "full_name", strip("domain").alias("other_domain")
    ).distinct()
    cross_listed = credited.join(listed_domains, "full_name").filter(
        "other_domain <> credited_domain"
    )
    return summarize(
        cross_listed, ["credited_domain", "other_domain"], ["nb_repos", "total_stars"]
    )
