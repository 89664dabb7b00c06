"""Compute the popularity score from stars, forks and topic counts, each normalized by a catalogue-wide cap."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, try_divide

from repomart.functions.numbers import round_half_even
from repomart.operators.fan_in import coalesce_for_fan_in
from repomart.operators.joins import join_lookup
from repomart.operators.order_statistics import quantiles
from repomart.sources.storage import materialize

SCORE_INPUTS = ("stars", "forks", "topics_count")

# The published weights of the three score components, and the quantile at which stars and forks are capped.
STAR_WEIGHT = 0.60
FORK_WEIGHT = 0.25
TOPIC_WEIGHT = 0.15
CAP_QUANTILE = 0.99


def exact_caps(repos: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``nb_repos``, the 99th percentiles ``star_cap`` and ``fork_cap``, and the max topic count per group."""
    unpivoted = repos.unpivot(list(keys), list(SCORE_INPUTS), "input", "value")
    return (
        quantiles(
            unpivoted, [*keys, "input"], "value", {"cap": CAP_QUANTILE, "highest": 1.0}
        )
        .groupBy(*keys)
        .agg(
            expr("coalesce(max(group_rows), 0) AS nb_repos"),
            expr("max(IF(input = 'stars', cap, NULL)) AS star_cap"),
            expr("max(IF(input = 'forks', cap, NULL)) AS fork_cap"),
            expr(
                "int(greatest(max(IF(input = 'topics_count', highest, NULL)), 1)) AS topic_cap"
            ),
        )
    )


def approx_caps(repos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``exact_caps`` in one pass, using sketches with a relative rank error of at most ``1 / accuracy``."""
    return coalesce_for_fan_in(repos, accuracy).selectExpr(
        "count(*) AS nb_repos",
        f"double(percentile_approx(stars, {CAP_QUANTILE}, {accuracy})) AS star_cap",
        f"double(percentile_approx(forks, {CAP_QUANTILE}, {accuracy})) AS fork_cap",
        "greatest(max(topics_count), 1) AS topic_cap",
    )


def with_score(repos: DataFrame, caps: DataFrame | None = None) -> DataFrame:
    """Add ``star_cap``, ``fork_cap`` and the ``popularity_score`` from 0 to 100, which is null if a cap is 0.

    The caps, exact by default, are added as a scalar subquery, so a plan that drops the score never computes them.
    """
    caps = exact_caps(repos) if caps is None else caps
    caps_subquery = caps.selectExpr("struct(star_cap, fork_cap, topic_cap)").scalar()
    return (
        repos.withColumn("caps", caps_subquery)
        .withColumns(_score_columns())
        .drop("caps")
    )


def with_score_per_group(repos: DataFrame, key: str) -> DataFrame:
    """Add the same columns as ``with_score``, computing exact caps separately for each group."""
    caps = exact_caps(repos, [key]).selectExpr(
        key, "nb_repos", "struct(star_cap, fork_cap, topic_cap) AS caps"
    )
    repos_with_caps = join_lookup(repos, materialize(caps), [key], frequency="nb_repos")
    return repos_with_caps.withColumns(_score_columns()).drop("nb_repos", "caps")


@cache
def _score_columns() -> dict[str, Column]:
    star_cap = col("caps.star_cap")
    fork_cap = col("caps.fork_cap")
    weighted_sum = (
        STAR_WEIGHT * try_divide(least("stars", star_cap), star_cap)
        + FORK_WEIGHT * try_divide(least("forks", fork_cap), fork_cap)
        + TOPIC_WEIGHT * try_divide("topics_count", "caps.topic_cap")
    )
    return {
        "star_cap": star_cap,
        "fork_cap": fork_cap,
        "popularity_score": round_half_even(weighted_sum * 100, 1),
    }
