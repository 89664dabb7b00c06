"""Transformations for the live snapshot feed: validation, latest state per repository and change tracking.

Delivery is at-least-once and out of order. Rows with the same ``snapshot_id`` are duplicates, and a
repository's snapshots are ordered by ``fetched_at``, then ``snapshot_id``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr, lit, try_divide

from repomart.functions.text import clean_entries
from repomart.functions.tiers import STAR_TIERS
from repomart.functions.times import MICROS_PER_DAY, micros_between, whole_days_between
from repomart.operators.ranking import first_per_group
from repomart.operators.sequences import with_previous
from repomart.plans.cleaning import IS_COMPLETE, tidy_labels
from repomart.plans.features import ACTIVE_DAYS


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep valid snapshots, normalize them like listings and add ``is_active`` as of fetch time. Supports streaming."""
    return snapshots.filter(
        f"{IS_COMPLETE} AND stars >= 0 AND (forks IS NULL OR forks >= 0)"
    ).withColumns(_normalized_columns())


def newest_first() -> list[Column]:
    """Return the newest-first sort order for repository states. States not derived from a snapshot sort last."""
    return [desc_nulls_last("fetched_at"), desc_nulls_last("snapshot_id")]


def latest_per_repo(states: DataFrame) -> DataFrame:
    """Return the latest state of each repository."""
    return first_per_group(states, ["full_name"], newest_first())


def domain_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute per-domain ``nb_repos`` and ``total_stars`` deltas, with moved-in, moved-out and inserted counts."""
    previous = before.selectExpr(
        "full_name", "domain AS old_domain", "stars AS old_stars"
    )
    deltas = (
        after.select("full_name", "domain", "stars")
        .join(previous, "full_name", "left")
        .selectExpr(
            "old_domain IS NULL AS is_new",
            "old_domain <> domain AS has_moved",
            "stack(2, 1, domain, stars, -1, old_domain, old_stars) AS (sign, domain, stars)",
        )
    )
    return (
        deltas.filter("domain IS NOT NULL")
        .groupBy("domain")
        .agg(
            expr("sum(sign) AS nb_repos"),
            expr("sum(sign * stars) AS total_stars"),
            expr("count_if(has_moved AND sign > 0) AS moved_in"),
            expr("count_if(has_moved AND sign < 0) AS moved_out"),
            expr("count_if(is_new) AS inserted"),
        )
    )


def tier_history(snapshots: DataFrame) -> DataFrame:
    """Filter cleaned snapshots to those with a popularity tier and select the columns ``tier_steps`` needs."""
    return snapshots.filter(f"stars >= {STAR_TIERS.lowest}").select(
        "snapshot_id", "full_name", "fetched_at", "stars"
    )


def tier_steps(history: DataFrame) -> DataFrame:
    """Deduplicate snapshots and add ``stars_before`` from the repository's previous snapshot."""
    return with_previous(
        history.distinct(),
        "full_name",
        "fetched_at",
        "snapshot_id",
        "stars",
        "stars_before",
    )


def tier_changes(steps: DataFrame) -> DataFrame:
    """Return the snapshots whose tier differs from that of the previous snapshot."""
    return (
        steps.withColumns(_tier_transition_columns())
        .filter("from_tier <> to_tier")
        .drop("stars_before")
    )


def observed_growth(snapshots: DataFrame, repos: DataFrame) -> DataFrame:
    """Compute stars gained per day between a repository's first and last cleaned snapshots, with its lifetime rate."""
    state_sql = "struct(fetched_at, snapshot_id, stars)"
    growth = (
        snapshots.select("full_name", "fetched_at", "snapshot_id", "stars")
        .distinct()
        .groupBy("full_name")
        .agg(
            expr("count(*) AS nb_snapshots"),
            expr(f"min({state_sql}) AS first"),
            expr(f"max({state_sql}) AS last"),
        )
        .filter("first.fetched_at < last.fetched_at")
        .select(
            "full_name",
            "nb_snapshots",
            expr("last.stars - first.stars AS stars_gained"),
            (
                micros_between("first.fetched_at", "last.fetched_at") / MICROS_PER_DAY
            ).alias("days_observed"),
        )
        .withColumn("observed_per_day", try_divide("stars_gained", "days_observed"))
    )
    return growth.join(
        repos.selectExpr("full_name", "stars_per_day AS lifetime_per_day"),
        "full_name",
        "left",
    )


@cache
def _normalized_columns() -> dict[str, Column]:
    return {
        **tidy_labels(),
        "forks": expr("coalesce(forks, 0)"),
        "open_issues": expr("coalesce(open_issues, 0)"),
        "topics": clean_entries("topics"),
        "is_active": coalesce(
            whole_days_between("pushed_at", "fetched_at") <= ACTIVE_DAYS, lit(False)
        ),
    }


@cache
def _tier_transition_columns() -> dict[str, Column]:
    return {
        "from_tier": STAR_TIERS.label_of(col("stars_before")),
        "to_tier": STAR_TIERS.label_of(col("stars")),
        "direction": expr("IF(stars > stars_before, 'up', 'down')"),
    }
