"""Apply live feed snapshots to the catalogue to produce its latest state and end-of-day KPIs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    explode,
    lead,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_date,
)

from repomart.functions.times import MICROS_PER_DAY, utc_date
from repomart.operators.ranking import first_per_group
from repomart.plans import marts
from repomart.plans.cleaning import COUNT_COLUMNS, FLAG_COLUMNS, clean_listings
from repomart.plans.features import (
    with_derived_features,
    with_timestamps,
    with_topic_count,
    with_topics,
)
from repomart.plans.feed import clean_snapshots, latest_per_repo, newest_first
from repomart.plans.score import with_score, with_score_per_group
from repomart.sources.schemas import PROCESSED_COLUMNS, SOURCE_COLUMNS
from repomart.sources.storage import materialize

_STATE_COLUMNS = (
    *SOURCE_COLUMNS,
    "topics_list",
    "topics_count",
    "has_topics",
    "source_file",
    "extracted_at",
)
_FREE_TEXT_COLUMNS = (
    "repository_name",
    "description",
    "owner_login",
    "topics",
    "topics_list",
    "source_file",
)


def upsert_snapshots(
    repos: DataFrame, snapshots: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert each repository's latest valid snapshot into the stored processed table, then re-enrich and rescore it.

    Existing repositories keep their ``row_id``; new ones are assigned higher IDs in name order.
    """
    latest = materialize(
        _snapshots_to_repos(latest_per_repo(clean_snapshots(snapshots))).select(
            *_STATE_COLUMNS
        )
    )
    existing_ids = repos.select("full_name", "row_id")
    next_id = existing_ids.selectExpr("coalesce(max(row_id), 0) + 1").scalar()
    # Sorting range-partitions the rows, so the IDs follow name order without a global window.
    inserts = latest.join(existing_ids, "full_name", "left_anti").orderBy("full_name")
    inserts = materialize(
        inserts.withColumn("row_id", next_id + monotonically_increasing_id())
    )
    unchanged = repos.select(inserts.columns).join(
        latest.select("full_name"), "full_name", "left_anti"
    )
    catalogue = unchanged.unionByName(
        latest.join(existing_ids, "full_name")
    ).unionByName(inserts)
    return with_score(with_derived_features(catalogue, as_of)).select(
        *PROCESSED_COLUMNS
    )


def polled_days(snapshots: DataFrame) -> list[date]:
    """Return the sorted UTC dates on which a valid snapshot was fetched."""
    return sorted(
        day
        for (day,) in clean_snapshots(snapshots)
        .select(utc_date("fetched_at"))
        .distinct()
        .collect()
    )


def daily_kpis(
    listings: DataFrame, snapshots: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute catalogue KPIs as of the end of each UTC ``day``, in a single plan.

    Each version of a repository is valid from its own date until the next version's. Versions are materialized once
    and exploded to one row per day only as input to the aggregations.
    """
    dated_snapshots = clean_snapshots(snapshots).withColumn(
        "since", utc_date("fetched_at")
    )
    feed_versions = _snapshots_to_repos(
        first_per_group(dated_snapshots, ["full_name", "since"], newest_first())
    ).select(*_STATE_COLUMNS, "since")
    versions = feed_versions.unionByName(
        with_topics(with_timestamps(clean_listings(listings))).select(*_STATE_COLUMNS),
        allowMissingColumns=True,
    )
    # Each window partition has at most one row per day.
    valid_until = lead("since").over(
        Window.partitionBy("full_name").orderBy(asc_nulls_first("since"))
    )
    versions = materialize(
        versions.withColumn("until", valid_until).drop("full_name", *_FREE_TEXT_COLUMNS)
    )

    daily_repos = versions.withColumn(
        "day", explode(lit(list(days)).cast("array<date>"))
    )
    daily_repos = daily_repos.filter(
        "(since IS NULL OR since <= day) AND (until IS NULL OR day < until)"
    )
    end_of_day = timestamp_micros((unix_date("day").cast("long") + 1) * MICROS_PER_DAY)
    return marts.kpis_per_group(
        with_score_per_group(with_derived_features(daily_repos, end_of_day), "day"),
        "day",
    )


def _snapshots_to_repos(snapshots: DataFrame) -> DataFrame:
    """Conform cleaned snapshots to the schema and defaults of cleaned listings."""
    filled = snapshots.fillna(0, COUNT_COLUMNS).fillna(False, FLAG_COLUMNS)
    renamed = filled.withColumnsRenamed(
        {"topics": "topics_list", "received_at": "extracted_at"}
    )
    listing_columns = {
        "topics": array_join("topics_list", ","),
        "source_file": lit("feed"),
    }
    return with_topic_count(renamed.withColumns(listing_columns))
