"""Incremental jobs that merge new listings or snapshots into existing tables without a full rebuild."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, lit, when

from repomart.operators.ranking import first_per_group
from repomart.plans.cleaning import first_listings
from repomart.plans.features import with_timestamps, with_topics
from repomart.plans.feed import (
    clean_snapshots,
    domain_movements,
    latest_per_repo,
    newest_first,
)
from repomart.plans.measures import share_of_total, summarize
from repomart.sources import schemas
from repomart.sources.merge_table import MergeTable
from repomart.sources.storage import materialize
from repomart.sources.warehouse import Warehouse

TOTALS_TABLE = "domain_totals"

logger = logging.getLogger(__name__)


class _KeyedMergeTable:
    """A table deduplicated on ``full_name``, keeping the first row in the given sort order across all merges.

    Each row records the merge version that wrote it and whether its key already existed.
    """

    # The ``action`` labels for rows that the latest merge left unchanged or replaced, respectively.
    untouched: str
    changed: str

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, order: list[Column]
    ):
        self.name = name
        self.table = MergeTable(
            warehouse,
            name,
            f"{schema}, merged_in int, was_known boolean",
            ["full_name"],
            lambda df: first_per_group(df, ["full_name"], order),
            sorted_by=["full_name"],
        )

    def read(self) -> DataFrame:
        """Return the current rows with an ``action`` column describing the effect of the latest merge."""
        version = self.table.version()
        action = (
            when(col("merged_in") < version, self.untouched)
            .when(col("was_known"), self.changed)
            .otherwise("inserted")
        )
        return (
            self.table.read(version)
            .withColumn("action", action)
            .drop("merged_in", "was_known")
        )

    def _merge(self, deduplicated_df: DataFrame) -> None:
        current_version = self.table.version()
        updates = deduplicated_df.withColumn("merged_in", lit(current_version + 1))
        if current_version:
            updates = materialize(updates)
            existing_keys = self.table.lookup(updates, current_version).selectExpr(
                "full_name", "true AS was_known"
            )
            updates = updates.join(existing_keys, "full_name", "left").fillna(
                {"was_known": False}
            )
        else:
            updates = updates.withColumn("was_known", lit(False))
        self.table.merge(updates, current_version + 1, is_combined=True)
        logger.info("%s: now at version %d", self.table.name, current_version + 1)


class FirstListings(_KeyedMergeTable):
    """The first listing per ``full_name``, in source order, across all merged extracts."""

    untouched = "kept"
    changed = "replaced"

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            "first_listings",
            schemas.LISTINGS,
            [asc("row_id"), asc("merged_in")],
        )

    def merge(self, listings: DataFrame) -> None:
        """Insert new keys, and replace an existing listing only if the new ``row_id`` is lower. Safe to rerun."""
        self._merge(first_listings(listings.filter("full_name IS NOT NULL")))


class CurrentRepos(_KeyedMergeTable):
    """The latest cleaned state of each repository from the live feed."""

    untouched = "unchanged"
    changed = "updated"

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            "current_repos",
            schemas.SNAPSHOTS,
            [*newest_first(), desc("merged_in")],
        )

    def add_cleaned(self, repos: DataFrame) -> None:
        """Merge cleaned listings. Their ``fetched_at`` is null, so they rank as older than any snapshot."""
        typed_df = with_topics(with_timestamps(repos)).withColumn(
            "topics", col("topics_list")
        )
        null_cols = (
            "bigint(NULL) AS snapshot_id",
            "timestamp(NULL) AS fetched_at",
            "timestamp(NULL) AS received_at",
        )
        self._merge(typed_df.selectExpr(*null_cols, *schemas.SOURCE_COLUMNS))

    def upsert(self, snapshots: DataFrame) -> None:
        """Upsert the latest valid snapshot of each repository. Never deletes rows. Safe to rerun."""
        self._merge(latest_per_repo(clean_snapshots(snapshots)).drop("is_active"))


def refresh_totals(repos: CurrentRepos) -> DataFrame:
    """Incrementally update the per-domain totals using only the repositories affected by the latest merge.

    Returns each domain's totals before and after, and how many repositories moved in, moved out or were inserted.
    """
    table = repos.table
    version = table.version()
    updates = table.uncombined(version).filter(f"merged_in = {version}")
    domain_deltas = domain_movements(*table.before_and_after(updates, version))
    totals = (
        _get_totals_at_version(table, version - 1)
        .toDF("domain", "repos_before", "stars_before")
        .join(domain_deltas, "domain", "full")
        .fillna(0)
        .selectExpr(
            "domain",
            "repos_before",
            "stars_before",
            "repos_before + nb_repos AS repos_after",
            "stars_before + total_stars AS stars_after",
            "moved_in",
            "moved_out",
            "inserted",
        )
        .filter("repos_before > 0 OR repos_after > 0")
        .withColumns(
            {"stars_share_pct": share_of_total("stars_after"), "version": lit(version)}
        )
    )
    return table.warehouse.replace(TOTALS_TABLE, materialize(totals)).drop("version")


def _get_totals_at_version(table: MergeTable, version: int) -> DataFrame:
    """Return the stored totals for ``version``, or recompute them after a missed, failed or repeated refresh."""
    if table.warehouse.has(TOTALS_TABLE):
        stored_totals = table.warehouse.read(TOTALS_TABLE).filter(
            f"version = {version}"
        )
        if not stored_totals.isEmpty():
            return stored_totals.select("domain", "repos_after", "stars_after")
    return summarize(table.read(version), ["domain"], ["nb_repos", "total_stars"])
