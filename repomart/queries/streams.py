"""Queries that stream an input table into a scratch warehouse and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from repomart.sources.tables import DELIVERIES, LISTINGS, SNAPSHOTS
from repomart.sources.warehouse import Warehouse
from repomart.streaming.history import DailyActivity, TierChanges
from repomart.streaming.latest import DomainKpis, LatestSnapshots, TopicRanking
from repomart.streaming.listings import CleanRepos, FileIngest


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming file's records to the raw table exactly once."""
    return FileIngest(Warehouse.scratch(spark)).catch_up(
        DELIVERIES.stream(spark, data_dir)
    )


def stream_clean_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned repositories from listings that may arrive out of order."""
    return CleanRepos(Warehouse.scratch(spark)).catch_up(
        LISTINGS.stream(spark, data_dir)
    )


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each tracked repository."""
    return LatestSnapshots(Warehouse.scratch(spark)).catch_up(
        SNAPSHOTS.stream(spark, data_dir)
    )


def stream_domain_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per domain from the latest snapshot of each tracked repository."""
    return DomainKpis(Warehouse.scratch(spark)).catch_up(
        SNAPSHOTS.stream(spark, data_dir)
    )


def stream_topics_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent topics across the tracked repositories' latest snapshots."""
    return TopicRanking(Warehouse.scratch(spark)).catch_up(
        SNAPSHOTS.stream(spark, data_dir)
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polled repositories and those with recent pushes, per day and domain."""
    return DailyActivity(Warehouse.scratch(spark)).catch_up(
        SNAPSHOTS.stream(spark, data_dir)
    )


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked repository's upward and downward popularity tier transitions."""
    return TierChanges(Warehouse.scratch(spark)).catch_up(
        SNAPSHOTS.stream(spark, data_dir)
    )
