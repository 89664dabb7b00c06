"""Jobs that apply the live feed to the batch tables."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame

from repomart.jobs.load import LoadResult, run_load
from repomart.jobs.transform import rewrite_processed
from repomart.plans.refresh import daily_kpis, polled_days, upsert_snapshots
from repomart.sources.warehouse import Warehouse

HISTORY_TABLE = "kpi_history"

logger = logging.getLogger(__name__)


def run_live_refresh(
    warehouse: Warehouse, snapshots: DataFrame, as_of: datetime
) -> list[LoadResult]:
    """Upsert the full feed into the processed table and rebuild all 16 tables. Safe to rerun."""
    rewrite_processed(
        warehouse, lambda repos: upsert_snapshots(repos, snapshots, as_of)
    )
    return run_load(warehouse)


def run_backfill(
    warehouse: Warehouse,
    listings: DataFrame,
    snapshots: DataFrame,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Overwrite the KPI partitions for the given days (all polled days by default) and return the full history."""
    backfill_days = [
        day for day in polled_days(snapshots) if days is None or day in days
    ]
    history = warehouse.replace_partitions(
        HISTORY_TABLE, daily_kpis(listings, snapshots, backfill_days), "day"
    )
    logger.info("%s: %d days written", HISTORY_TABLE, len(backfill_days))
    return history
