"""Transform jobs: build the processed table from raw listings and refresh its age columns."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row

from repomart.jobs.extract import to_listings, read_raw
from repomart.plans.features import with_ages
from repomart.plans.processing import process_with_audit
from repomart.sources import schemas
from repomart.sources.warehouse import Warehouse

PROCESSED_TABLE = "processed_repos"
REVISED_TABLE = "revised_repos"

logger = logging.getLogger(__name__)


def run_transform(
    warehouse: Warehouse, as_of: datetime, listings_df: DataFrame | None = None
) -> Row:
    """Overwrite the processed table and its CSV export from ``listings_df``, or from the raw table by default.

    Returns the audit counts: rows read, rows dropped per reason and rows retained.
    """
    listings_df = (
        to_listings(read_raw(warehouse)) if listings_df is None else listings_df
    )
    repos_df, audit_df = process_with_audit(listings_df, as_of)
    warehouse.export(PROCESSED_TABLE, warehouse.replace(PROCESSED_TABLE, repos_df))
    counts = audit_df.first()
    logger.info(
        "%s: %s",
        PROCESSED_TABLE,
        ", ".join(f"{name} {count}" for name, count in counts.asDict().items()),
    )
    return counts


def read_processed(warehouse: Warehouse) -> DataFrame:
    """Read the processed table from the warehouse."""
    return warehouse.read(PROCESSED_TABLE, schemas.PROCESSED)


def run_age_refresh(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Recompute the processed table's age columns for a new as-of time, without reading source data or shuffling.

    Returns the refreshed rows with ``went_inactive`` and ``went_stale`` flags.
    """

    def recompute_ages(repos_df: DataFrame) -> DataFrame:
        previous_df = repos_df.selectExpr(
            "*", "is_active AS was_active", "is_stale AS was_stale"
        )
        return with_ages(previous_df, as_of).selectExpr(
            *schemas.PROCESSED_COLUMNS,
            "was_active AND NOT is_active AS went_inactive",
            "is_stale AND NOT was_stale AS went_stale",
        )

    revised_df = rewrite_processed(warehouse, recompute_ages)
    logger.info("%s: now as of %s", PROCESSED_TABLE, as_of)
    return revised_df


def rewrite_processed(
    warehouse: Warehouse, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the processed table, overwrite it and any existing export, and return the revised rows.

    The result is written to a staging table first, because a table cannot be overwritten while it is being read.
    If the overwrite fails, the next run recovers from the staged copy.
    """
    if warehouse.has(REVISED_TABLE) and not warehouse.has(PROCESSED_TABLE):
        logger.warning(
            "%s is incomplete; restoring it from the last revision", PROCESSED_TABLE
        )
        warehouse.replace(
            PROCESSED_TABLE, warehouse.read(REVISED_TABLE, schemas.PROCESSED)
        )
    revised_df = warehouse.replace(REVISED_TABLE, transform(read_processed(warehouse)))
    repos_df = warehouse.replace(
        PROCESSED_TABLE, revised_df.select(*schemas.PROCESSED_COLUMNS)
    )
    if warehouse.has_export(PROCESSED_TABLE):
        warehouse.export(PROCESSED_TABLE, repos_df)
    return revised_df
