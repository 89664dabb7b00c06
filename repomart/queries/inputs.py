"""Shared inputs for the built-in queries: a data directory's listings at each processing stage."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from repomart.jobs.transform import PROCESSED_TABLE
from repomart.plans.cleaning import clean_listings
from repomart.plans.features import enrich
from repomart.plans.processing import process, process_columns, process_top_repos
from repomart.sources.deliveries import Delivery
from repomart.sources.tables import DELIVERIES, LISTINGS
from repomart.sources.warehouse import Warehouse

# The dataset was collected on 2026-03-14. Queries run as of the end of that day, and incremental
# queries start from the data that had arrived by midday. Jobs take their timestamps as arguments.
AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)
MIDDAY = datetime(2026, 3, 14, 12, tzinfo=timezone.utc)


def delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Load all delivered CSV files."""
    return Delivery.of_texts(DELIVERIES.read(spark, data_dir))


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy plan for the cleaned repositories."""
    return clean_listings(LISTINGS.read(spark, data_dir))


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy plan with all processed columns except the score, for single-pass queries."""
    return enrich(load_cleaned(spark, data_dir), AS_OF)


def load_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy plan for the full processed table."""
    return process(LISTINGS.read(spark, data_dir), AS_OF)


def load_top_repos(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Return the processed rows of the top ``n`` repositories by stars."""
    return process_top_repos(LISTINGS.read(spark, data_dir), AS_OF, n)


def materialize_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize the given processed columns, for queries that need the score or multiple passes."""
    return process_columns(LISTINGS.read(spark, data_dir), AS_OF, columns)


def processed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the processed table for downstream jobs."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(PROCESSED_TABLE, load_processed(spark, data_dir))
    return warehouse
