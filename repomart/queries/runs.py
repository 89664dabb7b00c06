"""Queries that run a batch job in a scratch warehouse and return its output."""

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from repomart.functions.times import timestamp_literal
from repomart.jobs import reports
from repomart.jobs.dashboard import run_dashboard
from repomart.jobs.elt import run_elt
from repomart.jobs.extract import read_raw, run_extract
from repomart.jobs.incremental import CurrentRepos, FirstListings, refresh_totals
from repomart.jobs.load import LOAD_RESULT_SCHEMA, OUTPUTS, run_load, write_tables
from repomart.jobs.publish import read_published_fields, run_publish
from repomart.jobs.refresh import run_backfill, run_live_refresh
from repomart.jobs.transform import (
    PROCESSED_TABLE,
    read_processed,
    run_age_refresh,
    run_transform,
)
from repomart.queries.inputs import (
    AS_OF,
    MIDDAY,
    load_cleaned,
    delivery,
    load_processed,
    processed_warehouse,
)
from repomart.sources.csv_exchange import import_csv_as_text
from repomart.sources.deliveries import Delivery
from repomart.sources.literals import literal_table
from repomart.sources.tables import DELIVERIES, LISTINGS, SNAPSHOTS, VIEWS
from repomart.sources.warehouse import Warehouse

NEXT_MONTH = datetime(2026, 4, 1, tzinfo=timezone.utc)


def extract_raw_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on all delivered files and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    run_extract(warehouse, delivery(spark, data_dir), AS_OF)
    return read_raw(warehouse)


def transform_processed_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job to clean and enrich the listings, and return the processed table."""
    warehouse = Warehouse.scratch(spark)
    run_transform(warehouse, AS_OF, LISTINGS.read(spark, data_dir))
    return read_processed(warehouse)


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return the row count and control total of each output table."""
    return literal_table(
        spark, run_load(processed_warehouse(spark, data_dir)), LOAD_RESULT_SCHEMA
    )


def elt_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ELT pipeline, from delivered files to marts, and return its row counts and KPIs."""
    warehouse = Warehouse.scratch(spark)
    report = run_elt(warehouse, partial(delivery, spark, data_dir), AS_OF)
    return warehouse.read("mart_kpis").selectExpr(
        f"{report.raw_rows}L AS raw_rows",
        f"{read_processed(warehouse).count()}L AS processed_rows",
        f"{len(report.tables)}L AS tables_written",
        "*",
    )


def elt_refresh_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-table load results for the midday run and for the evening full refresh that overwrites it."""
    warehouse = Warehouse.scratch(spark)
    all_files = DELIVERIES.read(spark, data_dir)
    run_inputs = (
        all_files.filter(col("landed_at") < timestamp_literal(MIDDAY)),
        all_files,
    )
    load_results = [
        (run_no, *result)
        for run_no, files in enumerate(run_inputs, 1)
        for result in run_elt(
            warehouse, partial(Delivery.of_texts, files), AS_OF
        ).tables
    ]
    return literal_table(spark, load_results, f"run_no int, {LOAD_RESULT_SCHEMA}").drop(
        "layer"
    )


def elt_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables from the live feed as of ``NEXT_MONTH`` and return the staging table."""
    warehouse = processed_warehouse(spark, data_dir)
    run_live_refresh(warehouse, SNAPSHOTS.read(spark, data_dir), NEXT_MONTH)
    return warehouse.read("stg_repos")


def elt_backfill_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the KPI history, with one row per day on which repositories were polled."""
    return run_backfill(
        Warehouse.scratch(spark),
        LISTINGS.read(spark, data_dir),
        SNAPSHOTS.read(spark, data_dir),
    )


def publish_mart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the intermediate tables and marts as CSV files and read back every field."""
    warehouse = processed_warehouse(spark, data_dir)
    publish_dir = f"{warehouse.root}/published"
    write_tables(warehouse, OUTPUTS)
    run_publish(warehouse, publish_dir)
    return read_published_fields(warehouse, publish_dir)


def bi_visuals_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-view year-over-year, running total, scatter and drill-down tables and return their union."""
    warehouse = processed_warehouse(spark, data_dir)
    tables = {
        visual: f"bi_{visual}_by_view"
        for visual in ("yoy", "cumulative", "scatter", "drilldown")
    }
    run_dashboard(warehouse, VIEWS.read(spark, data_dir), tables.values())
    visuals = (
        warehouse.read(name).withColumn("visual", lit(visual))
        for visual, name in tables.items()
    )
    columns = [
        "view_id",
        "visual",
        "created_year",
        "created_quarter",
        "label",
        "stars",
        "forks",
        "depth",
        "domain",
        "primary_language",
        "full_name",
        "nb_repos",
        "prev_repos",
        "yoy_pct",
        "cumulative_repos",
        "total_stars",
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), visuals
    ).select(columns)


def export_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed table to CSV and read back string, array, timestamp, numeric and flag columns as text."""
    warehouse = Warehouse.scratch(spark)
    repos = load_processed(spark, data_dir)
    warehouse.export(PROCESSED_TABLE, repos)
    columns = [
        "row_id",
        "full_name",
        "description",
        "license",
        "topics_list",
        "created_at",
        "pushed_at",
        "stars",
        "has_wiki",
        "is_active",
    ]
    return import_csv_as_text(
        spark, warehouse.export_path(PROCESSED_TABLE), repos.columns
    ).select(columns)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the data points it writes for all nine charts."""
    return reports.run_exploration(processed_warehouse(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the stored processed table that violate each data quality rule."""
    return reports.run_quality_check(processed_warehouse(spark, data_dir))


def bi_import_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of the dashboard's six relationships after a CSV round trip of its tables."""
    warehouse = processed_warehouse(spark, data_dir)
    run_load(warehouse, reports.DASHBOARD_TABLES)
    return reports.run_model_check(warehouse)


def site_summary_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the site job and return the results page's KPIs, languages, creation years and topics."""
    warehouse = processed_warehouse(spark, data_dir)
    write_tables(warehouse, reports.SITE_MARTS)
    return reports.run_site(warehouse)["site_summary_data"]


def merge_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the morning and then the afternoon extracts into the first-listings table and return it."""
    listings = LISTINGS.read(spark, data_dir)
    is_before_midday = col("extracted_at") < timestamp_literal(MIDDAY)
    table = FirstListings(Warehouse.scratch(spark))
    table.merge(listings.filter(is_before_midday))
    table.merge(listings.filter(~is_before_midday))
    return table.read().select("full_name", "row_id", "domain", "stars", "action")


def upsert_repo_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed snapshots into the current repositories table and return it."""
    repos = CurrentRepos(Warehouse.scratch(spark))
    repos.add_cleaned(load_cleaned(spark, data_dir))
    repos.upsert(SNAPSHOTS.read(spark, data_dir))
    columns = [
        "full_name",
        "domain",
        "primary_language",
        "license",
        "stars",
        "forks",
        "open_issues",
        "snapshot_id",
        "action",
    ]
    return repos.read().select(columns)


def refresh_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-domain totals before and after applying the live feed's updates, domain changes and inserts."""
    repos = CurrentRepos(Warehouse.scratch(spark))
    repos.add_cleaned(load_cleaned(spark, data_dir))
    refresh_totals(repos)
    repos.upsert(SNAPSHOTS.read(spark, data_dir))
    return refresh_totals(repos)


def reage_processed_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the age columns as of ``NEXT_MONTH`` and flag repositories that became inactive or stale."""
    columns = [
        "full_name",
        "age_days",
        "age_years",
        "days_since_update",
        "days_since_push",
        "stars_per_day",
        "forks_per_day",
        "is_active",
        "is_recently_updated",
        "is_stale",
        "went_inactive",
        "went_stale",
    ]
    return run_age_refresh(processed_warehouse(spark, data_dir), NEXT_MONTH).select(
        columns
    )
