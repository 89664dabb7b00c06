"""Reporting jobs over the stored tables: EDA, data quality, dashboard model validation and the results page."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from repomart.jobs.load import OUTPUTS
from repomart.jobs.parallel import parallel_map
from repomart.jobs.transform import read_processed
from repomart.plans import exploration, site
from repomart.plans.figures import FIGURES, POINT_SCHEMA, pre_aggregate_for_figures
from repomart.plans.quality import quality_report
from repomart.plans.star_model import RELATIONSHIPS, check_relationships
from repomart.sources.storage import materialize
from repomart.sources.warehouse import Warehouse

DASHBOARD_TABLES = [name for name in OUTPUTS if not name.startswith("int_")]

# Results page table name -> (builder, input marts, export sort columns).
_SITE_TABLES = {
    "site_summary_data": (
        site.summary,
        ("mart_kpis", "mart_language", "mart_creation_trend", "mart_topics_frequency"),
        ("section", "position"),
    ),
    "site_domain_leaderboard": (
        site.domain_leaderboard,
        ("mart_domain", "mart_activity_by_domain"),
        ("stars_rank",),
    ),
    "site_top_repos_card": (site.top_repos_card, ("mart_top_repos",), ("rank",)),
}
SITE_MARTS = [mart for _, marts, _ in _SITE_TABLES.values() for mart in marts]

logger = logging.getLogger(__name__)


class DataQualityError(Exception):
    """Raised when rows in the processed table violate data quality rules."""


class ModelIntegrityError(Exception):
    """Raised when duplicate keys in a mart break the dashboard's many-to-one relationship from the detail table."""


def run_exploration(warehouse: Warehouse) -> DataFrame:
    """Write one table per figure, write and log the EDA summaries, and return the data points of all figures."""
    repos_df = read_processed(warehouse)
    aggregated_df = materialize(pre_aggregate_for_figures(repos_df))
    figures = {
        f"figure_{figure.number}_{figure.title}": partial(
            figure.points, sums=aggregated_df
        )
        for figure in FIGURES
    }
    summaries = {
        "eda_overview": exploration.overview,
        "eda_null_counts": exploration.null_counts,
        "eda_insights": exploration.insights,
    }
    builders = {**figures, **summaries}

    def write_table(name: str) -> None:
        df = warehouse.replace(name, builders[name](repos_df))
        if name in summaries:
            logger.info("%s: %s", name, [row.asDict() for row in df.collect()])

    parallel_map(warehouse.spark, write_table, builders)
    return warehouse.spark.read.schema(POINT_SCHEMA).parquet(
        *map(warehouse.table_path, figures)
    )


def run_quality_check(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Validate the processed table and write the report. Violations drop no rows and raise only in strict mode."""
    report_df = warehouse.replace(
        "quality_report", quality_report(read_processed(warehouse))
    )
    failed_checks = report_df.filter("NOT passed").collect()
    for check in failed_checks:
        logger.warning(
            "%d of %d rows break the rule %s",
            check.violations,
            check.rows_checked,
            check.rule,
        )
    if failed_checks and strict:
        raise DataQualityError(
            f"Broken rules: {', '.join(sorted(check.rule for check in failed_checks))}."
        )
    return report_df


def run_model_check(warehouse: Warehouse) -> DataFrame:
    """Load the CSV exports with their table schemas, as the dashboard does, and validate its six relationships."""
    detail_columns = [
        "stars",
        *(key for relationship in RELATIONSHIPS for key in relationship.keys),
    ]

    def load_export(name: str) -> DataFrame:
        df = warehouse.read_export(name)
        return materialize(df.select(detail_columns) if name == "stg_repos" else df)

    tables = dict(
        zip(
            DASHBOARD_TABLES,
            parallel_map(warehouse.spark, load_export, DASHBOARD_TABLES),
        )
    )
    report_df = warehouse.replace(
        "model_relationships", check_relationships(tables["stg_repos"], tables)
    )
    checks = report_df.collect()
    for check in checks:
        logger.info(
            "%s: %d of %d detail rows matched",
            check.mart,
            check.matched_rows,
            check.detail_rows,
        )
    marts_with_duplicates = [check.mart for check in checks if check.repeated_keys]
    if marts_with_duplicates:
        raise ModelIntegrityError(
            f"Keys repeat in {', '.join(sorted(marts_with_duplicates))}."
        )
    return report_df.drop("repeated_keys")


def run_site(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write and export the three results page tables from the stored marts, and return them by name."""

    def write_table(name: str) -> DataFrame:
        builder, marts, sort_columns = _SITE_TABLES[name]
        df = warehouse.replace(name, builder(*map(warehouse.read, marts)))
        warehouse.export(name, df, sort_columns)
        return df

    return dict(
        zip(_SITE_TABLES, parallel_map(warehouse.spark, write_table, _SITE_TABLES))
    )
