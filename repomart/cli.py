"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 if a step fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from repomart.jobs import reports
from repomart.jobs.dashboard import VISUALS, run_dashboard
from repomart.jobs.elt import StepFailedError, run_elt, step
from repomart.jobs.extract import run_extract
from repomart.jobs.incremental import CurrentRepos, FirstListings, refresh_totals
from repomart.jobs.load import OUTPUTS, run_load
from repomart.jobs.publish import run_publish
from repomart.jobs.refresh import run_backfill, run_live_refresh
from repomart.jobs.transform import run_age_refresh, run_transform
from repomart.plans.cleaning import clean_listings
from repomart.plans.views import single_view
from repomart.queries.catalogue import all_queries
from repomart.session import build_session
from repomart.sources.csv_files import read_csv_files
from repomart.sources.deliveries import Delivery
from repomart.sources.storage import glob_paths
from repomart.sources.tables import DELIVERIES, LISTINGS, SNAPSHOTS, VIEWS
from repomart.sources.warehouse import Warehouse
from repomart.streaming.history import DailyActivity, TierChanges
from repomart.streaming.latest import DomainKpis, LatestSnapshots, TopicRanking
from repomart.streaming.listings import CleanRepos, CsvIngest, FileIngest
from repomart.streaming.live_table import await_all

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

# Maps each streaming job name to its class and the stream reader for its source directory.
STREAMING_JOBS = {
    "ingest-csv": (CsvIngest, CsvIngest.landing_files),
    "ingest-files": (FileIngest, DELIVERIES.stream_path),
    "clean-repos": (CleanRepos, LISTINGS.stream_path),
    "latest-snapshots": (LatestSnapshots, SNAPSHOTS.stream_path),
    "domain-kpis": (DomainKpis, SNAPSHOTS.stream_path),
    "topics": (TopicRanking, SNAPSHOTS.stream_path),
    "daily-activity": (DailyActivity, SNAPSHOTS.stream_path),
    "tier-changes": (TierChanges, SNAPSHOTS.stream_path),
}

# Merge-on-read tables: stored as multiple parts that must be combined at read time.
MERGED_TABLES = (
    FirstListings,
    CurrentRepos,
    CleanRepos,
    LatestSnapshots,
    DomainKpis,
    TopicRanking,
    DailyActivity,
    TierChanges,
)

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    _configure_logging(arguments.log_file)
    try:
        with step(arguments.command):
            arguments.handler(build_session(f"repomart {arguments.command}"), arguments)
    except StepFailedError as error:
        logger.error("Stopped at %s.", error.step, exc_info=error.__cause__)
        return 1
    return 0


def _handle_run(spark: SparkSession, arguments: Arguments) -> None:
    run_elt(
        _get_warehouse(spark, arguments),
        lambda: _read_delivery(spark, arguments),
        arguments.as_of,
    )


def _handle_extract(spark: SparkSession, arguments: Arguments) -> None:
    run_extract(
        _get_warehouse(spark, arguments),
        _read_delivery(spark, arguments),
        arguments.as_of,
    )


def _handle_transform(spark: SparkSession, arguments: Arguments) -> None:
    listings = (
        LISTINGS.read_path(spark, arguments.listings) if arguments.listings else None
    )
    run_transform(_get_warehouse(spark, arguments), arguments.as_of, listings)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    run_load(_get_warehouse(spark, arguments), dict.fromkeys(arguments.tables))


def _handle_explore(spark: SparkSession, arguments: Arguments) -> None:
    reports.run_exploration(_get_warehouse(spark, arguments))


def _handle_check_quality(spark: SparkSession, arguments: Arguments) -> None:
    reports.run_quality_check(_get_warehouse(spark, arguments), arguments.strict)


def _handle_check_model(spark: SparkSession, arguments: Arguments) -> None:
    reports.run_model_check(_get_warehouse(spark, arguments))


def _handle_dashboard(spark: SparkSession, arguments: Arguments) -> None:
    views = (
        VIEWS.read_path(spark, arguments.views)
        if arguments.views
        else single_view(spark)
    )
    run_dashboard(
        _get_warehouse(spark, arguments), views, dict.fromkeys(arguments.tables)
    )


def _handle_site(spark: SparkSession, arguments: Arguments) -> None:
    reports.run_site(_get_warehouse(spark, arguments))


def _handle_reage(spark: SparkSession, arguments: Arguments) -> None:
    run_age_refresh(_get_warehouse(spark, arguments), arguments.as_of)


def _handle_publish(spark: SparkSession, arguments: Arguments) -> None:
    run_publish(_get_warehouse(spark, arguments), arguments.to.rstrip("/"))


def _handle_refresh(spark: SparkSession, arguments: Arguments) -> None:
    run_live_refresh(
        _get_warehouse(spark, arguments),
        SNAPSHOTS.read_path(spark, arguments.snapshots),
        arguments.as_of,
    )


def _handle_backfill(spark: SparkSession, arguments: Arguments) -> None:
    inputs = LISTINGS.read_path(spark, arguments.listings), SNAPSHOTS.read_path(
        spark, arguments.snapshots
    )
    run_backfill(_get_warehouse(spark, arguments), *inputs, arguments.days)


def _handle_merge_listings(spark: SparkSession, arguments: Arguments) -> None:
    FirstListings(_get_warehouse(spark, arguments)).merge(
        LISTINGS.read_path(spark, arguments.listings)
    )


def _handle_upsert(spark: SparkSession, arguments: Arguments) -> None:
    repos = CurrentRepos(_get_warehouse(spark, arguments))
    if arguments.listings:
        repos.add_cleaned(clean_listings(LISTINGS.read_path(spark, arguments.listings)))
    else:
        repos.upsert(SNAPSHOTS.read_path(spark, arguments.snapshots))
    refresh_totals(repos)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    job_cls, read_stream = STREAMING_JOBS[arguments.job]
    stream_df = read_stream(spark, arguments.source, arguments.files_per_batch)
    await_all(
        job_cls(_get_warehouse(spark, arguments)).start(stream_df, arguments.every)
    )


def _handle_query(spark: SparkSession, arguments: Arguments) -> None:
    _write_or_show(all_queries()[arguments.name](spark, arguments.data), arguments)


def _handle_sql(spark: SparkSession, arguments: Arguments) -> None:
    warehouse = _get_warehouse(spark, arguments)
    warehouse.create_views()
    for table in (table_cls(warehouse) for table_cls in MERGED_TABLES):
        if glob_paths(spark, warehouse.table_path(f"{table.name}*")):
            table.read().createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _get_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse(spark, arguments.warehouse.rstrip("/"), arguments.source_headers)


def _read_delivery(spark: SparkSession, arguments: Arguments) -> Delivery:
    if arguments.csv:
        return read_csv_files(spark, arguments.csv)
    return Delivery.of_texts(DELIVERIES.read_path(spark, arguments.deliveries))


def _configure_logging(log_file: str | None) -> None:
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file, encoding="utf-8")] if log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("repomart").setLevel(logging.INFO)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="repomart", description="Analytics for catalogues of code repositories."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    warehouse_opts, as_of_opts, source_opts, output_opts = _build_parent_parsers()

    def add_command(
        name: str, handler: Handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.add_argument(
            "--log-file", help="also append the log to this local file"
        )
        command.set_defaults(handler=handler)
        return command

    add_command(
        "run",
        _handle_run,
        "extract, transform and load, in order",
        warehouse_opts,
        as_of_opts,
        source_opts,
    )
    add_command(
        "extract",
        _handle_extract,
        "load delivered CSV files into the raw table",
        warehouse_opts,
        as_of_opts,
        source_opts,
    )
    transform = add_command(
        "transform",
        _handle_transform,
        "clean and enrich the raw table into the processed table",
        warehouse_opts,
        as_of_opts,
    )
    transform.add_argument(
        "--listings",
        help="a Parquet table of raw listings to read instead of the raw table",
    )
    load = add_command(
        "load",
        _load,
        "build the staging table, the intermediate tables and the marts",
        warehouse_opts,
    )
    _add_tables_argument(load, list(OUTPUTS))

    add_command(
        "explore",
        _handle_explore,
        "write the data of the exploratory figures, and log the insights",
        warehouse_opts,
    )
    quality = add_command(
        "check-quality",
        _handle_check_quality,
        "count the rows that break each data-quality rule",
        warehouse_opts,
    )
    quality.add_argument(
        "--strict", action="store_true", help="fail if any rule is broken"
    )
    add_command(
        "check-model",
        _handle_check_model,
        "import the CSV exports and check the dashboard's relationships",
        warehouse_opts,
    )
    dashboard = add_command(
        "dashboard",
        _handle_dashboard,
        "write the data behind the dashboard's visuals",
        warehouse_opts,
    )
    dashboard.add_argument(
        "--views",
        help="a Parquet table of saved views (default: one view without filters)",
    )
    _add_tables_argument(dashboard, VISUALS)
    add_command(
        "site", _handle_site, "write the data of the public result page", warehouse_opts
    )
    publish = add_command(
        "publish",
        _handle_publish,
        "write the loaded tables as CSV under names that never change",
        warehouse_opts,
    )
    publish.add_argument(
        "--to", required=True, help="the folder that the dashboard imports from"
    )

    refresh = add_command(
        "refresh",
        _handle_refresh,
        "carry the live feed into the processed table and all marts",
        warehouse_opts,
        as_of_opts,
    )
    backfill = add_command(
        "backfill",
        _handle_backfill,
        "compute the headline figures as they stood on each day",
        warehouse_opts,
    )
    backfill.add_argument(
        "--listings",
        required=True,
        help="a Parquet table of raw listings to start from",
    )
    backfill.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="only these days (default: all)",
    )
    for command in (refresh, backfill):
        command.add_argument(
            "--snapshots",
            required=True,
            help="a Parquet table with the whole live feed",
        )
    add_command(
        "reage",
        _handle_reage,
        "move the processed table to another as-of time",
        warehouse_opts,
        as_of_opts,
    )
    merge = add_command(
        "merge-listings",
        _handle_merge_listings,
        "merge new listings into the stored first listings",
        warehouse_opts,
    )
    merge.add_argument(
        "--listings", required=True, help="a Parquet table of raw listings"
    )
    upsert = add_command(
        "upsert",
        _handle_upsert,
        "update the current repositories and their totals per domain",
        warehouse_opts,
    )
    source_group = upsert.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--listings", help="a Parquet table of raw listings to start from"
    )
    source_group.add_argument(
        "--snapshots", help="a Parquet table of snapshots from the live feed"
    )

    stream = add_command(
        "stream", _stream, "keep a table current while files arrive", warehouse_opts
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--source", required=True, help="the folder in which the files arrive"
    )
    stream.add_argument(
        "--every",
        help="an interval like '1 minute' (default: take in what has arrived, then stop)",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="limit batches by number of files instead of by size",
    )

    query = add_command(
        "query", _handle_query, "run one ready-made query on a data folder", output_opts
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--data", required=True, help="the folder with the input tables")
    sql = add_command(
        "sql",
        _handle_sql,
        "run a Spark SQL statement on the stored tables",
        warehouse_opts,
        output_opts,
    )
    sql.add_argument("statement")
    return parser


def _add_tables_argument(
    command: argparse.ArgumentParser, table_names: Sequence[str]
) -> None:
    help_text = "write only some of %(choices)s"
    command.add_argument(
        "--tables",
        nargs="+",
        choices=table_names,
        default=table_names,
        metavar="NAME",
        help=help_text,
    )


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    warehouse_opts, as_of_opts, source_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_opts.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds the tables and exports",
    )
    warehouse_opts.add_argument(
        "--source-headers",
        action="store_true",
        help="name columns in CSV exports as the delivered files do",
    )
    as_of_opts.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time that ages are counted to, in ISO 8601 and by default in UTC (default: now)",
    )
    source_group = source_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", help="a CSV file, a folder of them or a pattern")
    source_group.add_argument(
        "--deliveries", help="a Parquet table with one row per delivered file"
    )
    output_opts.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    output_opts.add_argument(
        "--show", type=int, default=50, help="the number of rows to show (default: 50)"
    )
    return warehouse_opts, as_of_opts, source_opts, output_opts
