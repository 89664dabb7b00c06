"""End-to-end tests for the batch jobs: CLI runs on CSV input, including failures and restarts."""

import csv
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from repomart.cli import main
from repomart.jobs.dashboard import VISUALS
from repomart.jobs.elt import StepFailedError, run_elt
from repomart.jobs.extract import to_listings
from repomart.jobs.load import OUTPUTS
from repomart.jobs.transform import read_processed, run_age_refresh, run_transform
from repomart.plans.processing import process
from repomart.queries import sql
from repomart.sources.csv_files import read_csv_files
from repomart.sources.literals import literal_table
from repomart.sources.tables import LISTINGS, VIEWS
from repomart.sources.warehouse import MissingTableError, Warehouse
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.samples import (
    AS_OF,
    add_parquet_file,
    awkward_files,
    awkward_listings,
    csv_text,
    create_df,
    listing,
)

AS_OF_ARGS = ("--as-of", AS_OF.isoformat())


def run_command(warehouse: Warehouse, command: str, *options) -> int:
    return main([command, "--warehouse", warehouse.root, *map(str, options)])


def read_exported_rows(warehouse: Warehouse, name: str) -> list[dict]:
    rows = []
    for path in sorted(Path(warehouse.export_path(name)).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def make_failing_warehouse(failing_table: str, warehouse: Warehouse) -> Warehouse:
    """Return a warehouse at the same root whose Spark tasks fail when writing ``failing_table``."""

    class FailingWarehouse(Warehouse):
        def replace(self, name, df):
            failing_df = df.withColumn(
                "outage", raise_error("made-up outage").cast("int")
            )
            return super().replace(name, failing_df if name == failing_table else df)

    return FailingWarehouse(warehouse.spark, warehouse.root)


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("csv")
    for file in awkward_files():
        (folder / file["file_name"]).write_bytes(file["csv_text"].encode())
    return folder


@pytest.fixture(scope="module")
def finished(spark, csv_folder, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by a successful pipeline run on the edge-case CSV files."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    assert run_command(warehouse, "run", "--csv", csv_folder, *AS_OF_ARGS) == 0
    return warehouse


def assert_tables_match_sql(warehouse: Warehouse, table_names, data_dir: str) -> None:
    for name in table_names:
        assert_same_table(
            warehouse.read(name),
            run_sql(sql.statement(name, listings="delivered_listings"), data_dir),
        )


def test_run_writes_and_exports_all_tables(finished, awkward_dir):
    assert_tables_match_sql(
        finished, OUTPUTS.keys() - {"mart_domain_language_matrix"}, awkward_dir
    )
    for name in ["processed_repos", *OUTPUTS]:
        assert (
            len(read_exported_rows(finished, name))
            == pq.read_table(finished.table_path(name)).num_rows
            > 0
        )


def test_rejected_files_and_records_are_quarantined(finished):
    assert sorted_rows(
        finished.read("refused_deliveries").select("file_name", "record_no", "reason")
    ) == [
        ("004.csv", 92, "too_many_fields"),
        ("004.csv", 93, "too_many_fields"),
        ("007.csv", None, "empty"),
        ("008.csv", None, "bad_header"),
        ("009.csv", None, "bad_header"),
    ]


def test_exports_are_sorted(finished):
    stars = [
        int(row["total_stars"]) for row in read_exported_rows(finished, "mart_domain")
    ]
    ranks = [int(row["rank"]) for row in read_exported_rows(finished, "mart_top_repos")]
    assert stars == sorted(stars, reverse=True) and ranks == list(
        range(1, len(ranks) + 1)
    )


def test_matrix_handles_blank_special_and_colliding_column_names(spark, warehouse):
    languages = ["", "Quill", "T++", "a.b", "domain", "quill", 'x`y"z', "Élan"]
    listings_df = create_df(
        spark,
        [listing(i, primary_language=language) for i, language in enumerate(languages)],
    )
    warehouse.replace("processed_repos", process(listings_df, AS_OF))
    assert (
        run_command(warehouse, "load", "--tables", "mart_domain_language_matrix") == 0
    )
    [row] = read_exported_rows(warehouse, "mart_domain_language_matrix")
    assert list(row) == [
        "domain",
        "(blank)",
        "Quill",
        "T++",
        "a.b",
        "domain (2)",
        "quill (2)",
        'x`y"z',
        "Élan",
    ]


def test_pivoted_matrix_contains_all_cells(finished, awkward_dir):
    matrix_df = finished.read("mart_domain_language_matrix")
    expected_cells = run_sql(
        sql.statement("mart_domain_language_matrix", listings="delivered_listings"),
        awkward_dir,
    )
    actual = {
        (row[0], col_idx): row[col_idx]
        for row in sorted_rows(matrix_df)
        for col_idx in range(1, len(row))
    }
    assert actual == {
        (domain, col_idx): stars
        for domain, _, col_idx, stars in sorted_rows(expected_cells)
    }


def test_dashboard_and_site_build_from_warehouse_tables(finished, awkward_dir):
    assert (
        run_command(finished, "dashboard", "--views", VIEWS.path_in(awkward_dir))
        == run_command(finished, "site")
        == 0
    )
    site_tables = [
        "site_summary_data",
        "site_domain_leaderboard",
        "site_top_repos_card",
    ]
    assert all(read_exported_rows(finished, name) for name in [*VISUALS, *site_tables])
    assert_tables_match_sql(
        finished, [*sql.names().intersection(VISUALS), *site_tables], awkward_dir
    )


def test_dashboard_is_unfiltered_without_saved_views(finished):
    assert run_command(finished, "dashboard", "--tables", "bi_slice_repos") == 0
    assert finished.read("bi_slice_repos").count() == read_processed(finished).count()


def test_explore_writes_nine_figures_and_logs_insights(finished, caplog):
    assert run_command(finished, "explore") == 0
    assert len(list(Path(finished.root).glob("tables/figure_*"))) == 9
    assert all(
        name in caplog.text
        for name in ("eda_overview", "eda_null_counts", "top_repo_stars")
    )


def test_sql_command_queries_warehouse_tables_by_name(finished, capsys):
    statement = "SELECT sum(nb_repos) = (SELECT count(*) FROM stg_repos) AS agree FROM mart_domain"
    assert run_command(finished, "sql", statement) == 0
    assert "|true " in capsys.readouterr().out


def test_quality_violations_fail_only_in_strict_mode(finished, caplog):
    assert run_command(finished, "check-quality") == 0
    assert "break the rule star_tier_filled" in caplog.text
    assert run_command(finished, "check-quality", "--strict") == 1


def test_model_check_fails_on_duplicate_keys_in_exported_mart(finished, caplog):
    tiers_df = finished.read("mart_star_tier")
    finished.export("mart_star_tier", tiers_df.union(tiers_df))
    exit_code = run_command(finished, "check-model")
    finished.export("mart_star_tier", tiers_df, OUTPUTS["mart_star_tier"].order)
    assert exit_code == 1 and "Keys repeat in mart_star_tier." in caplog.text
    assert run_command(finished, "check-model") == 0


def test_failed_load_recovers_without_rerunning_upstream_steps(
    spark, warehouse, finished, csv_folder
):
    with pytest.raises(StepFailedError, match="load"):
        run_elt(
            make_failing_warehouse("mart_domain", warehouse),
            lambda: read_csv_files(spark, str(csv_folder)),
            AS_OF,
        )
    assert warehouse.has("stg_repos")
    with pytest.raises(MissingTableError):
        warehouse.read("mart_domain")
    files_before_retry = read_processed(warehouse).inputFiles()

    assert run_command(warehouse, "load") == 0

    assert read_processed(warehouse).inputFiles() == files_before_retry
    for name in OUTPUTS:
        assert sorted_rows(pq.read_table(warehouse.table_path(name))) == sorted_rows(
            pq.read_table(finished.table_path(name))
        )
        assert sorted(map(str, read_exported_rows(warehouse, name))) == sorted(
            map(str, read_exported_rows(finished, name))
        )


def test_individual_steps_overwrite_previous_output(warehouse, tmp_path, caplog):
    for language, num_repos in (("Quill", 3), ("Zed", 1)):
        csv_path = tmp_path / f"{language}.csv"
        csv_path.write_text(
            csv_text(
                listing(i // 2, primary_language=language) for i in range(2 * num_repos)
            )
        )
        assert (
            run_command(warehouse, "extract", "--csv", csv_path)
            == run_command(warehouse, "transform", *AS_OF_ARGS)
            == 0
        )
        assert (
            run_command(
                warehouse,
                "load",
                "--tables",
                "stg_repos",
                "mart_domain_language_matrix",
                "--source-headers",
            )
            == 0
        )
    assert read_exported_rows(warehouse, "mart_domain_language_matrix") == [
        {"Domain": "Robotics", "Zed": "100"}
    ]
    assert [row["Full Name"] for row in read_exported_rows(warehouse, "stg_repos")] == [
        "owner/tool-0"
    ]
    assert (
        "raw_repos: 6 rows" in caplog.text
        and "rows_read 6, duplicates_removed 3" in caplog.text
    )


def test_run_stops_at_first_failed_step(warehouse, tmp_path, caplog):
    assert run_command(warehouse, "run", "--csv", tmp_path / "missing.csv") == 1
    logged_steps = [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("repomart")
    ]
    assert (
        logged_steps == ["extract", "extract"] and "Stopped at extract." in caplog.text
    )
    assert not Path(warehouse.root).exists()


def test_failure_sets_nonzero_exit_code(tmp_path):
    log_path = tmp_path / "run.log"
    command = [
        sys.executable,
        "-m",
        "repomart",
        "load",
        "--warehouse",
        tmp_path,
        "--log-file",
        log_path,
    ]
    assert (
        subprocess.run(
            command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
        ).returncode
        == 1
    )
    assert "There is no complete table processed_repos" in log_path.read_text()


def test_query_output_requires_new_directory(tmp_path, spark, capsys):
    add_parquet_file(tmp_path, LISTINGS, [listing(1), listing(2)])
    command = ["query", "eda_stars_by_domain", "--data", str(tmp_path)]
    assert main(command) == 0 and "Robotics" in capsys.readouterr().out
    assert [
        main([*command, "--output", str(tmp_path / "result")]) for _ in range(2)
    ] == [0, 1]
    assert sorted_rows(pq.read_table(tmp_path / "result")) == [("Robotics", 200)]


@pytest.mark.parametrize("file_ids", [(3, 4, 90), (-(2**63), 5, 2**63 - 1)])
def test_row_ids_follow_file_and_record_order(spark, file_ids):
    record_keys = [
        (file_id, record_no) for file_id in file_ids for record_no in (1, 2, 7)
    ]
    rows = [(*record_key, i) for i, record_key in enumerate(record_keys)]
    raw_df = literal_table(spark, rows, "file_id long, record_no long, no long")
    rows_with_ids = sorted_rows(to_listings(raw_df))
    assert [i for _, i in rows_with_ids] == list(range(9)) and len(
        dict(rows_with_ids)
    ) == 9


def test_appending_file_preserves_existing_row_ids(spark):
    raw_df = literal_table(
        spark,
        [(1, 1, "a"), (2, 1, "b"), (3, 400, "c")],
        "file_id long, record_no long, name string",
    )
    assert (
        sorted_rows(to_listings(raw_df))[:2]
        == sorted_rows(to_listings(raw_df.filter("file_id < 3")))
        == [(1, "a"), (2, "b")]
    )


def test_age_refresh_matches_full_transform_after_failed_attempt(spark, warehouse):
    listings_df = create_df(spark, awkward_listings(90))
    new_as_of = AS_OF + timedelta(days=100)
    run_transform(warehouse, AS_OF, listings_df)
    with pytest.raises(Exception, match="outage"):
        run_age_refresh(make_failing_warehouse("processed_repos", warehouse), new_as_of)

    assert run_command(warehouse, "reage", "--as-of", new_as_of.isoformat()) == 0

    assert_same_table(read_processed(warehouse), process(listings_df, new_as_of))
    assert {
        row["is_active"] for row in read_exported_rows(warehouse, "processed_repos")
    } == {"False"}
