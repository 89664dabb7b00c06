"""Test upserting live snapshots into the batch tables and publishing the tables under stable file names."""

import csv
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from repomart.cli import main
from repomart.jobs.load import OUTPUTS, write_tables
from repomart.jobs.publish import read_published_fields
from repomart.jobs.refresh import HISTORY_TABLE, run_backfill
from repomart.jobs.transform import read_processed
from repomart.plans.processing import process
from repomart.plans.refresh import upsert_snapshots
from repomart.queries import sql
from repomart.sources import schemas
from repomart.sources.tables import LISTINGS, SNAPSHOTS
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.samples import (
    AS_OF,
    add_parquet_file,
    awkward_listings,
    awkward_snapshots,
    create_df,
    listing,
    make_snapshot,
)


def snapshots_to_listings(
    snapshots: list[dict], earlier_by: timedelta = timedelta()
) -> list[dict]:
    """Convert valid snapshots to listings whose row IDs sort before all existing ones, latest snapshot first."""

    def serialize(value):
        if isinstance(value, list):
            return ",".join(filter(None, value))
        if isinstance(value, datetime):
            return (value - earlier_by).isoformat()
        return None if value is None else str(value)

    complete_rows = [
        row
        for row in snapshots
        if None not in (row["full_name"], row["domain"], row["stars"])
    ]
    valid_rows = [
        row for row in complete_rows if row["stars"] >= 0 and (row["forks"] or 0) >= 0
    ]
    return [
        listing(
            -rank, **{name: serialize(row.get(name)) for name in schemas.SOURCE_COLUMNS}
        )
        for rank, row in enumerate(
            sorted(valid_rows, key=lambda row: (row["fetched_at"], row["snapshot_id"])),
            1,
        )
    ]


def test_refresh_matches_full_run_on_latest_values(
    spark, warehouse, awkward_dir, tmp_path
):
    warehouse.replace(
        "processed_repos",
        process(LISTINGS.read(spark, awkward_dir), AS_OF - timedelta(days=400)),
    )
    existing_ids = sorted_rows(read_processed(warehouse).select("row_id", "full_name"))
    options = [
        "--snapshots",
        SNAPSHOTS.path_in(awkward_dir),
        "--as-of",
        AS_OF.isoformat(),
    ]

    assert main(["refresh", "--warehouse", warehouse.root, *options]) == 0

    add_parquet_file(
        tmp_path,
        LISTINGS,
        snapshots_to_listings(awkward_snapshots()) + awkward_listings(),
    )
    for name in ("stg_repos", "mart_kpis"):
        assert_same_table(warehouse.read(name), run_sql(sql.statement(name), tmp_path))
    repos_df = read_processed(warehouse)
    refreshed_ids = sorted_rows(repos_df.select("row_id", "full_name"))
    inserted_names = [name for _, name in refreshed_ids[len(existing_ids) :]]
    assert (
        refreshed_ids[: len(existing_ids)] == existing_ids
        and inserted_names == sorted(inserted_names) != []
    )
    assert_same_table(
        upsert_snapshots(repos_df, SNAPSHOTS.read(spark, awkward_dir), AS_OF), repos_df
    )


def test_backfill_computes_point_in_time_kpis_for_each_day(spark, warehouse, tmp_path):
    listings = [
        row | dict.fromkeys(["created_at", "pushed_at"])
        for row in awkward_listings(150)
    ]
    snapshots = [
        row | {"created_at": AS_OF - timedelta(days=row["snapshot_id"])}
        for row in awkward_snapshots()
    ]

    history_df = run_backfill(
        warehouse,
        create_df(spark, listings),
        create_df(spark, snapshots, schemas.SNAPSHOTS),
    )

    assert history_df.count() == 3
    for elapsed, (day, *kpis) in zip(
        map(timedelta, (1, 2, 3)), sorted_rows(history_df)
    ):
        # The reference SQL computes ages against a fixed as-of time, so shift the timestamps back to match.
        updates = snapshots_to_listings(
            [row for row in snapshots if row["fetched_at"] < AS_OF + elapsed],
            earlier_by=elapsed,
        )
        add_parquet_file(tmp_path / str(day), LISTINGS, updates + listings)
        assert [tuple(kpis)] == sorted_rows(
            run_sql(sql.statement("mart_kpis"), tmp_path / str(day))
        )


def test_backfill_rerun_overwrites_only_requested_days(warehouse, tmp_path):
    snapshots_path = add_parquet_file(
        tmp_path,
        SNAPSHOTS,
        [make_snapshot(1, "a", 23.9, stars=5), make_snapshot(2, "b", 24, stars=7)],
    )
    command = ["backfill", "--warehouse", warehouse.root, "--snapshots", snapshots_path]
    command += ["--listings", add_parquet_file(tmp_path, LISTINGS, [listing(1, "b")])]
    assert main(command) == 0
    add_parquet_file(tmp_path, SNAPSHOTS, [make_snapshot(3, "c", 1, stars=1000)])
    assert main([*command, "--days", "2026-03-16", "2030-01-01"]) == 0
    daily_stars = sorted_rows(
        warehouse.read(HISTORY_TABLE).selectExpr("string(day)", "total_stars")
    )
    assert daily_stars == [("2026-03-15", 105), ("2026-03-16", 1012)]


def test_publish_uses_stable_file_names_and_preserves_values(
    spark, warehouse, tmp_path
):
    output_dir = tmp_path / "published"
    languages = ["", "Quill", "domain", "quill", 'x,"y"\nz']
    (output_dir / "stg_repos").mkdir(parents=True)
    for stale_file in ("mart_language.csv", "stg_repos/part-old.csv"):
        (output_dir / stale_file).write_text("from an earlier refresh\n" * 999)
    listings = [
        listing(i, primary_language=name, created_at=None)
        for i, name in enumerate([*languages, "quill"])
    ]
    warehouse.replace("processed_repos", process(create_df(spark, listings), AS_OF))
    write_tables(warehouse, OUTPUTS)

    assert (
        main(["publish", "--warehouse", warehouse.root, "--to", str(output_dir)]) == 0
    )

    def read_csv_rows(path: Path) -> list[list[str]]:
        with path.open(encoding="utf-8", newline="") as file:
            return list(csv.reader(file))

    assert {path.stem for path in output_dir.glob("[!.]*")} == OUTPUTS.keys()
    assert (
        sum(
            len(read_csv_rows(part_file)) - 1
            for part_file in output_dir.glob("stg_repos/*.csv")
        )
        == 6
    )
    assert read_csv_rows(output_dir / "mart_domain_language_matrix.csv")[0] == [
        "domain",
        *languages,
    ]
    assert len(read_csv_rows(output_dir / "mart_creation_trend.csv")) == 1
    published_fields = sorted_rows(read_published_fields(warehouse, str(output_dir)))
    fields = {
        (name, i, column): values for name, i, _, column, *values in published_fields
    }
    published_languages = [
        fields["mart_language.csv", i, "primary_language"][0] for i in range(1, 6)
    ]
    assert published_languages == ["quill", "", "Quill", "domain", 'x,"y"\nz']
    assert fields["mart_kpis.csv", 1, "avg_fork_ratio"] == [None, pytest.approx(0.1)]
    assert fields["mart_kpis.csv", 1, "avg_age_years"] == [None, None]
    assert fields["mart_top_repos.csv", 1, "is_active"] == ["True", None]
