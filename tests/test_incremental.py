"""Tests for ``MergeTable`` and the incremental jobs built on it."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from repomart.cli import main
from repomart.jobs.incremental import (
    TOTALS_TABLE,
    CurrentRepos,
    FirstListings,
    refresh_totals,
)
from repomart.plans.cleaning import clean_listings
from repomart.sources import schemas
from repomart.sources.literals import literal_table
from repomart.sources.merge_table import MergeTable
from repomart.sources.tables import LISTINGS, SNAPSHOTS
from tests.compare import get_physical_plan, sorted_rows
from tests.samples import add_parquet_file, create_df, listing, make_snapshot

TOTALS_SCHEMA = "key string, amount bigint"


@pytest.fixture
def totals(warehouse) -> MergeTable:
    return MergeTable.of_sums(warehouse, "totals", "key string", ["amount"])


def test_merge_table_accumulates_all_merges(spark, totals, any_table_size):
    rng, expected = random.Random(10), Counter()
    committed_rows = sorted_rows(totals.read())
    assert committed_rows == []
    for version in range(1, 10):
        rows = [(rng.choice("abcd"), rng.choice([-1, 1, 2])) for _ in range(4)]
        for key, amount in rows:
            expected[key] += amount
        totals.merge(literal_table(spark, rows, TOTALS_SCHEMA), version)
        assert totals.version() == version
        assert sorted_rows(totals.read(version - 1)) == committed_rows
        committed_rows = sorted_rows(totals.read())
        assert committed_rows == sorted(
            (key, amount) for key, amount in expected.items() if amount
        )


def test_small_merges_do_not_rewrite_base_files(spark, totals):
    totals.merge(
        spark.range(50_000).selectExpr(
            "nullif(string(id), '0') AS key", "1L AS amount"
        ),
        1,
    )
    base_files = set(totals.read().inputFiles())
    for version in range(2, 9):
        totals.merge(
            literal_table(spark, [(None, 1), (str(version), -1)], TOTALS_SCHEMA),
            version,
        )
    result_df = totals.read()
    assert (
        base_files < set(result_df.inputFiles())
        and len(result_df.inputFiles()) <= len(base_files) + 3
    )
    assert sorted_rows(result_df.groupBy("amount").count()) == [(1, 49_992), (8, 1)]
    assert "LeftAnti, BuildRight" in get_physical_plan(result_df)


def test_merge_is_atomic_and_idempotent(spark, totals):
    increment_df = literal_table(spark, [("a", 1)], TOTALS_SCHEMA)
    failing_df = increment_df.repartition(2).withColumn(
        "amount", raise_error("made-up outage").cast("bigint")
    )
    for version in range(1, 5):
        with pytest.raises(Exception, match="outage"):
            totals.merge(failing_df, version)
        assert totals.version() == version - 1
        totals.merge(increment_df, version)
        totals.merge(increment_df, version)
        assert sorted_rows(totals.read()) == [("a", version)]
    for out_of_order_version in (3, 6):
        with pytest.raises(ValueError, match="at version 4"):
            totals.merge(increment_df, out_of_order_version)


def test_only_earlier_listing_replaces_stored_listing(spark, warehouse):
    table = FirstListings(warehouse)
    table.merge(create_df(spark, [listing(5, "a"), listing(6, "b"), listing(7, None)]))
    late_df = create_df(
        spark, [listing(9, "a"), listing(2, "b"), listing(3, "b"), listing(8, "c")]
    )

    def read_state():
        return sorted_rows(table.read().select("full_name", "row_id", "action"))

    table.merge(late_df)
    assert read_state() == [
        ("a", 5, "kept"),
        ("b", 2, "replaced"),
        ("c", 8, "inserted"),
    ]
    table.merge(late_df)
    assert read_state() == [("a", 5, "kept"), ("b", 2, "kept"), ("c", 8, "kept")]


def test_upsert_keeps_latest_state_regardless_of_arrival_order(spark, warehouse):
    repos = CurrentRepos(warehouse)
    repos.add_cleaned(
        clean_listings(create_df(spark, [listing(1, "a"), listing(2, "b")]))
    )
    newer_snapshots = [
        make_snapshot(2, "a", 5, stars=7, forks=None),
        make_snapshot(3, "b", 5, stars=-1),
        make_snapshot(4, "c", 5),
    ]
    for batch in (
        newer_snapshots,
        newer_snapshots,
        [make_snapshot(9, "a", 1, stars=999)],
    ):
        repos.upsert(create_df(spark, batch, schemas.SNAPSHOTS))
        assert sorted_rows(
            repos.read().select("full_name", "snapshot_id", "stars", "forks", "license")
        ) == [
            ("a", 2, 7, 0, "No License"),
            ("b", None, 100, 10, "Open 1.0"),
            ("c", 4, 100, 10, "No License"),
        ]


def test_totals_track_domain_changes_and_handle_missed_and_repeated_refreshes(
    spark, warehouse
):
    repos = CurrentRepos(warehouse)

    def upsert(*snapshots):
        repos.upsert(create_df(spark, snapshots, schemas.SNAPSHOTS))

    upsert(make_snapshot(1, "a", 1), make_snapshot(2, "b", 1, domain="Maps"))
    refresh_totals(repos)
    upsert(make_snapshot(3, "b", 2, stars=50), make_snapshot(4, "c", 2, stars=50))
    expected = [
        ("Maps", 1, 100, 0, 0, 0, 1, 0, 0.0),
        ("Robotics", 1, 100, 3, 200, 1, 0, 1, 100.0),
    ]
    assert sorted_rows(refresh_totals(repos)) == expected
    assert sorted_rows(refresh_totals(repos)) == expected

    upsert(make_snapshot(5, "a", 3, stars=300))
    upsert(make_snapshot(6, "c", 3, stars=0))
    assert sorted_rows(refresh_totals(repos)) == [
        ("Robotics", 3, 400, 3, 350, 0, 0, 0, 100.0)
    ]


def test_cli_merges_and_upserts(warehouse, tmp_path, capsys):
    listings_path = add_parquet_file(
        tmp_path, LISTINGS, [listing(1, "a"), listing(2, "a")]
    )
    snapshots_path = add_parquet_file(tmp_path, SNAPSHOTS, [make_snapshot(1, "b", 1)])
    commands = (
        ["merge-listings", "--listings", listings_path],
        ["upsert", "--listings", listings_path],
    )
    for command in (*commands, ["upsert", "--snapshots", snapshots_path]):
        assert main([*command, "--warehouse", warehouse.root]) == 0
    assert sorted_rows(FirstListings(warehouse).read().select("row_id")) == [(1,)]
    assert sorted_rows(
        warehouse.read(TOTALS_TABLE).select("repos_before", "repos_after")
    ) == [(1, 2)]
    statement = "SELECT (SELECT count(*) FROM first_listings) = 1 AND count(*) = 2 AS agree FROM current_repos"
    assert (
        main(["sql", statement, "--warehouse", warehouse.root]) == 0
        and "|true " in capsys.readouterr().out
    )
