"""Test that streaming jobs match batch SQL over the full input, regardless of batching, restarts and crashes."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from repomart.cli import main
from repomart.jobs.extract import run_extract
from repomart.jobs.transform import read_processed
from repomart.queries import sql
from repomart.sources.deliveries import Delivery
from repomart.sources.merge_table import MergeTable
from repomart.sources.tables import DELIVERIES, LISTINGS, SNAPSHOTS
from repomart.sources.warehouse import Warehouse
from repomart.streaming.history import DailyActivity, TierChanges
from repomart.streaming.latest import DomainKpis, LatestSnapshots, TopicRanking
from repomart.streaming.listings import CleanRepos, FileIngest
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.samples import (
    AS_OF,
    add_parquet_file,
    awkward_files,
    awkward_listings,
    awkward_snapshots,
    csv_text,
    make_delivered_file,
    create_df,
    listing,
    make_snapshot,
)

ROW_GENERATORS = {
    DELIVERIES: awkward_files,
    LISTINGS: awkward_listings,
    SNAPSHOTS: awkward_snapshots,
}

# CLI job name -> (job class, source table, name of the reference SQL query).
STREAMS = {
    "ingest-files": (FileIngest, DELIVERIES, "stream_ingest_files"),
    "clean-repos": (CleanRepos, LISTINGS, "stream_clean_repos"),
    "latest-snapshots": (LatestSnapshots, SNAPSHOTS, "stream_latest_snapshot"),
    "domain-kpis": (DomainKpis, SNAPSHOTS, "stream_domain_kpis"),
    "topics": (TopicRanking, SNAPSHOTS, "stream_topics_frequency"),
    "daily-activity": (DailyActivity, SNAPSHOTS, "stream_daily_activity"),
    "tier-changes": (TierChanges, SNAPSHOTS, "stream_tier_changes"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_batching_and_restarts(
    spark, warehouse, tmp_path, name
):
    job, table, query_name = STREAMS[name]
    rows = ROW_GENERATORS[table]()
    for i in range(3):
        source_path = add_parquet_file(tmp_path, table, rows[i::4])
    assert (
        main(
            [
                "stream",
                name,
                "--warehouse",
                warehouse.root,
                "--source",
                source_path,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert list(Path(warehouse.root).glob("progress/*/commits/2"))

    add_parquet_file(tmp_path, table, rows[3::4])
    result_df = job(warehouse).catch_up(table.stream_path(spark, source_path))

    assert_same_table(result_df, run_sql(sql.statement(query_name), tmp_path))
    assert (
        main(
            [
                "sql",
                f"TABLE {job.name}",
                "--warehouse",
                warehouse.root,
                "--output",
                f"{tmp_path}/by_name",
            ]
        )
        == 0
    )
    assert_same_table(spark.read.parquet(f"{tmp_path}/by_name"), result_df)


@pytest.mark.parametrize("name", [name for name in STREAMS if name != "ingest-files"])
def test_crash_after_any_write_causes_no_data_loss_or_duplicates(
    spark, warehouse, tmp_path, monkeypatch, name
):
    job, table, query_name = STREAMS[name]
    rows = ROW_GENERATORS[table]()
    for i in range(2):
        source_path = add_parquet_file(tmp_path, table, rows[i::2])
    original_write = MergeTable._write
    crashed_tables = set()

    def write_then_crash_once(self, batch, first, version):
        original_write(self, batch, first, version)
        if version == 2 and self.name not in crashed_tables:
            crashed_tables.add(self.name)
            raise OSError("made-up crash")

    monkeypatch.setattr(MergeTable, "_write", write_then_crash_once)
    stream_job = job(warehouse)
    for _ in (
        attr for attr in vars(stream_job).values() if isinstance(attr, MergeTable)
    ):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            stream_job.catch_up(
                table.stream_path(spark, source_path, files_per_batch=1)
            )

    result_df = stream_job.catch_up(
        table.stream_path(spark, source_path, files_per_batch=1)
    )
    assert_same_table(result_df, run_sql(sql.statement(query_name), tmp_path))


@pytest.mark.parametrize("method", ["replace", "adopt"])
def test_file_ingest_appends_to_batch_extract_exactly_once_despite_crashes(
    spark, warehouse, tmp_path, monkeypatch, method
):
    extracted_df = create_df(
        spark,
        [make_delivered_file(1, csv_text(map(listing, range(100))))],
        DELIVERIES.schema,
    )
    assert run_extract(warehouse, Delivery.of_texts(extracted_df), AS_OF) == 100
    new_files = [
        make_delivered_file(2, csv_text(map(listing, range(3)))),
        make_delivered_file(3, "?"),
    ]
    source_path = add_parquet_file(tmp_path, DELIVERIES, new_files)
    original_write = getattr(Warehouse, method)
    crashed_tables = set()

    def write_then_crash_once(self, name, *args, **kwargs):
        result = original_write(self, name, *args, **kwargs)
        if name not in crashed_tables:
            crashed_tables.add(name)
            raise OSError("made-up crash")
        return result

    monkeypatch.setattr(Warehouse, method, write_then_crash_once)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            FileIngest(warehouse).catch_up(DELIVERIES.stream_path(spark, source_path))

    assert (
        FileIngest(warehouse)
        .catch_up(DELIVERIES.stream_path(spark, source_path))
        .count()
        == 103
    )
    assert sorted_rows(
        warehouse.read("refused_deliveries").select("file_id", "text")
    ) == [(3, "?")]


@pytest.mark.parametrize("job", [DomainKpis, DailyActivity, TierChanges])
def test_small_batch_state_reads_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, job
):
    original_near, rows_read = MergeTable.near, {}

    def track_rows_read(self, df, version):
        scan_df = original_near(self, df, version)
        if version:
            scan_df.collect()
            scan_node = (
                scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            rows_read[size] += scan_node.metrics().apply("numOutputRows").value()
        return scan_df

    monkeypatch.setattr(MergeTable, "near", track_rows_read)
    for size in (4_000, 40_000):
        rows_read[size], stream_job = 0, job(Warehouse(spark, f"{tmp_path}/{size}"))
        history = [make_snapshot(i, f"repo-{i // 2}", i % 2) for i in range(size)]
        for version, batch in enumerate(
            (history, [make_snapshot(size, "repo-7", 0.5)]), 1
        ):
            stream_job.apply(
                stream_job.prepare(create_df(spark, batch, SNAPSHOTS.schema)), version
            )
    assert 0 < rows_read[40_000] <= 2 * rows_read[4_000] < 10_000


def test_published_kpis_remain_readable_when_batch_fails(spark, warehouse, monkeypatch):
    stream_job = DomainKpis(warehouse)
    batches = [
        stream_job.prepare(
            create_df(spark, [make_snapshot(i, f"repo-{i}", 1)], SNAPSHOTS.schema)
        )
        for i in (1, 2)
    ]
    stream_job.apply(batches[0], 1)
    monkeypatch.setattr(
        stream_job,
        "summary",
        lambda df: df.select(raise_error("made-up outage").cast("int")),
    )
    with pytest.raises(Exception, match="outage"):
        stream_job.apply(batches[1], 2)
    assert sorted_rows(stream_job.read().select("nb_repos")) == [(1,)]


def test_csv_files_are_ingested_once_and_ordered_by_modification_time(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, domain, mtime in (
        ("a.csv", "Maps", 2_200_000_000),
        ("b.csv", "Music", 1_700_000_000),
    ):
        (landing_dir / name).write_text(
            csv_text([listing(1, domain=domain, description="two\nlines")])
        )
        os.utime(landing_dir / name, (mtime, mtime))
        assert (
            main(
                [
                    "stream",
                    "ingest-csv",
                    "--warehouse",
                    warehouse.root,
                    "--source",
                    str(landing_dir),
                ]
            )
            == 0
        )
    assert warehouse.read("raw_repos").count() == 2

    assert main(["transform", "--warehouse", warehouse.root]) == 0
    deduplicated_df = read_processed(warehouse).select(
        "source_file", "domain", "description"
    )
    assert sorted_rows(deduplicated_df) == [("b.csv", "Music", "two\nlines")]


@pytest.mark.parametrize("name", STREAMS)
def test_empty_source_produces_empty_result(spark, warehouse, tmp_path, name):
    job, table, _ = STREAMS[name]
    (tmp_path / "landing").mkdir()
    assert (
        job(warehouse)
        .catch_up(table.stream_path(spark, str(tmp_path / "landing")))
        .isEmpty()
    )


def test_running_stream_publishes_after_each_micro_batch(spark, warehouse, tmp_path):
    source_path = add_parquet_file(tmp_path, SNAPSHOTS, [make_snapshot(1, "a", 1)])
    [query] = DomainKpis(warehouse).start(
        SNAPSHOTS.stream_path(spark, source_path), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert sorted_rows(DomainKpis(warehouse).read().select("nb_repos")) == [(1,)]
        add_parquet_file(tmp_path, SNAPSHOTS, [make_snapshot(2, "b", 1)])
        query.processAllAvailable()
        assert sorted_rows(DomainKpis(warehouse).read().select("nb_repos")) == [(2,)]
    finally:
        query.stop()


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a helper that adds a source file, runs a job on it and returns the selected output columns."""

    def process_new_file(job, table, rows, *columns) -> list[tuple]:
        stream_df = table.stream_path(spark, add_parquet_file(tmp_path, table, rows))
        return sorted_rows(job(warehouse).catch_up(stream_df).select(*columns))

    return process_new_file


def test_late_invalid_listing_permanently_removes_repo(feed):
    assert feed(CleanRepos, LISTINGS, [listing(5, "a")], "row_id") == [(5,)]
    assert feed(CleanRepos, LISTINGS, [listing(2, "a", stars="-1")], "row_id") == []
    assert feed(CleanRepos, LISTINGS, [listing(3, "a")], "row_id") == []


def test_newer_snapshot_retracts_previous_max_and_domain(feed):
    first_batch = [
        make_snapshot(1, "a", 1, stars=900),
        make_snapshot(2, "b", 1, domain="Maps"),
    ]
    assert feed(DomainKpis, SNAPSHOTS, first_batch, "domain", "max_stars") == [
        ("Maps", 100),
        ("Robotics", 900),
    ]
    second_batch = [
        make_snapshot(3, "a", 2, stars=5),
        make_snapshot(4, "b", 2, stars=6),
        make_snapshot(5, "b", 0, stars=999),
    ]
    assert feed(DomainKpis, SNAPSHOTS, second_batch, "domain", "max_stars") == [
        ("Robotics", 6)
    ]


def test_removed_topic_is_no_longer_counted(feed):
    assert feed(
        TopicRanking,
        SNAPSHOTS,
        [make_snapshot(1, "a", 1, topics=["x", "x"])],
        "topic",
        "frequency",
    ) == [("x", 2)]
    assert feed(
        TopicRanking,
        SNAPSHOTS,
        [make_snapshot(2, "a", 2, topics=["y"])],
        "topic",
        "frequency",
    ) == [("y", 1)]


def test_late_snapshot_retracts_and_inserts_tier_changes(feed, any_table_size):
    first_batch = [
        make_snapshot(1, "a", 1, stars=10),
        make_snapshot(4, "a", 4, stars=6_000),
    ]
    assert feed(TierChanges, SNAPSHOTS, first_batch, "snapshot_id", "direction") == [
        (4, "up")
    ]
    assert feed(
        TierChanges,
        SNAPSHOTS,
        [make_snapshot(2, "a", 2, stars=7_000)],
        "snapshot_id",
        "direction",
    ) == [(2, "up")]
    changes = feed(
        TierChanges,
        SNAPSHOTS,
        [make_snapshot(3, "a", 3, stars=1), *first_batch],
        "snapshot_id",
        "direction",
    )
    assert changes == [(2, "up"), (3, "down"), (4, "up")]
