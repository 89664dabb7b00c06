import os
from pathlib import Path

import pytest

from repomart.session import build_session
from repomart.sources.tables import DELIVERIES, LISTINGS, SNAPSHOTS, VIEWS
from repomart.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("repomart-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["small_tables", "large_tables"])
def any_table_size(request, configure):
    """Run a test twice, with and without automatic broadcast joins."""
    if request.param == "large_tables":
        configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample catalogues.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create a data directory of edge-case rows, split into two files per table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    rows_by_table = {
        LISTINGS: samples.awkward_listings(),
        SNAPSHOTS: samples.awkward_snapshots(),
        DELIVERIES: samples.awkward_files(),
        VIEWS: samples.make_edge_case_views(),
    }
    for table, rows in rows_by_table.items():
        samples.add_parquet_file(data_dir, table, rows[::2])
        samples.add_parquet_file(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory in which every table except the saved views is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in (LISTINGS, SNAPSHOTS, DELIVERIES):
        samples.add_parquet_file(data_dir, table, [])
    samples.add_parquet_file(data_dir, VIEWS, samples.make_edge_case_views())
    return str(data_dir)
