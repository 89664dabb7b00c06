"""Batch and streaming readers for the input tables.

In a data directory, each table is a Parquet file or a directory of Parquet files named ``<table>.parquet``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from repomart.sources import schemas

# Prevents a large backlog from becoming a single micro-batch that would be fully reprocessed after a failure.
BYTES_PER_BATCH = 256 * 2**30


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader with micro-batches limited by size or by file count."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.options(**rate_limit, maxFileAge="36500d")


@dataclass(frozen=True)
class InputTable:
    """An input table, defined by its name in the data directory and its schema."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the table's path in a data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return self.read_path(spark, self.path_in(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet data at a path using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory as a stream."""
        # The file source requires a directory or a glob pattern; using a glob lets the name match a single file too.
        return self.stream_path(spark, f"{data_dir}/{{{self.name}}}.parquet")

    def stream_path(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the Parquet files that arrive in a directory using this table's schema."""
        return (
            file_stream_reader(spark, files_per_batch).schema(self.schema).parquet(path)
        )


LISTINGS = InputTable("repo_listings", schemas.LISTINGS)
DELIVERIES = InputTable("listing_files", schemas.DELIVERIES)
SNAPSHOTS = InputTable("repo_snapshots", schemas.SNAPSHOTS)
VIEWS = InputTable("dashboard_views", schemas.VIEWS)
