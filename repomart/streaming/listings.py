"""Streaming ingestion of delivered files and cleaning of raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from repomart.jobs.extract import RAW_TABLE, TABLE_SCHEMAS, read_raw, stage_delivery
from repomart.plans.cleaning import (
    with_validation_flags,
    first_listings,
    normalize_listings,
)
from repomart.sources.csv_files import read_numbered_files
from repomart.sources.deliveries import Delivery
from repomart.sources.literals import literal_table
from repomart.sources.merge_table import MergeTable
from repomart.sources.storage import Scratch, make_stored_file
from repomart.sources.tables import file_stream_reader
from repomart.sources.warehouse import Warehouse
from repomart.streaming.live_table import LiveTable


class FileIngest(LiveTable):
    """Appends records from incoming files to the raw table, tagged with their file's arrival time.

    Each batch is parsed once and staged next to the stream's checkpoint, then its files are moved into the target
    tables. A retried batch moves only the remaining files, so every record is stored exactly once.
    """

    name = RAW_TABLE

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def delivery(self, batch: DataFrame, scratch: Scratch) -> Delivery:
        """Build a delivery from the files in a batch."""
        return Delivery.of_texts(batch)

    def apply(self, batch: DataFrame, version: int) -> None:
        staging = Warehouse(
            self.warehouse.spark,
            f"{self.warehouse.progress_path(self.name)}/batches/{version}",
        )
        with Scratch() as scratch:
            staged_paths = stage_delivery(
                staging, self.delivery(batch, scratch), col("landed_at")
            )
        for name, path in staged_paths.items():
            if not self.warehouse.has(name):
                self.warehouse.clear(name, TABLE_SCHEMAS[name], is_complete=True)
            self.warehouse.adopt(name, path)

    def read(self) -> DataFrame:
        if self.warehouse.has(self.name):
            return read_raw(self.warehouse)
        return literal_table(self.warehouse.spark, [], TABLE_SCHEMAS[self.name])


class CsvIngest(FileIngest):
    """Ingests CSV files from a landing directory. Only file metadata is streamed, so files can be of any size."""

    @staticmethod
    def landing_files(
        spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a stream of metadata for files arriving in a landing directory.

        A stream cannot assign IDs in path order because more files may arrive. Instead, ``file_id`` holds the
        modification time in seconds in its high bits and a hash of the path in its low bits. Earlier files therefore
        come first in source order, and all streamed files sort after those numbered by the extract job.
        """
        schema = (
            "path string, modificationTime timestamp_ltz, length bigint, content binary"
        )
        return (
            file_stream_reader(spark, files_per_batch)
            .load(path, "binaryFile", schema)
            .selectExpr(
                "shiftleft(unix_seconds(modificationTime), 31) + shiftrightunsigned(xxhash64(path), 33) AS file_id",
                "path",
                "unix_millis(modificationTime) AS modified",
            )
        )

    def delivery(self, batch: DataFrame, scratch: Scratch) -> Delivery:
        spark = self.warehouse.spark
        files = {
            file_id: make_stored_file(spark, path, modified)
            for file_id, path, modified in batch.collect()
        }
        return read_numbered_files(spark, files, scratch)


class CleanRepos(LiveTable):
    """Cleaned, deduplicated repositories built from listings that may arrive out of order.

    An invalid first listing is still stored, and filtered out on read, because it must suppress later duplicates.
    """

    name = "live_clean_repos"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = """
            full_name string, row_id bigint, domain string, primary_language string, owner_type string, license string,
            stars bigint, forks bigint, open_issues bigint, has_wiki boolean, is_valid boolean
        """
        self.firsts = MergeTable(
            warehouse, self.name, schema, ["full_name"], first_listings
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return normalize_listings(with_validation_flags(stream)).select(
            self.firsts.columns
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.firsts.merge(batch, version)

    def read(self) -> DataFrame:
        return self.firsts.read().filter("is_valid").drop("is_valid")
