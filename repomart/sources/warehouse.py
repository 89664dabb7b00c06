"""Storage layer for the tables that jobs write and share with each other."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc
from pyspark.sql.types import StructField, StructType

from repomart.sources import storage
from repomart.sources.csv_exchange import export_csv, import_csv
from repomart.sources.literals import literal_table
from repomart.sources.schemas import COLUMN_TO_HEADER

# A complete table is identified by its _SUCCESS marker, which some clusters disable.
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class MissingTableError(Exception):
    """Raised when a required table was never written or its last write did not complete."""


@dataclass(frozen=True)
class Warehouse:
    """A directory on any Hadoop file system, with Parquet under ``tables`` and CSV under ``exports``.

    With ``source_headers``, exports use the source CSV header names, such as ``Stars Count`` for ``stars``.
    """

    spark: SparkSession
    root: str
    source_headers: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that is deleted when the application exits."""
        return cls(spark, storage.create_scratch_folder(spark))

    def table_path(self, name: str) -> str:
        """Return the directory of a table's Parquet files."""
        return f"{self.root}/tables/{name}"

    def export_path(self, name: str) -> str:
        """Return the directory of a table's CSV export."""
        return f"{self.root}/exports/{name}"

    def progress_path(self, name: str) -> str:
        """Return the checkpoint location of the streaming query that writes a table."""
        return f"{self.root}/progress/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table exists and its last write completed."""
        return storage.exists(self.spark, f"{self.table_path(name)}/_SUCCESS")

    def has_export(self, name: str) -> bool:
        """Return whether a CSV export of the table exists."""
        return storage.exists(self.spark, self.export_path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored table. Raise ``MissingTableError`` if it is missing or only partially written."""
        if not self.has(name):
            raise MissingTableError(
                f"There is no complete table {name} in {self.root}."
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.table_path(name))

    def create_views(self) -> None:
        """Register every complete table as a temporary view of the same name for ``spark.sql``."""
        for path in storage.glob_paths(self.spark, self.table_path("*")):
            name = path.rpartition("/")[2]
            if self.has(name):
                self.read(name).createOrReplaceTempView(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        writer = (
            df.write.mode("overwrite")
            .option(_MARK_SUCCESS, True)
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*partition_by).parquet(self.table_path(name))
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(self.table_path(name))
        storage.touch(self.spark, f"{self.table_path(name)}/_SUCCESS")
        return self.read(name, df.schema).select(df.columns)

    def clear(self, name: str, schema: str, is_complete: bool = False) -> None:
        """Truncate a table. Unless ``is_complete`` is set, it cannot be read until ``adopt`` marks it complete."""
        writer = (
            literal_table(self.spark, [], schema)
            .write.mode("overwrite")
            .option(_MARK_SUCCESS, is_complete)
        )
        writer.parquet(self.table_path(name))

    def adopt(self, name: str, staging_dir: str) -> None:
        """Move staged Parquet files into a table and mark it complete. If interrupted, retry to finish the move."""
        storage.move_parts(self.spark, staging_dir, self.table_path(name))
        storage.touch(self.spark, f"{self.table_path(name)}/_SUCCESS")

    def export(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite a stored table's CSV export. With ``order`` (see ``sort_order``), rows are sorted across files."""
        df = df.orderBy(*sort_order(order)) if order else df
        export_csv(df.toDF(*map(self._header, df.columns)), self.export_path(name))

    def read_export(self, name: str) -> DataFrame:
        """Read a table's CSV export using the column names and types of the stored table."""
        schema = self.read(name).schema
        export_schema = StructType(
            [StructField(self._header(field.name), field.dataType) for field in schema]
        )
        return import_csv(self.spark, self.export_path(name), export_schema).toDF(
            *schema.names
        )

    def _header(self, column: str) -> str:
        return COLUMN_TO_HEADER.get(column, column) if self.source_headers else column


def sort_order(order: Sequence[str]) -> list[Column]:
    """Convert column names to sort expressions. A leading ``-`` sorts the column in descending order."""
    return [desc(key[1:]) if key.startswith("-") else asc(key) for key in order]
