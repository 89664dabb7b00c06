"""File system helpers for the cluster's shared storage, and scratch tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession


class StoredFile(NamedTuple):
    """File metadata. ``path`` is the form passed to Spark readers, and ``uri`` is the form they report."""

    path: str
    uri: str
    modified_at: datetime

    @property
    def name(self) -> str:
        """The base name of the file."""
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers skip this file because of its name."""
        return self.name.startswith(("_", ".")) or self.name.endswith("._COPYING_")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="repomart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = f"{shared_folder(spark)}/repomart-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory whose files can be moved within ``parent``, and delete it when the block exits."""
    path = f"{parent}/working-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table, for query plans that read it multiple times.

    Unlike a cache, the table survives executor loss. Reads benefit from column pruning,
    and the planner knows its actual size when choosing a join strategy.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


class Scratch:
    """Context manager for the scratch tables of a single step. The tables are deleted on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.keep_only()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a scratch table that exists until the ``with`` block exits."""
        path = create_scratch_folder(rows.sparkSession)
        df = _write_and_read_back(rows, path)
        self._tables.append((df, path))
        return df

    def keep_only(self, retained_df: DataFrame | None = None) -> None:
        """Delete all tracked tables except ``retained_df``, such as the result of a loop's latest iteration."""
        for df, path in self._tables:
            if df is not retained_df:
                fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
                fs.delete(hadoop_path, True)
                fs.cancelDeleteOnExit(hadoop_path)
        self._tables = [(df, path) for df, path in self._tables if df is retained_df]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so it resolves the same way in other libraries and on other machines."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_files(spark: SparkSession, pattern: str) -> list[StoredFile]:
    """List files that match a glob pattern or are in a matching directory, sorted by path and excluding ``_SUCCESS``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (matches := fs.globStatus(hadoop_path)):
        raise FileNotFoundError(f"There is nothing at {pattern}.")
    file_statuses = (
        status
        for match in matches
        for status in fs.listStatus(match.getPath())
        if status.isFile()
    )
    files = (
        make_stored_file(
            spark, status.getPath().toString(), status.getModificationTime()
        )
        for status in file_statuses
    )
    return sorted(file for file in files if file.name != "_SUCCESS")


def make_stored_file(
    spark: SparkSession, path: str, modified_millis: int
) -> StoredFile:
    """Build a ``StoredFile`` from a fully qualified path and a modification time."""
    uri = spark._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()
    return StoredFile(
        path, uri, datetime.fromtimestamp(modified_millis / 1000, timezone.utc)
    )


def move_parts(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark part files from one directory to another on the same file system."""
    fs, target_dir = _get_fs_and_path(spark, target)
    for path in glob_paths(spark, f"{source}/part-*"):
        if not fs.rename(
            _get_fs_and_path(spark, path)[1],
            target_dir.suffix(f"/{path.rpartition('/')[2]}"),
        ):
            raise OSError(f"{path} could not be moved to {target}.")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, overwriting the target if it exists."""
    copy_args = *_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, True, spark._jsc.hadoopConfiguration()
    )


def total_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
