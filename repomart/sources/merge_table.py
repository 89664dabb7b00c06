"""A merge-on-read Parquet table that supports incremental updates without a full rewrite or shuffle.

Plain Parquet has no ``MERGE``. Instead, the table has a combine function that reduces the rows of each key, for example
to the latest row or the sum, and its content is that function applied to all rows merged so far.

A merge writes its rows to an unused part directory, then commits it with a version marker. Merges are therefore
atomic and idempotent. An older part is compacted into the new one only once the parts after it total at least
half its size, which limits both the number of parts and write amplification.

Tables used for key lookups store sorted files with small Parquet pages. Small key sets are pushed down to the
scan, which skips all other pages, so a lookup reads one page per key and file instead of the whole table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from repomart.operators.joins import fits_broadcast
from repomart.sources import storage
from repomart.sources.literals import literal_table
from repomart.sources.warehouse import MissingTableError, Warehouse

Combine = Callable[[DataFrame], DataFrame]

_VERSION_MARKER = "/_versions-"

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 512}

# Keys are pushed down only if their count exceeds neither this limit nor the page count estimated from this page size.
_MAX_PUSHDOWN_KEYS = 50_000
_BYTES_PER_PAGE = 8_192


class _Part(NamedTuple):
    """A directory holding the combined rows of versions ``first`` through ``last``."""

    folder: str
    first: int
    last: int


@dataclass(frozen=True)
class MergeTable:
    """A versioned table. ``combine`` must give the same result on all rows of a key as on partially combined rows."""

    warehouse: Warehouse
    name: str
    schema: str
    keys: Sequence[str]
    combine: Combine
    sorted_by: Sequence[str] = ()

    @classmethod
    def of_sums(
        cls,
        warehouse: Warehouse,
        name: str,
        key_schema: str,
        sum_columns: Sequence[str],
    ) -> "MergeTable":
        """Create a table of sums per key from a DDL ``key_schema``. Negative values subtract; all-zero rows are dropped."""
        key_columns = StructType.fromDDL(key_schema).names

        def sum_by_key(df: DataFrame) -> DataFrame:
            sums_df = df.groupBy(*key_columns).agg(
                *(expr(f"sum({column}) AS {column}") for column in sum_columns)
            )
            return sums_df.filter(
                " OR ".join(f"{column} <> 0" for column in sum_columns)
            )

        return cls(
            warehouse,
            name,
            ", ".join([key_schema, *(f"{column} bigint" for column in sum_columns)]),
            key_columns,
            sum_by_key,
        )

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return StructType.fromDDL(self.schema).names

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self._marked_parts(), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at its latest or previous version; older versions may no longer exist.

        If the changes since the oldest part are small enough to broadcast, its unchanged rows are not shuffled.
        """
        parts = self._parts_of(self.version() if version is None else version)
        if len(parts) <= 1:
            return self._rows(parts)
        base_df = self._rows(parts[:1])
        changes_df = self._rows(parts[1:])
        changed_keys_df = changes_df.select(xxhash64(*self.keys).alias("changed"))
        if not fits_broadcast(changed_keys_df):
            return self.combine(self._rows(parts))
        is_changed = xxhash64(*self.keys) == col("changed")
        matched_df, unmatched_df = (
            base_df.join(broadcast(changed_keys_df), is_changed, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(
            self.combine(matched_df.unionByName(changes_df))
        )

    def uncombined(self, version: int) -> DataFrame:
        """Return the stored rows without combining them, for callers that filter by key first."""
        return self._rows(self._parts_of(version))

    def near(self, df: DataFrame, version: int) -> DataFrame:
        """Return a superset of the uncombined rows that match ``df`` on the last sort column."""
        stored_df = self.uncombined(version)
        spark = self.warehouse.spark
        estimated_pages = (
            sum(
                storage.total_size_bytes(spark, part.folder)
                for part in self._parts_of(version)
            )
            // _BYTES_PER_PAGE
        )
        if not (estimated_pages and self.sorted_by):
            return stored_df
        column = self.sorted_by[-1]
        max_keys = min(estimated_pages, _MAX_PUSHDOWN_KEYS)
        values = [value for (value,) in df.select(column).distinct().take(max_keys + 1)]
        return (
            stored_df.filter(col(column).isin(values))
            if len(values) <= max_keys
            else stored_df
        )

    def lookup(self, df: DataFrame, version: int) -> DataFrame:
        """Return the table's combined rows for the keys in ``df``, which should be materialized or cached."""
        keys_df = df.select(*self.keys)
        keys_df = broadcast(keys_df) if version and fits_broadcast(keys_df) else keys_df
        return self.combine(
            self.near(df, version).join(keys_df, list(self.keys), "left_semi")
        )

    def before_and_after(
        self, df: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the table's rows for the keys in an already combined ``df``, before and after merging it as ``version``."""
        before_df = self.lookup(df, version - 1)
        return before_df, self.combine(before_df.unionByName(df)) if version > 1 else df

    def merge(self, df: DataFrame, version: int, is_combined: bool = False) -> None:
        """Merge ``df`` as the next version, or retry the latest. ``is_combined`` skips the shuffle unless compacting."""
        parts_to_compact = self._due_for_folding(self._parts_before(version))
        if parts_to_compact or not is_combined:
            df = self.combine(self._rows(parts_to_compact).unionByName(df))
        self._write(
            df, parts_to_compact[0].first if parts_to_compact else version, version
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the full content of the next version. Readers see the previous version until it commits."""
        self._write(df, 1, version)

    def _write(self, df: DataFrame, first_version: int, version: int) -> None:
        used_names = {
            part.folder.rpartition("/")[2] for part in self._parts_before(version)
        }
        part_name = next(
            part_name
            for part_name in map("part-{}".format, count())
            if part_name not in used_names
        )
        folder = f"{self.warehouse.table_path(self.name)}/{part_name}"
        writer = df.write
        if self.sorted_by:
            writer = df.sortWithinPartitions(*self.sorted_by).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.mode("overwrite").parquet(folder)
        storage.touch(
            self.warehouse.spark, f"{folder}{_VERSION_MARKER}{first_version}-{version}"
        )

    def _parts_before(self, version: int) -> list[_Part]:
        latest_version = self.version()
        if not max(latest_version, 1) <= version <= latest_version + 1:
            raise ValueError(
                f"Table {self.name} is at version {latest_version} and cannot take version {version}."
            )
        return self._parts_of(version - 1)

    def _marked_parts(self) -> dict[int, _Part]:
        parts = []
        for marker_path in storage.glob_paths(
            self.warehouse.spark,
            f"{self.warehouse.table_path(self.name)}/*{_VERSION_MARKER}*",
        ):
            folder, _, version_range = marker_path.rpartition(_VERSION_MARKER)
            parts.append(_Part(folder, *map(int, version_range.split("-"))))
        return {part.last: part for part in parts}

    def _parts_of(self, version: int) -> list[_Part]:
        """Return the parts that make up a version, oldest first."""
        committed_parts, parts = self._marked_parts(), []
        while (last_version := parts[0].first - 1 if parts else version) > 0:
            if last_version not in committed_parts:
                raise MissingTableError(f"Table {self.name} has no version {version}.")
            parts.insert(0, committed_parts[last_version])
        return parts

    def _due_for_folding(self, parts: list[_Part]) -> list[_Part]:
        sizes = [
            storage.total_size_bytes(self.warehouse.spark, part.folder)
            for part in parts
        ]
        return next(
            (
                parts[i:]
                for i, size in enumerate(sizes)
                if 2 * sum(sizes[i + 1 :]) >= size
            ),
            [],
        )

    def _rows(self, parts: list[_Part]) -> DataFrame:
        spark = self.warehouse.spark
        folders = [part.folder for part in parts]
        return (
            spark.read.schema(self.schema).parquet(*folders)
            if folders
            else literal_table(spark, [], self.schema)
        )
