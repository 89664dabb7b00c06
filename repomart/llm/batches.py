"""Helpers for running vectorized text operations in Spark tasks on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repomart.llm.arrays import run_offsets
from repomart.session import ship_library

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Target text size per slice; a single long text may exceed it. The per-row overhead also caps the row count.
SLICE_BYTES = 2**20
_BYTES_PER_ROW = 256

# Spark keeps several off-heap copies of an Arrow batch, which add up to a gigabyte at the default batch size.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES


def sanitize_text(column: str | Column = "text") -> Column:
    """Return the column aliased as ``text``, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(column, lit(""))).alias("text")


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        slice_offsets = run_offsets((np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES)
        for start, end in zip(slice_offsets, slice_offsets[1:]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice to any number of output rows without a shuffle. Expects ``text`` from ``sanitize_text``."""
    return map_partitions(df, lambda batches: map(func, iter_slices(batches)), schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
) -> Column:
    """Apply ``func`` to the sanitized text as a scalar Arrow UDF. The other columns stay in the JVM."""
    _prepare_session(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in iter_slices([pa.record_batch({"text": texts})])
            ]
        )

    return arrow_udf(apply, return_type)(sanitize_text(text))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns keyed by name."""
    _prepare_session(df.sparkSession)
    arrow_schema = _to_arrow_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns keyed by name. The caller must limit group sizes."""
    _prepare_session(df.sparkSession)
    arrow_schema = _to_arrow_schema(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_library(spark)


def _to_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )
