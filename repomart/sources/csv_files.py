"""Read delivered CSV files from storage in parallel, regardless of the size of a single file.

Spark reads a multiline CSV file in a single task, because a split cannot know whether it starts inside a quoted
field. This module reads the files as text lines instead, so Spark can split them freely. The first pass computes the
final quote state and record count of each chunk of lines for both possible starting states. A prefix scan over these
small summaries resolves the actual starting state of each split, and the second pass assembles and numbers the records
within each partition. Only records that cross a chunk boundary are shuffled. This is the conservative two-pass
approach from Ge et al., "Speculative distributed CSV data parsing for big data analytics" (2019).
"""

import re
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    first,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    when,
)

from repomart.session import ship_library
from repomart.sources.deliveries import (
    FIELD_PATTERN,
    HEADER_PATTERN,
    QUOTED_PATTERN,
    Delivery,
)
from repomart.sources.literals import literal_table
from repomart.sources.storage import Scratch, StoredFile, list_files

# Longer records are assumed to come from an unbalanced quote. They are rejected as fragments and never assembled.
MAX_RECORD_BYTES = 64 * 2**20

_ENDS_IN_QUOTES = rf'\A(?:{FIELD_PATTERN},)*+{QUOTED_PATTERN}*+"'
_TEXT_AFTER_QUOTES = (
    rf'\A(?:(?:{QUOTED_PATTERN}++|(?!")[^,]*+),)*+{QUOTED_PATTERN}++[^,]'
)

_FILE_SCHEMA = "path string, file_id long, file_name string, landed_at timestamp_ltz, is_hidden boolean"
_SPLIT_KEYS = ["file_id", "offset"]
_RECORD_KEYS = ["file_id", "record_no"]
_CHUNK_SCHEMA = """file_id long, offset long, position long, starts_with_header boolean,
    from_outside boolean, records_if_outside long, from_inside boolean, records_if_inside long"""
_FRAGMENT_SCHEMA = "file_id long, offset long, position long, record_no long, text string, is_whole boolean, is_closed boolean"


def read_csv_files(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> Delivery:
    """Read a file, directory or glob pattern as a delivery. File IDs are assigned in path order."""
    return read_numbered_files(
        spark, dict(enumerate(list_files(spark, path), 1)), Scratch(), max_record_bytes
    )


def read_numbered_files(
    spark: SparkSession,
    files_by_id: Mapping[int, StoredFile],
    scratch: Scratch,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Delivery:
    """Read files keyed by ``file_id`` as a delivery, which stays valid as long as the scratch tables exist.

    Every file is either loaded or rejected, including empty files and files that Spark treats as hidden. A rejected
    file is left in place, so its path is recorded instead of its text. A record is rejected with its full text if it
    has an unclosed quote, if it spans lines and has text directly after a closing quote, or if it is too long.
    """
    file_metadata = [
        (file.uri, file_id, file.name, file.modified_at, file.is_hidden)
        for file_id, file in files_by_id.items()
    ]
    # Safe to broadcast: one row per file (and below, per split) is no more than Spark holds to plan the scan.
    file_metadata = broadcast(literal_table(spark, file_metadata, _FILE_SCHEMA))
    lines_df = _read_lines(
        spark,
        [file.path for file in files_by_id.values() if not file.is_hidden],
        file_metadata,
    )
    splits_df = scratch.materialize(
        _resolve_split_states(
            lines_df.drop("line").mapInArrow(_summarize_chunks, _CHUNK_SCHEMA)
        )
    )
    accepted_df = lines_df.join(broadcast(splits_df.filter("has_header")), _SPLIT_KEYS)
    records_df = _assemble_records(
        scratch.materialize(
            accepted_df.mapInArrow(_extract_record_fragments, _FRAGMENT_SCHEMA)
        ),
        max_record_bytes,
    )

    header_checks_df = splits_df.select("file_id", "has_header").distinct()
    reason_expr = "CASE WHEN is_hidden THEN 'hidden_name' WHEN NOT has_header THEN 'bad_header' ELSE 'empty' END AS status"
    rejected_df = file_metadata.join(header_checks_df, "file_id", "left").filter(
        "has_header IS NOT TRUE"
    )
    entries_df = records_df.unionByName(
        rejected_df.selectExpr("file_id", reason_expr, "path AS text"),
        allowMissingColumns=True,
    )
    return Delivery(entries_df.join(file_metadata, "file_id").drop("path", "is_hidden"))


def _read_lines(
    spark: SparkSession, paths: list[str], file_metadata: DataFrame
) -> DataFrame:
    """Read lines and flag whether each ends inside quotes when starting ``from_outside`` or ``from_inside`` them."""
    ship_library(spark)
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    lines_df = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        "value AS line",
    )
    line = col("line")
    return lines_df.join(file_metadata, "path").select(
        *_SPLIT_KEYS,
        monotonically_increasing_id().alias("position"),
        line,
        line.isin("", "\r").alias("is_blank"),
        line.rlike(rf"\A{HEADER_PATTERN}\r?\z").alias("is_header"),
        line.rlike(_ENDS_IN_QUOTES).alias("from_outside"),
        concat(lit('"'), line).rlike(_ENDS_IN_QUOTES).alias("from_inside"),
    )


def _resolve_split_states(chunks_df: DataFrame) -> DataFrame:
    """Compute for each split whether its file ``has_header``, whether it ``starts_inside`` quotes, and ``records_before``.

    A chunk preserves, toggles or resets the quote state, so the state is the last reset value with later toggles applied.
    """
    file_window = Window.partitionBy("file_id").orderBy("offset", "position")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_reset = last(
        expr("IF(from_outside = from_inside, int(from_inside) + flips, NULL)"), True
    ).over(file_window)
    record_count = expr("IF(starts_inside, records_if_inside, records_if_outside)")
    return (
        chunks_df.withColumn(
            "flips",
            count_if(expr("from_outside AND NOT from_inside")).over(file_window),
        )
        .withColumn(
            "ends_inside", (coalesce(last_reset, lit(0)) + col("flips")) % 2 == 1
        )
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .withColumn(
            "has_header", first("starts_with_header", True).over(full_file_window)
        )
        .withColumn("offset_before", lag("offset", default=-1).over(file_window))
        .filter("offset > offset_before")
        .select(*_SPLIT_KEYS, "has_header", "starts_inside", "records_before")
    )


def _assemble_records(fragments_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble records that span chunk boundaries and assign a ``status`` to every record."""
    spanning_df = fragments_df.filter("NOT is_whole")
    spanning_df = spanning_df.join(
        spanning_df.groupBy(*_RECORD_KEYS).agg(
            F.sum(octet_length("text") + 1).alias("size")
        ),
        _RECORD_KEYS,
    )
    assembled_df = (
        spanning_df.filter(col("size") <= max_record_bytes)
        .groupBy(*_RECORD_KEYS)
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(offset, position, text))).text, '\n') AS text"
            ),
            expr("any(is_closed) AS is_closed"),
        )
    )
    text = regexp_replace("text", r"\r\z", "")
    status = (
        when(octet_length("text") >= max_record_bytes, "too_long")
        .when(
            ~col("is_closed")
            | col("text").contains("\n") & text.rlike(_TEXT_AFTER_QUOTES),
            "broken_quotes",
        )
        .otherwise("ok")
    )
    complete_df = (
        fragments_df.filter("is_whole").select(assembled_df.columns).union(assembled_df)
    )
    oversized_df = spanning_df.filter(col("size") > max_record_bytes).select(
        *_RECORD_KEYS, lit("too_long"), "text"
    )
    return complete_df.select(
        *_RECORD_KEYS, status.alias("status"), text.alias("text")
    ).union(oversized_df)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Yield ``(first_row, chunk)`` for each run of consecutive lines from the same split within a batch."""
    for batch in batches:
        split_changes = np.diff(batch["file_id"].to_numpy()) | np.diff(
            batch["offset"].to_numpy()
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(split_changes) + 1), len(batch)]
        ):
            yield batch.slice(start, 1).to_pylist()[0], batch.slice(start, end - start)


def _track_quote_state(
    chunk: pa.RecordBatch, starts_inside: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each line ends inside quotes and whether it ends a record. State propagates as it does for chunks."""
    from_outside, from_inside, is_blank = (
        chunk[name].to_numpy(False)
        for name in ("from_outside", "from_inside", "is_blank")
    )
    toggle_counts = np.cumsum(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(chunk)), -1)
    )
    ends_inside = (
        np.where(
            last_reset_index < 0,
            starts_inside,
            (from_inside + toggle_counts)[last_reset_index],
        )
        + toggle_counts
    ) % 2 == 1
    return ends_inside, ~ends_inside & ~is_blank


def _summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_row, chunk in _iter_chunks(batches):
        summary = {name: [first_row[name]] for name in (*_SPLIT_KEYS, "position")}
        starts_with_header = chunk["is_header"].filter(pc.invert(chunk["is_blank"]))[:1]
        summary["starts_with_header"] = pa.array(
            starts_with_header.to_pylist() or [None], pa.bool_()
        )
        for start_state in ("outside", "inside"):
            ends_inside, ends_record = _track_quote_state(
                chunk, start_state == "inside"
            )
            summary |= {
                f"from_{start_state}": ends_inside[-1:],
                f"records_if_{start_state}": [ends_record.sum()],
            }
        yield pa.record_batch(summary)


def _extract_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each record within a chunk. The header is record 0 and is dropped."""
    split_key = None
    for first_row, chunk in _iter_chunks(batches):
        if split_key != (split_key := (first_row["file_id"], first_row["offset"])):
            starts_inside = first_row["starts_inside"]
            records_before = first_row["records_before"]
        ends_inside, ends_record = _track_quote_state(chunk, starts_inside)
        line_indices = np.flatnonzero(ends_inside | ends_record)
        record_numbers, record_starts = np.unique(
            (records_before + np.cumsum(ends_record) - ends_record)[line_indices],
            return_index=True,
        )
        list_offsets = np.append(record_starts, len(line_indices))
        is_closed = ends_record[line_indices[list_offsets[1:] - 1]]
        record_lines = pa.ListArray.from_arrays(
            list_offsets, chunk["line"].take(line_indices)
        )
        fragments = {
            name: chunk[name].take(line_indices[record_starts])
            for name in (*_SPLIT_KEYS, "position")
        } | {
            "record_no": record_numbers,
            "text": pc.binary_join(record_lines, pa.scalar("\n", chunk["line"].type)),
            "is_whole": is_closed
            & ((record_numbers > records_before) | (not starts_inside)),
            "is_closed": is_closed,
        }
        yield pa.record_batch(fragments).filter(record_numbers > 0)
        starts_inside = ends_inside[-1]
        records_before = records_before + ends_record.sum()
