"""Store a tokenized corpus in compressed files that support random access by document.

A store is a folder with ``frames/*.zst`` and a Parquet ``manifest``. Each document is one Zstandard frame of
little-endian token ids, two bytes wide if the vocabulary allows it and four otherwise. Documents are sorted by
``doc_id`` within each file and across files in filename order. Each task attempt writes its own files, and only those
listed in the manifest are read. Spark commits the manifest, so failed or retried tasks cannot duplicate or lose data.

The folder must be on a file system that both Spark and Arrow can access with the same URI.
"""

import struct
from collections.abc import Iterator
from itertools import count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, last, when, xxhash64

from repomart.llm.arrays import lengths_to_offsets, run_offsets
from repomart.llm.batches import Columns, map_partitions, sanitize_text, iter_slices
from repomart.llm.encoding import TOKEN_ID_DTYPE, Vocabulary, serialize_token_ids
from repomart.llm.seekable import FrameReader, FrameWriter
from repomart.llm.text import TextBatch
from repomart.operators.order_statistics import value_positions
from repomart.operators.ranking import top_n
from repomart.sources.storage import materialize, qualify_path

FILE_BYTES = 256 * 2**20

# Maximum number of doc_id range boundaries sent to each task for document lookups, regardless of the file count.
FENCES = 10_000

_MANIFEST_SCHEMA = (
    "task long, file string, first_doc_id long, last_doc_id long, n_tokens long"
)
_FILE_ASSIGNMENTS_SCHEMA = "doc_id long, file string, start long, stretch long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# File metadata layout: token id width in bytes, number of leading null doc ids, then the non-null doc ids.
_HEADER = struct.Struct("<QQ")
_DOC_ID_DTYPE = np.dtype("<i8")


def write_tokens(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize all documents (``doc_id``, ``text``), append ``end_id`` to each, and write them to a new store.

    Null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored, sorted by text, and rows
    with null ids come first. Other columns are ignored, and empty input produces a store with no frame files.
    """
    folder = qualify_path(documents.sparkSession, folder)
    partitioned = documents.select("doc_id", sanitize_text()).repartitionByRange(
        "doc_id"
    )
    manifest = map_partitions(
        partitioned.sortWithinPartitions("doc_id", "text"),
        lambda batches: _write_files(batches, folder, vocabulary, end_id, file_bytes),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those whose ``doc_id`` is in ``wanted``, without decompressing other frames.

    ``start`` is the document's token offset in the store, and ``ids`` holds its ``n_tokens`` token ids as
    little-endian unsigned 32-bit integers. Unknown, null or duplicate ids in ``wanted`` add no rows. A corrupt
    frame fails the job.
    """
    folder = qualify_path(spark, folder)
    manifest = _with_start_offsets(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    )
    requests = (
        manifest.select("file", "start")
        if wanted is None
        else _build_read_requests(manifest, wanted)
    )
    partitioned = requests.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file"
    )
    return map_partitions(
        partitioned.sortWithinPartitions("file"),
        lambda batches: _read_files(batches, folder),
        _DOCUMENTS_SCHEMA,
    )


def _resolve_frames_dir(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder}/frames", safe="/:@"))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_bytes: int,
) -> Iterator[Columns]:
    byte_width = 2 if max(vocabulary.largest_id(), end_id) < 2**16 else 4
    frames = _encode_frames(batches, vocabulary, end_id, byte_width)
    task = TaskContext.get()
    file_system, path = _resolve_frames_dir(folder)
    file_system.create_dir(path)
    doc_id, content = next(frames, (None, None))
    for file_index in count():
        if content is None:
            return
        file_name = (
            f"{task.partitionId():07d}-{file_index:05d}-{task.taskAttemptId()}.zst"
        )
        doc_ids = []
        n_tokens = 0
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=2**20
        ) as stream:
            writer = FrameWriter(stream)
            # Keep rows with the same id in one file, since a lookup reads only one file per id.
            while content is not None and (
                writer.size < file_bytes or doc_id == doc_ids[-1]
            ):
                writer.add(content)
                doc_ids.append(doc_id)
                n_tokens += len(content) // byte_width
                doc_id, content = next(frames, (None, None))
            n_null_ids = doc_ids.count(None)
            writer.finish(
                _HEADER.pack(byte_width, n_null_ids)
                + np.array(doc_ids[n_null_ids:], _DOC_ID_DTYPE).tobytes()
            )
        yield {
            "task": [task.partitionId()],
            "file": [file_name],
            "first_doc_id": [min(doc_ids[n_null_ids:], default=None)],
            "last_doc_id": doc_ids[-1:],
            "n_tokens": [n_tokens],
        }


def _encode_frames(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    byte_width: int,
) -> Iterator[tuple[int | None, bytes]]:
    for batch in iter_slices(batches):
        token_ids, bounds = vocabulary.ids(TextBatch.of(batch["text"]), end_id)
        data = token_ids.astype(f"<u{byte_width}").tobytes()
        byte_offsets = (bounds * byte_width).tolist()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), byte_offsets, byte_offsets[1:]
        ):
            yield doc_id, data[start:end]


def _with_start_offsets(manifest: DataFrame) -> DataFrame:
    """Add each file's global token offset: the total tokens of earlier tasks and of earlier files in the same task."""
    task_offsets = value_positions(manifest, [], "task", weight="n_tokens").select(
        "task", "rows_below"
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("file"))
    return manifest.join(task_offsets, "task").withColumn(
        "start", col("rows_below") + running_total - col("n_tokens")
    )


def _build_read_requests(manifest: DataFrame, wanted: DataFrame) -> DataFrame:
    """Map each requested id to the only file that can contain it: the first with ``last_doc_id >= doc_id``.

    The last ids of at most ``FENCES`` sampled files split the id space into file-aligned ranges. Each range is a
    separate window partition scanned in descending order, so the manifest is neither collected nor broadcast.
    """
    manifest = materialize(manifest.filter("last_doc_id IS NOT NULL"))
    min_id, max_id = manifest.selectExpr(
        "min(first_doc_id)", "max(last_doc_id)"
    ).first()
    doc_ids = (
        wanted.select(col("doc_id").cast("long"))
        .filter(col("doc_id").between(min_id, max_id))
        .distinct()
    )
    file_ends = manifest.selectExpr("last_doc_id AS doc_id", "file", "start")
    range_bounds = np.sort(
        top_n(file_ends.select("doc_id"), [xxhash64("doc_id")], FENCES)
        .toArrow()["doc_id"]
        .to_numpy()
    )

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            range_ids = np.searchsorted(range_bounds, batch["doc_id"].to_numpy())
            yield dict(zip(batch.column_names, batch.columns), stretch=range_ids)

    with_ranges = map_partitions(
        file_ends.unionByName(doc_ids, allowMissingColumns=True),
        assign_ranges,
        _FILE_ASSIGNMENTS_SCHEMA,
    )
    descending_window = Window.partitionBy("stretch").orderBy(
        desc("doc_id"), desc_nulls_last("file")
    )
    file_entry = when(col("file").isNotNull(), F.struct("file", "start"))
    with_files = with_ranges.withColumn(
        "holder", last(file_entry, ignorenulls=True).over(descending_window)
    )
    return with_files.filter("file IS NULL").select("holder.*", "doc_id")


def _read_files(requests: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    file_system, path = _resolve_frames_dir(folder)
    for batch in requests:
        run_bounds = run_offsets(batch["start"].to_numpy())
        for run_start, run_end in zip(run_bounds, run_bounds[1:]):
            wanted = (
                batch["doc_id"][run_start:run_end]
                if "doc_id" in batch.column_names
                else None
            )
            with file_system.open_input_file(
                f"{path}/{batch['file'][run_start].as_py()}"
            ) as file:
                yield from _read_file(
                    FrameReader(file), batch["start"][run_start].as_py(), wanted
                )


def _read_file(
    reader: FrameReader, start: int, wanted: pa.Array | None
) -> Iterator[Columns]:
    metadata = reader.metadata()
    byte_width, n_null_ids = _HEADER.unpack_from(metadata)
    non_null_ids = pa.array(np.frombuffer(metadata, _DOC_ID_DTYPE, offset=_HEADER.size))
    doc_ids = pa.concat_arrays([pa.nulls(n_null_ids, pa.int64()), non_null_ids])
    selected_indices = (
        np.arange(len(doc_ids))
        if wanted is None
        else np.flatnonzero(pc.is_in(doc_ids, wanted))
    )
    for frame_indices, contents in reader.frames(selected_indices):
        n_tokens = np.array([len(content) // byte_width for content in contents])
        token_ids = np.frombuffer(b"".join(contents), f"<u{byte_width}").astype(
            TOKEN_ID_DTYPE
        )
        yield {
            "doc_id": doc_ids.take(frame_indices),
            "start": start + reader.content_bounds[frame_indices] // byte_width,
            "n_tokens": n_tokens,
            "ids": serialize_token_ids(token_ids, lengths_to_offsets(n_tokens)),
        }
