"""Test writing token IDs to seekable files and reading them back."""

import io
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from repomart.llm import token_store
from repomart.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from repomart.llm.token_store import read_tokens, write_tokens
from repomart.sources.literals import literal_table
from tests.compare import sorted_rows
from tests.llm.corpus import (
    documents_frame,
    make_documents,
    odd_documents,
    plain_encoding,
    prose,
    load_vocabulary,
)

CONTENTS = [b"first" * 50, b"", b"third" * 50]


def make_seekable_file() -> bytearray:
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for content in CONTENTS:
        writer.add(content)
    writer.finish(b"about")
    return bytearray(stream.getvalue())


def read(data: bytes, *frame_indices: int) -> list[bytes]:
    return [
        content
        for _, batch in FrameReader(pa.BufferReader(data)).frames(
            np.array(frame_indices)
        )
        for content in batch
    ]


def test_seekable_file_is_readable_by_standard_zstd_decoder():
    data = make_seekable_file()
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(CONTENTS)
    assert struct.unpack("<IBI", data[-9:]) == (4, 0x80, 0x8F92EAB1)
    assert (
        FrameReader(pa.BufferReader(data)).metadata() == b"about"
        and read(data, 0, 2) == CONTENTS[::2]
    )


@pytest.mark.parametrize("place", [12, -9 - 4 * 12 + 8], ids=["frame", "checksum"])
def test_corruption_is_detected_and_isolated_to_one_frame(place):
    data = make_seekable_file()
    data[place] ^= 0xFF  # Deliberately corrupt one byte.
    assert read(data, 1, 2) == CONTENTS[1:]
    with pytest.raises(CorruptFileError):
        read(data, 0)


@pytest.mark.parametrize("length", [0, -1])
def test_rejects_truncated_file(length):
    with pytest.raises(CorruptFileError):
        read(make_seekable_file()[:length], 0)


@pytest.mark.parametrize("end_id", [0, 70_000], ids=["two_bytes", "four_bytes"])
def test_full_and_filtered_reads_round_trip_in_doc_id_order(
    spark, tmp_path, configure, end_id
):
    configure("spark.sql.adaptive.enabled", False)
    store_path = tmp_path / "token store"
    rows = [*odd_documents(), *make_documents(map(prose, range(100)))][::-1]
    write_tokens(
        documents_frame(spark, rows),
        str(store_path),
        load_vocabulary(),
        end_id,
        file_bytes=2000,
    )
    # Simulate a partial file left by a task attempt whose executor was lost.
    Path(store_path, "frames", "0000000-00000-0.zst").write_bytes(b"broken off")

    expected, start = [], 0
    for row in sorted(rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"])):
        ids = [*plain_encoding(row["text"]).ids, end_id]
        expected.append(
            (row["doc_id"], start, len(ids), np.array(ids, "<u4").tobytes())
        )
        start += len(ids)
    assert len(list(store_path.glob("frames/*.zst"))) > 20
    assert sorted_rows(read_tokens(spark, str(store_path))) == expected

    doc_ids_df = literal_table(
        spark,
        [(doc_id,) for doc_id in (7, 7, 8, 99, 9103, 555, None, -(2**63))],
        "doc_id long",
    )
    expected_subset = [row for row in expected if row[0] in (7, 8, 99, 9103, -(2**63))]
    assert (
        sorted_rows(read_tokens(spark, str(store_path), doc_ids_df)) == expected_subset
    )


def test_filtered_read_with_more_files_than_fence_pointers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "FENCES", 3)
    rows = make_documents(prose(seed, 10) for seed in range(120))[::2]
    write_tokens(
        documents_frame(spark, rows),
        str(tmp_path),
        load_vocabulary(),
        0,
        file_bytes=150,
    )
    assert len(list(tmp_path.glob("frames/*.zst"))) > 15

    filtered_df = read_tokens(
        spark, str(tmp_path), spark.range(-30, 150, 3).toDF("doc_id")
    )

    expected = [
        (
            row["doc_id"],
            np.array([*plain_encoding(row["text"]).ids, 0], "<u4").tobytes(),
        )
        for row in rows[::3]
    ]
    assert sorted_rows(filtered_df.select("doc_id", "ids")) == expected


def test_reads_empty_store_and_rejects_overwrite(spark, tmp_path):
    write_tokens(documents_frame(spark, []), str(tmp_path), load_vocabulary(), 0)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    assert read_tokens(spark, str(tmp_path), spark.range(3).toDF("doc_id")).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(
            documents_frame(spark, make_documents(["a"])),
            str(tmp_path),
            load_vocabulary(),
            0,
        )
