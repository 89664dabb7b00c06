"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Custom metadata is stored in a skippable frame just before the seek table. Any Zstandard decoder skips both and
returns the concatenated contents of the data frames.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from repomart.llm.arrays import lengths_to_offsets, run_offsets

# Magic numbers and binary layouts defined by the format.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

_BYTES_PER_READ = 8 * 2**20


class CorruptFileError(ValueError):
    """The file is not in the seekable format, or a frame does not match its checksum."""


class FrameWriter:
    """Appends frames to a stream. The file is valid once ``finish`` has been called."""

    def __init__(self, stream: pa.NativeFile, level: int = 3) -> None:
        self._stream, self._entries = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self.size = 0

    def add(self, content: bytes) -> None:
        """Write a frame that can be decompressed independently."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata and the seek table."""
        self._write(
            _build_skippable_frame(
                _METADATA_MAGIC, self._compressor.compress(metadata)
            ),
            content=b"",
        )
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))
        self.size += len(frame)


class FrameReader:
    """Loads the seek table from the end of a file, then reads only the requested frames."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or n_frames * _ENTRY.size > table_end:
            raise CorruptFileError("The file does not end with a seek table.")
        seek_table = file.read_at(
            n_frames * _ENTRY.size, table_end - n_frames * _ENTRY.size
        )
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._frame_bounds = lengths_to_offsets(compressed_sizes)
        self.content_bounds = lengths_to_offsets(content_sizes[:-1])

    def metadata(self) -> bytes:
        """Return the metadata passed to ``FrameWriter.finish``."""
        start = self._frame_bounds[-2] + _SKIPPABLE_HEADER.size
        end = self._frame_bounds[-1]
        return self._decompress(self._file.read_at(end - start, start))

    def frames(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Yield frame indices and checksum-verified contents, coalescing adjacent reads. ``indices`` must ascend."""
        gaps_before = indices - np.arange(len(indices))
        run_bounds = run_offsets(
            gaps_before + self.content_bounds[indices] // _BYTES_PER_READ
        )
        for run in (
            indices[start:end] for start, end in zip(run_bounds, run_bounds[1:])
        ):
            bounds = self._frame_bounds[run[0] : run[-1] + 2].tolist()
            data = self._file.read_at(bounds[-1] - bounds[0], bounds[0])
            contents = [
                self._decompress(data[a - bounds[0] : b - bounds[0]])
                for a, b in zip(bounds, bounds[1:])
            ]
            if list(map(_checksum, contents)) != self._checksums[run].tolist():
                raise CorruptFileError(
                    "A frame does not match its checksum in the seek table."
                )
            yield run, contents

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"A frame cannot be decompressed: {error}"
            ) from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
