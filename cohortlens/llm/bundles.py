"""Read and write record bundles in the seekable Zstandard format, compatible with plain ``zstd``.

A bundle is a sequence of independent frames, each containing whole records. It ends with two
skippable frames: a directory that maps each record id to a frame and an offset within it, and the
seek table with the size of every frame. Reading a record requires only this trailer and one frame.
"""

from __future__ import annotations

import json
import struct
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for the two skippable frame types and the seek table footer.
DIRECTORY_FRAME_MAGIC = 0x184D2A50
SEEK_TABLE_FRAME_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class RecordLocation(NamedTuple):
    """The position of a record within a decompressed frame."""

    frame: int
    offset: int
    length: int


class BundleWriter:
    """Appends records to a stream, flushing a frame once it reaches ``frame_bytes``."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._sizes: list[tuple[int, int]] = []
        self._directory: dict[str, RecordLocation] = {}
        self.record_bytes = 0

    def add(self, record_id: str, record: bytes) -> RecordLocation:
        """Append one record. Records are never split, so a frame may exceed ``frame_bytes``."""
        location = RecordLocation(len(self._sizes), len(self._pending), len(record))
        self._directory[record_id] = location
        self._pending += record
        self.record_bytes += len(record)
        if len(self._pending) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> None:
        """Write the last frame, the directory and the seek table."""
        self._close_frame()
        directory = self._compressor.compress(json.dumps(self._directory).encode())
        self._write(_pack_skippable_frame(DIRECTORY_FRAME_MAGIC, directory), 0)
        entries = b"".join(struct.pack(_ENTRY_FORMAT, *sizes) for sizes in self._sizes)
        footer = struct.pack(_FOOTER_FORMAT, len(self._sizes), 0, SEEKABLE_MAGIC)
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_FRAME_MAGIC, entries + footer)
        )

    def _close_frame(self) -> None:
        if self._pending:
            self._write(self._compressor.compress(self._pending), len(self._pending))
            self._pending.clear()

    def _write(self, frame: bytes, decompressed_size: int) -> None:
        self._stream.write(frame)
        self._sizes.append((len(frame), decompressed_size))


class BundleReader:
    """Random access to a bundle's frames. Raises ``ValueError`` for a truncated or non-bundle file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        entry_size = struct.calcsize(_ENTRY_FORMAT)
        footer_offset = file.seek(0, 2) - footer_size
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, footer_size)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the bundle does not end in a seek table")
        seek_table = self._read(
            footer_offset - num_frames * entry_size, num_frames * entry_size
        )
        self._starts = [
            0,
            *accumulate(
                size for size, _ in struct.iter_unpack(_ENTRY_FORMAT, seek_table)
            ),
        ]
        self.frame_count = num_frames - 1

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        return zstandard.decompress(self._stored_frame(index))

    def directory(self) -> dict[str, RecordLocation]:
        """Return the mapping from record id to location."""
        compressed = self._stored_frame(self.frame_count)[
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]
        return {
            key: RecordLocation(*loc)
            for key, loc in json.loads(zstandard.decompress(compressed)).items()
        }

    def _stored_frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._read(start, end - start)

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise ValueError("the bundle is shorter than its seek table")
        self._file.seek(start)
        return self._file.read(size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload
