"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially and will ignore the seek table.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class FrameWriter:
    """Buffers whole records into frames, flushing each frame once it reaches `frame_bytes` uncompressed."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3):
        self.size = 0
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append `record` and return its frame index and its offset within the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> None:
        if self._pending:
            self._close_frame()
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(
                _ENTRY_FORMAT, len(frame), len(self._pending), _checksum(self._pending)
            )
        )
        self.size += len(frame)
        self._pending = bytearray()


class FrameReader:
    """Random access to a file written by `FrameWriter`. Reads only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile):
        footer_pos = file.size() - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_pos)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums")
        table_bytes = num_frames * struct.calcsize(_ENTRY_FORMAT)
        self._file = file
        self._entries = list(
            struct.iter_unpack(
                _ENTRY_FORMAT, file.read_at(table_bytes, footer_pos - table_bytes)
            )
        )
        self._offsets = list(
            accumulate(
                (compressed_size for compressed_size, _, _ in self._entries), initial=0
            )
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        content = zstandard.decompress(
            self._file.read_at(compressed_size, self._offsets[index])
        )
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(
                f"Frame {index} does not match its entry in the seek table"
            )
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
