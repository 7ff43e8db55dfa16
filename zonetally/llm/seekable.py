"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any zstd decoder can read the file as a single stream.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from zonetally.llm.texts import lengths_to_offsets

# Seek table constants and binary layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_FOOTER = "<IBI"
_ENTRY_DTYPE = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a file's seek table is invalid or does not match its contents."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream, keeping only their 12-byte seek table entries in memory."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = array("I")

    def add(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.extend((len(frame), len(content), _checksum(content)))
        return len(self._entries) // 3 - 1

    def finish(self) -> None:
        seek_table = np.array(self._entries, "<u4").tobytes()
        seek_table += struct.pack(
            _FOOTER, len(self._entries) // 3, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames. ``starts`` holds each frame's offset in the decompressed stream."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._at(footer_offset, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        table_size = n_frames * _ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._at(footer_offset - table_size, table_size), _ENTRY_DTYPE
        )
        self._positions = lengths_to_offsets(self._entries["compressed"])
        self.starts = lengths_to_offsets(self._entries["size"])

    def read(self, frame_index: int) -> bytes:
        compressed_size, size, checksum = self._entries[frame_index].item()
        try:
            content = zstandard.decompress(
                self._at(int(self._positions[frame_index]), compressed_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptFileError(f"Frame {frame_index} fails its checksum")
        return content

    def _at(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is shorter than its seek table")
        self._file.seek(offset)
        return self._file.read(size)
