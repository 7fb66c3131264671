"""Read and write the seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress these files sequentially. The seek table stores frame sizes for random access.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# The format's magic numbers, and the descriptor flag indicating that seek table entries include a checksum.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_TABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    def __init__(self, sink: BinaryIO, level: int = 3):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []
        self.size = 0

    def add(self, content: bytes) -> int:
        """Write ``content`` as the next frame and return its index."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        self.size += len(frame)
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Random-access frame reader.

    Raises ``ValueError`` if the file is truncated or a frame does not match its seek table entry.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        source.seek(-_FOOTER_BYTES, os.SEEK_END)
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, source.read(_FOOTER_BYTES)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        source.seek(-_FOOTER_BYTES - num_frames * _ENTRY_BYTES, os.SEEK_END)
        self._entries = list(
            struct.iter_unpack(_ENTRY, source.read(num_frames * _ENTRY_BYTES))
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, content_size, checksum = self._entries[index]
        self._source.seek(self._starts[index])
        try:
            content = self._decompressor.decompress(
                self._source.read(compressed_size), max_output_size=content_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
