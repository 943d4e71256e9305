"""Reader and writer for the Zstandard seekable format.

A file holds independent frames followed by a seek table of their sizes and checksums. The table is
a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from siteops.llm.arrays import lengths_to_offsets

# Magic numbers and layouts from the format specification. All integers are little-endian.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"  # skippable frame header: magic, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER_FORMAT, _ENTRY_FORMAT, _FOOTER_FORMAT)
)


class CorruptFileError(ValueError):
    """Raised when a file's seek table is missing or doesn't match its contents."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compress = zstandard.ZstdCompressor(level).compress
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._append(self._compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Write metadata as a skippable frame, which is excluded from the decompressed stream."""
        self._append(
            struct.pack(_HEADER_FORMAT, _NOTE_MAGIC, len(metadata)) + metadata, b""
        )

    def finish(self) -> None:
        n_frames = len(self._table) // _ENTRY_BYTES
        footer = struct.pack(_FOOTER_FORMAT, n_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        header = struct.pack(
            _HEADER_FORMAT, _TABLE_MAGIC, len(self._table) + len(footer)
        )
        self._stream.write(header + self._table + footer)

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(
            _ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Loads the seek table eagerly and reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        footer_start = file.seek(0, 2) - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_start, _FOOTER_BYTES)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError(
                "the file doesn't end with a seek table that has checksums"
            )
        table_start = footer_start - n_frames * _ENTRY_BYTES
        table = np.frombuffer(
            self._read(table_start, n_frames * _ENTRY_BYTES), "<u4"
        ).reshape(-1, 3)
        self._bounds = lengths_to_offsets(table[:, 0]).tolist()
        self._checksums = table[:, 2].tolist()
        if self._bounds[-1] + _HEADER_BYTES != table_start:
            raise CorruptFileError(
                "the frames in the seek table don't add up to the file"
            )
        self.content_sizes = table[:, 1].astype(np.int64)

    def contents(self, start_frame: int, stop_frame: int) -> list[bytes]:
        """Fetch a range of frames in a single read, decompress them and verify their checksums."""
        base_offset = self._bounds[start_frame]
        compressed = memoryview(
            self._read(base_offset, self._bounds[stop_frame] - base_offset)
        )
        contents = []
        for frame in range(start_frame, stop_frame):
            start = self._bounds[frame] - base_offset
            end = self._bounds[frame + 1] - base_offset
            try:
                contents.append(self._decompress(compressed[start:end]))
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {frame} can't be decompressed"
                ) from error
            if _checksum(contents[-1]) != self._checksums[frame]:
                raise CorruptFileError(f"frame {frame} fails its checksum")
        return contents

    def note(self, frame: int) -> bytes:
        start = self._bounds[frame] + _HEADER_BYTES
        return self._read(start, self._bounds[frame + 1] - start)

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(size)
