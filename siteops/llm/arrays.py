"""Helpers for ragged arrays within a task, stored as flat values and row ``offsets``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and value of each element."""
    offsets = lengths_to_offsets(lengths)
    range_indices = offsets_to_row_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def distinct_per_row(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new offsets and values."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return np.searchsorted(unique_indices, offsets), values[unique_indices]


def to_lists(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def to_binaries(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Encode each row as raw bytes, so Spark can move it without per-element processing."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binaries(
    binaries: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``to_binaries`` output into offsets and values. Strings yield their UTF-8 bytes."""
    binaries = binaries.cast(pa.large_binary())
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    _, byte_offsets, data = binaries.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(binaries) + 1, 8 * binaries.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return (byte_offsets - byte_offsets[0]) // values.itemsize, values


def to_structs(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, so high-order zero bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_array(compressed: bytes, dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts that exceed ``chunk_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))
