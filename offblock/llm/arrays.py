"""Task-local ragged array helpers: flat NumPy values with offsets, and conversions to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Bytes of text processed per chunk. Temporary arrays use roughly 20x this much memory.
CHUNK_BYTES = 4 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on every key."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers to distribute them evenly."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment into one binary value, which Spark shuffles much faster than one row per element."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values (bytes for strings) and offsets of a packed column. Nulls are treated as empty."""
    column = to_contiguous_array(column.cast(pa.large_binary())).fill_null(b"")
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list column. Nulls are treated as empty."""
    lists = to_contiguous_array(lists)
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def iter_chunk_slices(
    offsets: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive segments, each with at most ``chunk_size`` values excluding its last segment."""
    boundaries = run_offsets(offsets[:-1] // chunk_size) if len(offsets) > 1 else (0, 0)
    return (slice(int(start), int(end)) for start, end in pairwise(boundaries))


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_size`` bytes in their ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_chunk_slices(unpack(batch["text"])[1], chunk_size)
        )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a numeric list column to a zero-padded matrix with one row per list."""
    values, offsets = from_lists(vectors)
    values = values.to_numpy()
    matrix = np.zeros((len(offsets) - 1, width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
