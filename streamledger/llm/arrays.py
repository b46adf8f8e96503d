"""Ragged arrays stored as flat NumPy arrays, for vectorised processing inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, avoiding per-element overhead in Spark."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``to_blobs`` into flat values and list sizes."""
    buffers = blobs.to_numpy(zero_copy_only=False)
    sizes = (
        np.fromiter(map(len, buffers), np.int64, len(buffers))
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(buffers), dtype), sizes
