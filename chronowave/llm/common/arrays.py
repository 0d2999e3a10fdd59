"""Numpy helpers for hashing and for flat (ragged) arrays with one segment per document."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64)
    values += _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive hashes."""
    return mix64(first * _GOLDEN_GAMMA + second)


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, by default to a hash of the sequence.

    The window doubles in each step, and the two halves of the last step may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of windows that fit in one segment, and their per-segment bounds."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), sizes_to_bounds(counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. Sums of hashes wrap around on overflow."""
    non_empty = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty])
    sums = np.zeros(len(bounds) - 1, non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_start_mask(values: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
    """Return a mask of values that differ from the previous value or start a segment."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    if bounds is not None:
        is_run_start[bounds] = True
    return is_run_start[:-1]


def distinct_by_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values, bounds)
    return values[is_run_start], sizes_to_bounds(segment_sums(is_run_start, bounds))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of one segment per value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def compressed(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, byte-shuffling first so small values compress well."""
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def decompressed(block: bytes, size: int) -> np.ndarray:
    """Decompress a block of ``size`` integers produced by :func:`compressed`."""
    byte_planes = np.frombuffer(
        pa.decompress(block, 8 * size, "zstd", asbytes=True), np.uint8
    )
    return byte_planes.reshape(8, size).T.flatten().view("<i8")


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
