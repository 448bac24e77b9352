"""Hashing and indexing of ragged arrays: short sequences concatenated in one flat NumPy array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``values``, reading 8-byte chunks."""
    padded_bytes = values.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,))
    n_bytes = (ends - starts) * values.itemsize
    n_chunks = (n_bytes + 7) >> 3
    offsets = sizes_to_offsets(n_chunks)
    byte_offsets = ranges(0, n_chunks) << 3
    chunks = uint64_view[np.repeat(starts * values.itemsize, n_chunks) + byte_offsets]
    chunks[offsets[1:] - 1] &= _LOW_BYTES[((n_bytes - 1) & 7) + 1]
    chunks += (byte_offsets + 1).view(np.uint64) * GOLDEN_GAMMA
    return mix64(np.add.reduceat(mix64(chunks), offsets[:-1]) + n_bytes.view(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padded past the end."""
    hashes = values.copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += values[shift:]
    return mix64(hashes)
