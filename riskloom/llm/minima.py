"""Compute per-set minima under many independent hash functions without evaluating every hash.

Each element seeds a Poisson process whose points are assigned to random slots. The element's first
point in a slot is its hash value for that slot: exponentially distributed with rate 1, and
independent across slots. Points are generated in increasing order, so only the earliest can be a
minimum. A set of n elements therefore needs about n + m log m draws for m slots instead of n * m.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)

_SLOT_BITS = 20
_DRAWS_PER_PASS = 8192


class Minima(NamedTuple):
    """Minimum hash values and their key indices, indexed by rank, set and slot.

    Sets with too few elements are padded with infinity in ``values`` and -1 in ``places``.
    """

    values: np.ndarray
    places: np.ndarray


def compute_slot_minima(
    keys: np.ndarray, sizes: np.ndarray, n_slots: int, depth: int = 1
) -> Minima:
    """Return the ``depth`` smallest hash values per set and slot, with their indices in ``keys``.

    ``keys`` concatenates the distinct 64-bit elements of each set; ``sizes`` gives the set sizes.
    """
    shape = (depth, len(sizes), n_slots)
    min_values = np.full((depth, len(sizes) * n_slots), np.inf)
    min_indices = np.full(min_values.shape, -1)
    set_indices = sizes_to_parent_indices(sizes)
    offsets = sizes_to_offsets(sizes)
    # This many points fills all slots for nearly every set; the rest are retried with more.
    n_points = n_slots * (np.log(n_slots) + 2.5 * depth)
    pending = np.flatnonzero(sizes)
    while len(pending):
        key_indices = ranges(offsets[pending], sizes[pending])
        cutoffs = np.repeat(n_points / sizes[pending], sizes[pending])
        key_indices, slots, times = _generate_points_before(
            keys[key_indices], key_indices, cutoffs, n_slots
        )
        flat_slots = set_indices[key_indices] * n_slots + slots
        for rank in range(depth):
            if rank:
                remaining = np.flatnonzero(
                    key_indices != min_indices[rank - 1][flat_slots]
                )
                key_indices = key_indices[remaining]
                flat_slots = flat_slots[remaining]
                times = times[remaining]
            np.minimum.at(min_values[rank], flat_slots, times)
            min_points = np.flatnonzero(times == min_values[rank][flat_slots])
            min_indices[rank][flat_slots[min_points]] = key_indices[min_points]
        n_filled = (min_indices >= 0).reshape(shape).sum(axis=(0, 2))
        pending = np.flatnonzero(n_filled < np.minimum(sizes, depth) * n_slots)
        n_points *= 2
    return Minima(min_values.reshape(shape) / n_slots, min_indices.reshape(shape))


def _generate_points_before(
    keys: np.ndarray, key_indices: np.ndarray, cutoffs: np.ndarray, n_slots: int
) -> list[np.ndarray]:
    """Return the key index, slot and arrival time of every point before its key's cutoff."""
    chunks = []
    last_times, n_drawn = 0.0, 0
    while len(keys):
        n_steps = max(1, _DRAWS_PER_PASS // len(keys))
        steps = np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)
        random_bits = mix64(keys + (steps * GOLDEN_GAMMA)[:, None])
        times = -np.log(
            ((random_bits >> _SLOT_BITS).view(np.int64) + 0.5)
            * 2.0 ** (_SLOT_BITS - 64)
        )
        times[0] += last_times
        if n_steps > 1:
            np.cumsum(times, axis=0, out=times)
        is_before_cutoff = times < cutoffs
        point_indices = np.flatnonzero(is_before_cutoff)
        slots = (
            (random_bits.ravel()[point_indices] & (1 << _SLOT_BITS) - 1) * n_slots
        ) >> _SLOT_BITS
        chunks.append(
            (
                key_indices[point_indices % len(keys)],
                slots.view(np.int64),
                times.ravel()[point_indices],
            )
        )
        active = np.flatnonzero(is_before_cutoff[-1])
        keys = keys[active]
        key_indices = key_indices[active]
        cutoffs = cutoffs[active]
        last_times = times[-1][active]
        n_drawn = n_drawn + n_steps
    return [np.concatenate(column) for column in zip(*chunks)]
