"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch and its joint estimator.

Each register stores the minimum of a set's exponentially distributed hash values, quantised to
powers of ``BASE``. The probability that two sets match in a register is approximately their Jaccard
similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.llm.minima import compute_slot_minima

# With this base and rate, two bytes per register cover cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_GRID = np.linspace(0.0, 1.0, 51)
_MIN_PROBABILITY = 1e-12


def compute_set_sketches(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of registers per set of distinct 64-bit hashes; all zero for an empty set."""
    sizes = np.array([len(elements) for elements in sets])
    minima = (
        compute_slot_minima(np.concatenate(sets), sizes, n_registers).values[0] / RATE
    )
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches into a single sketch of the union of their sets."""
    return sketches.max(axis=0)


def band_width(n_registers: int, similarity: float, false_negative_rate: float) -> int:
    """Return the largest LSH band width within ``false_negative_rate`` at this ``similarity``."""
    widths = range(1, n_registers + 1)
    valid_widths = (
        w
        for w in widths
        if (1 - similarity**w) ** (n_registers // w) <= false_negative_rate
    )
    return max(valid_widths, default=1)


class SketchComparison(NamedTuple):
    """Register comparison counts for one sketch against several others.

    ``share`` is the size of that sketch's set as a fraction of each pair's combined size.
    """

    n_greater: np.ndarray
    n_less: np.ndarray
    n_equal: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls, sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
    ) -> SketchComparison:
        n_greater = (sketch > others).sum(axis=1)
        n_less = (sketch < others).sum(axis=1)
        return cls(
            n_greater,
            n_less,
            len(sketch) - n_greater - n_less,
            size / (size + other_sizes),
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_greater = _prob_register_greater(self.share - (1 - self.share) * similarity)
        p_less = _prob_register_greater(1 - self.share - self.share * similarity)
        p_equal = np.maximum(1 - p_greater - p_less, _MIN_PROBABILITY)
        unequal_terms = self.n_greater * np.log(p_greater) + self.n_less * np.log(
            p_less
        )
        return unequal_terms + self.n_equal * np.log(p_equal)

    def estimate(self) -> np.ndarray:
        """Return maximum-likelihood Jaccard similarities, within the range the set sizes allow."""
        max_similarity = np.minimum(self.share, 1 - self.share) / np.maximum(
            self.share, 1 - self.share
        )
        return (
            _GRID[self.log_likelihood(_GRID[:, None] * max_similarity).argmax(axis=0)]
            * max_similarity
        )

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out a similarity of ``threshold``."""
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= np.log(false_negative_rate))


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that one set's register is greater than the other's.

    ``exclusive_fraction`` is the fraction of the union that belongs only to the first set.
    """
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE),
        _MIN_PROBABILITY,
    )
