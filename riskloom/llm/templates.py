"""Convert texts to templates by replacing numbers, names and units with typed slots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_parent_indices,
    window_hashes,
)
from riskloom.llm.words import CAPITALISED, DIGITS, tokenize

WORD, NUMBER, NAME, UNIT = range(4)

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice double triple
"""
# Units of length, mass, volume, time and currency, plus a few others. Plurals in "s" also match.
_UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre gallon pint quart cup
    second minute hour day week month year cent dollar euro yen rupee peso usd eur
    percent degree mph kph watt volt joule
"""
# Words that are capitalised at the start of a sentence but are never treated as names.
_SENTENCE_STARTERS = """
    the this that these those an each every all some both he she it we you they his her its our
    their there if when then after before at in on for from to with by of as and but or so
    how what which who why where is are was were do does did can will
    find calculate compute solve determine write explain given let suppose assume consider
"""


class Template(NamedTuple):
    """The hash and slot type of each word, concatenated across a batch of texts."""

    values: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Template:
        """Build templates, ignoring punctuation and case except that capitalised words are names."""
        tokens = tokenize(texts, punctuation=False)
        slots = np.where(tokens.cases == CAPITALISED, NAME, WORD)
        slots[tokens.kinds == DIGITS] = NUMBER
        hashes, slot_types, has_prefix = _slot_word_lookup()
        candidates = np.flatnonzero(has_prefix[(tokens.hashes >> 48).view(np.int64)])
        lookup_indices = np.searchsorted(hashes, tokens.hashes[candidates]) % len(
            hashes
        )
        is_match = hashes[lookup_indices] == tokens.hashes[candidates]
        slots[candidates[is_match]] = slot_types[lookup_indices[is_match]]
        return cls(tokens.hashes, slots.astype(np.int8), tokens.sizes)

    def windows(self, width: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Yield (is verbatim, window hashes, validity mask) for the verbatim and templated forms.

        A window is valid if it lies within a single text. A templated window must also be at least
        half literal words, because a run of slots matches too broadly.
        """
        n_words = len(self.values)
        in_bounds = (
            np.cumsum(self.sizes)[sizes_to_parent_indices(self.sizes)]
            - np.arange(n_words)
            >= width
        )
        yield True, window_hashes(self.values, width), in_bounds
        is_literal = self.slots == WORD
        literal_cumsum = sizes_to_offsets(np.append(is_literal, np.zeros(width, bool)))
        is_specific = (
            2 * (literal_cumsum[width : width + n_words] - literal_cumsum[:n_words])
            >= width
        )
        templated = np.where(
            is_literal, ~self.values, self.slots.astype(np.uint64) * GOLDEN_GAMMA
        )
        yield False, window_hashes(templated, width), in_bounds & is_specific


@cache
def _slot_word_lookup() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the known words' sorted hashes, their slot types, and a 16-bit hash prefix filter."""
    slot_types = dict.fromkeys(_SENTENCE_STARTERS.split(), WORD)
    slot_types |= dict.fromkeys(_NUMBER_WORDS.split(), NUMBER)
    slot_types |= {
        unit + suffix: UNIT for unit in _UNITS.split() for suffix in ("", "s")
    }
    hashes = tokenize(list(slot_types), punctuation=False).hashes
    has_prefix = np.zeros(1 << 16, bool)
    has_prefix[hashes >> 48] = True
    order = np.argsort(hashes)
    return hashes[order], np.array(list(slot_types.values()))[order], has_prefix
