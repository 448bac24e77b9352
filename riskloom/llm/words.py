"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    sizes_to_offsets,
    sorted_distinct,
    span_hashes,
    window_hashes,
)

SPACE, PUNCTUATION, LETTERS, DIGITS, IDEOGRAPH = range(5)
LOWER, CAPITALISED, UPPER = range(3)

# Kana and Han characters; these scripts do not separate words with spaces.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts; ``sizes`` holds the token count per text."""

    hashes: np.ndarray
    kinds: np.ndarray
    cases: np.ndarray
    sizes: np.ndarray


def tokenize(texts: Sequence[str], *, punctuation: bool) -> Tokens:
    """Split texts into runs of letters, numbers such as ``1,000.5``, and single ideographs.

    Runs of punctuation are included if ``punctuation`` is set. Token hashes are case-insensitive.
    """
    kind_table, lowercase_table = _character_tables()
    code_units, offsets = _to_utf16_code_units(
        [text.replace("ß", "ss") for text in texts]
    )
    kinds = kind_table.take(code_units)
    lowercased = lowercase_table.take(code_units)
    between_digits = np.flatnonzero((kinds[:-2] == DIGITS) & (kinds[2:] == DIGITS)) + 1
    kinds[between_digits[np.isin(code_units[between_digits], list(b".,"))]] = DIGITS

    boundaries = (
        np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)) + 1
    )
    token_indices = np.flatnonzero(
        kinds[boundaries] > (SPACE if punctuation else PUNCTUATION)
    )
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    is_upper = (code_units != lowercased).view(np.uint8)
    cases = is_upper[starts] * (1 + is_upper[ends - 1])
    sizes = np.diff(np.searchsorted(starts, offsets))
    return Tokens(span_hashes(lowercased, starts, ends), kinds[starts], cases, sizes)


def shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle of all its words, and a text with no words yields none.
    """
    code_units, offsets = _to_utf16_code_units(texts)
    lowercased = code_units + (code_units - ord("A") < 26) * np.uint16(
        ord("a") - ord("A")
    )
    is_whitespace = (code_units == ord(" ")) | (code_units - ord("\t") < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    word_hashes = span_hashes(lowercased, boundaries[::2], boundaries[1::2])
    shingles = window_hashes(word_hashes, width)
    return [
        (
            sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else window_hashes(word_hashes[start:end], width)[:1]
        )
        for start, end in pairwise(np.searchsorted(boundaries[::2], offsets).tolist())
    ]


def _to_utf16_code_units(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-16 code units with a space around each text, and the offsets of those spaces."""
    encoded = [text.encode("utf-16-le") for text in texts]
    code_units = np.frombuffer(
        " ".encode("utf-16-le").join([b"", *encoded, b""]), "<u2"
    )
    return code_units, sizes_to_offsets([len(text) // 2 + 1 for text in encoded])


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character kind and lowercase form of every UTF-16 code unit."""
    characters = [chr(code_unit) for code_unit in range(1 << 16)]
    kinds = np.array(
        [_classify_character(character) for character in characters], np.uint8
    )
    return kinds, np.array(
        [ord(character.lower()[0]) for character in characters], np.uint16
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isdecimal():
        return DIGITS
    if unicodedata.category(character)[0] not in "LM":
        return PUNCTUATION
    return IDEOGRAPH if ord(character) in _CJK_CODE_POINTS else LETTERS
