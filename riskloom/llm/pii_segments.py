"""Candidate segment generation and feature extraction for PII detection.

A candidate is a sequence of at most ``MAX_TOKENS`` tokens on one line that contains an *anchor*: a
digit, "@", the word "dot", or a capitalised word after a cue such as "Mrs.". Plain prose has no
anchors, so its only cost is the anchor scan.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from riskloom.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets
from riskloom.llm.semi_crf import Segments

MAX_TOKENS = 15
N_FEATURES = 1 << 18

NAME_CUES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Dear",
    "Name",
    "name is",
    "signed by",
    "Regards",
)
# Uses regex syntax common to Python and Arrow. The last character of a match is inside the anchor.
ANCHOR_REGEX = rf"[0-9]+|@|[ \[(]dot\b|\b(?:{'|'.join(NAME_CUES)})[.:,]? [A-ZÀ-Þ]"

_ANCHOR_PATTERN = re.compile(ANCHOR_REGEX, re.ASCII)
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_WORD_PATTERN = re.compile(r"\S+")
_CONTEXT_TOKENS = 2
_STARTS_PER_CHUNK = 2048


class Passage:
    """A tokenised text range. Tokens are alphanumeric runs or single non-whitespace characters."""

    def __init__(self, text: str, start: int, end: int, anchors: list[int]):
        rows = (
            (*match.span(), *_token_features(match[0]))
            for match in _TOKEN_PATTERN.finditer(text, start, end)
        )
        tokens = np.fromiter(rows, np.dtype((np.uint32, 6)))
        self.starts, self.ends = tokens[:, :2].T.astype(np.int64)
        # Zero padding covers out-of-range tokens at both ends, since negative indices wrap into it.
        padded = np.pad(tokens[:, 2:], ((0, MAX_TOKENS + _CONTEXT_TOKENS), (0, 0)))
        self._words, self._shapes, self._classes, n_digits = padded.T.astype(
            np.uint64, order="C"
        )
        self._is_spaced = np.ones(len(padded), np.uint64)
        self._is_spaced[1 : len(tokens)] = self.starts[1:] > self.ends[:-1]
        self._digits_before = sizes_to_offsets(n_digits)
        self._anchors_before = np.searchsorted(anchors, np.append(self.starts, end))
        line_breaks = [
            start + match.start() for match in re.finditer("\n", text[start:end])
        ]
        self._lines = np.searchsorted(line_breaks, self.starts)

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments in chunks of bounded size."""
        n_tokens = len(self.starts)
        for chunk_start in range(0, n_tokens, _STARTS_PER_CHUNK):
            first_indices = np.arange(
                chunk_start, min(chunk_start + _STARTS_PER_CHUNK, n_tokens)
            )[:, None]
            last_indices = first_indices + np.arange(MAX_TOKENS)
            clipped_last = np.minimum(last_indices, n_tokens - 1)
            is_candidate = (
                (last_indices < n_tokens)
                & (
                    self._anchors_before[clipped_last + 1]
                    > self._anchors_before[first_indices]
                )
                & (self._lines[clipped_last] == self._lines[first_indices])
            )
            # Salt each token with its position so the cumulative sum hashes the whole span.
            salts = np.arange(MAX_TOKENS, dtype=np.uint64) * (
                self._is_spaced[last_indices] + GOLDEN_GAMMA
            )
            shape_hash, class_hash = (
                np.cumsum(mix64(token_hashes[last_indices] + salts), axis=1)[
                    is_candidate
                ]
                for token_hashes in (self._shapes, self._classes)
            )
            first = np.nonzero(is_candidate)[0] + chunk_start
            last = last_indices[is_candidate]
            yield Segments(
                first, last + 1, self._features(first, last, shape_hash, class_hash)
            )

    def _features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        shape_hash: np.ndarray,
        class_hash: np.ndarray,
    ) -> np.ndarray:
        words = self._words
        shapes = self._shapes
        classes = self._classes
        is_spaced = self._is_spaced
        length = (last - first).view(np.uint64)
        n_digits = (self._digits_before[last + 1] - self._digits_before[first]).view(
            np.uint64
        )
        # Adjacent tokens with no whitespace between show whether the span is part of a longer value.
        left_context = (1 - is_spaced[first]) * (
            classes[first - 1] * GOLDEN_GAMMA + is_spaced[first - 1]
        )
        right_context = (1 - is_spaced[last + 1]) * (
            classes[last + 1] * GOLDEN_GAMMA + is_spaced[last + 2]
        )
        is_multi_token = length > 0
        features = np.stack(
            [
                np.zeros_like(length),
                shape_hash,
                shape_hash * GOLDEN_GAMMA + n_digits,
                class_hash,
                class_hash * GOLDEN_GAMMA + n_digits,
                length,
                n_digits,
                length * GOLDEN_GAMMA + n_digits,
                left_context,
                right_context,
                shapes[first] * GOLDEN_GAMMA
                + is_multi_token * (shapes[first + 1] + is_spaced[first + 1]),
                shapes[last] * GOLDEN_GAMMA
                + is_multi_token * (shapes[last - 1] + is_spaced[last]),
                classes[first] * GOLDEN_GAMMA + classes[last],
                words[last],
                is_multi_token * words[last - 1],
                words[first - 1] * GOLDEN_GAMMA + classes[first],
                (words[first - 2] * GOLDEN_GAMMA + words[first - 1]) * GOLDEN_GAMMA
                + classes[first],
                classes[last] * GOLDEN_GAMMA + classes[last + 1],
            ],
            axis=1,
        )
        feature_hashes = mix64(
            features * GOLDEN_GAMMA + np.arange(features.shape[1], dtype=np.uint64)
        )
        return (feature_hashes & N_FEATURES - 1).view(np.int64)


def extract_passages(text: str) -> Iterator[Passage]:
    """Yield passages that cover each candidate segment exactly once, including its context."""
    anchors: list[int] = []
    start = end = 0
    for match in _ANCHOR_PATTERN.finditer(text):
        anchor = match.end() - 1
        if (
            anchors
            and anchor >= end
            and anchor >= (end := _find_context_boundary(text, anchors[-1], 1))
        ):
            yield Passage(text, start, end, anchors)
            anchors = []
        if not anchors:
            start = _find_context_boundary(text, anchor, -1)
        anchors.append(anchor)
    if anchors:
        yield Passage(
            text, start, _find_context_boundary(text, anchors[-1], 1), anchors
        )


def _find_context_boundary(text: str, position: int, direction: int) -> int:
    """Return a word boundary past all candidates covering ``position``, including their context."""
    n_words = MAX_TOKENS + _CONTEXT_TOKENS
    window_size = 256
    while True:
        if direction > 0:
            window = text[position : position + window_size]
        else:
            window = text[max(position - window_size, 0) : position][::-1]
        words = list(_WORD_PATTERN.finditer(window))
        if len(words) > n_words:
            return position + direction * words[n_words - 1].end()
        if len(window) < window_size:
            return position + direction * len(window)
        window_size *= 4


def _token_features(token: str) -> tuple[int, int, int, int]:
    return _short_token_features(token) if len(token) <= 40 else (1, 1, 1, 0)


@lru_cache(maxsize=50_000)
def _short_token_features(token: str) -> tuple[int, int, int, int]:
    """Return the token's word, shape and class hashes, and its digit count."""
    n_digits = sum(map(str.isdigit, token))
    if token.isdigit():
        token_class, shape = "number", f"{len(token)} digits"
    elif n_digits:
        token_class, shape = (
            "code",
            f"code of {len(token)}, upper case: {token.isupper()}",
        )
    elif token.isalpha():
        token_class = shape = "Capitalised" if token.istitle() else "word"
    else:
        token_class = shape = token
    word = shape if n_digits else token.lower()
    return (
        *(zlib.crc32(feature.encode()) for feature in (word, shape, token_class)),
        n_digits,
    )
