"""Wrappers for trained tokenizers that split text at boundaries that preserve its tokenization.

The spans between these boundaries are *pre-tokens*. They repeat often, so they are deduplicated
before being passed to the tokenizer library.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from riskloom.llm.arrays import sizes_to_offsets

# Large enough that most pre-tokens in a batch are duplicates.
BATCH_BYTES = 4 * 1024 * 1024

_MAX_REMEMBERED_BYTES = 48 * 1024 * 1024
_PRE_TOKENS_PER_CALL = 4096
_METASPACE = "▁"
# Concatenated protobuf messages are merged when parsed. This SentencePiece model sets only
# normalizer_spec { add_dummy_prefix: false, remove_extra_whitespaces: false }.
_KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"

_BYTES = np.arange(256)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_ENDS_WORD = (_BYTES < 0x80) & ~_IS_ALPHANUMERIC
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_STARTS_NO_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Callable[[], Vocabulary]:
    """Broadcast a ``.json`` or ``.model`` file and return a loader that caches it per process."""
    suffix = Path(path).suffix
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: load_vocabulary(suffix, content.value)


@lru_cache(maxsize=1)
def load_vocabulary(suffix: str, content: bytes) -> Vocabulary:
    return (
        SentencePieceTokenizer(content)
        if suffix == ".model"
        else JsonTokenizer(content)
    )


def lookup_indices(dictionary: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's index in the larger ``dictionary``, or -1. ``keys`` must be distinct."""
    key_indices = pc.index_in(dictionary, value_set=keys).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(key_indices >= 0)
    indices = np.full(len(keys), -1)
    indices[key_indices[matched_indices]] = matched_indices
    return indices


class Vocabulary(ABC):
    """Base tokenizer matching its library's full-text ids, without special tokens or padding."""

    def __init__(self, n_ids: int):
        self.n_ids = n_ids
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def split(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the pre-token count per text."""
        # Arrow's memory pool would otherwise retain about 100 MB freed by the previous batch.
        pa.default_memory_pool().release_unused()
        encoded = [self._normalise(text).encode() for text in texts]
        content = b"".join(encoded)
        text_offsets = sizes_to_offsets([len(text) for text in encoded])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts(content, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        spans = pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, content))
        )
        return spans.dictionary_encode(), np.diff(
            np.searchsorted(boundaries, text_offsets)
        )

    def ids_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return each pre-token's token ids, calling the tokenizer library in batches."""
        starts = range(0, max(len(pre_tokens), 1), _PRE_TOKENS_PER_CALL)
        batches = (
            pre_tokens.slice(start, _PRE_TOKENS_PER_CALL).to_pylist()
            for start in starts
        )
        return pa.concat_arrays(
            [pa.array(self._ids(batch), self._known_ids.type) for batch in batches]
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        pre_tokens, sizes = self.split(texts)
        if self._known.nbytes + self._known_ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent pre-tokens tend to appear first.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        cache_indices = lookup_indices(self._known, pre_tokens.dictionary)
        cache_misses = pre_tokens.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, self.ids_of(cache_misses)])
        self._known = pa.concat_arrays([self._known, cache_misses])
        ids = self._known_ids.take(cache_indices).take(pre_tokens.indices)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[sizes_to_offsets(sizes)]
        )

    def _normalise(self, text: str) -> str:
        return text

    @abstractmethod
    def _cuts(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask over all bytes but the first, marking where a pre-token may start."""

    @abstractmethod
    def _ids(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each pre-token independently with the tokenizer library."""


class JsonTokenizer(Vocabulary):
    """A tokenizer loaded from a Hugging Face ``tokenizers`` JSON file.

    Text is split only for plain byte-level tokenizers; all others receive the full text. The
    byte-level regex always splits after an ASCII word and at the space before a visible character.
    """

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(self._tokenizer.get_vocab_size())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def _cuts(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        data = np.frombuffer(content, np.uint8)
        if not self._can_cut:
            return np.zeros(len(data[1:]), bool)
        is_visible = np.append(_STARTS_NO_SPACE[data], False)
        is_visible[text_offsets] = False
        is_boundary = (data == ord(" ")) & is_visible[1:]
        is_boundary[1:] |= _IS_ALPHANUMERIC[data[:-1]] & _ENDS_WORD[data[1:]]
        for pattern in self._added:
            for match in pattern.finditer(content):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        return is_boundary[1:]

    def _ids(self, pre_tokens: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            pre_tokens, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


class SentencePieceTokenizer(Vocabulary):
    """A SentencePiece model. Splits normalised text between bytes never adjacent in any piece."""

    def __init__(self, content: bytes):
        self._whole = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._inner = sentencepiece.SentencePieceProcessor(
            model_proto=content + _KEEP_SPACES
        )
        super().__init__(self._whole.get_piece_size())
        non_byte_ids = [
            piece_id
            for piece_id in range(self.n_ids)
            if not self._whole.is_byte(piece_id)
        ]
        self._parts = np.ones((256, 256), bool)
        self._parts[:, 0x80:0xC0] = False
        if len(non_byte_ids) == self.n_ids:
            # Without byte fallback, a run of unknown characters is one token; split only at spaces.
            self._parts[:, _BYTES != ord(" ")] = False
        for piece in self._whole.id_to_piece(non_byte_ids):
            piece_bytes = list(piece.replace(_METASPACE, " ").encode())
            self._parts[piece_bytes[:-1], piece_bytes[1:]] = False

    def _normalise(self, text: str) -> str:
        return self._whole.normalize(text).replace(_METASPACE, " ")

    def _cuts(self, content: bytes, text_offsets: np.ndarray) -> np.ndarray:
        data = np.frombuffer(content, np.uint8)
        return self._parts.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]

    def _ids(self, pre_tokens: list[str]) -> list[list[int]]:
        return self._inner.encode(pre_tokens, num_threads=1)
