"""Order MinHash (Marçais et al., 2019): locality-sensitive fingerprints for edit distance.

Each k-mer is tagged with its occurrence number, so that repeats are distinct. For each hash
function, the k-mers with the smallest hashes are selected, sorted by text position and hashed as a
tuple. Two texts match on a tuple only if they contain those k-mers in the same order, so unlike
plain MinHash the fingerprint is sensitive to reordered and repeated passages.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    zip_with,
)

from riskloom.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, window_hashes
from riskloom.llm.minima import compute_slot_minima
from riskloom.llm.workers import map_texts

_TUPLE_HASH_DTYPE = np.dtype("<u4")
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """A scheme of ``n_tuples`` hashes, each over ``tuple_size`` k-mers of ``k`` code points."""

    k: int = 8
    tuple_size: int = 2
    n_tuples: int = 64

    def signatures(self, texts: list[str]) -> np.ndarray:
        """Return one row of tuple hashes per text."""
        sizes = np.array([len(text) for text in texts])
        packed_kmers = self._sorted_kmers(texts, sizes)
        kmer_hashes = packed_kmers & ~_LOW_32_BITS_MASK
        is_first = np.ones(len(kmer_hashes) + 1, bool)
        is_first[1:-1] = kmer_hashes[1:] != kmer_hashes[:-1]
        is_first[sizes_to_offsets(sizes)] = True
        indices = np.arange(len(kmer_hashes), dtype=np.uint32)
        occurrences = indices - np.maximum.accumulate(indices * is_first[:-1])

        min_indices = compute_slot_minima(
            kmer_hashes | occurrences, sizes, self.n_tuples, self.tuple_size
        ).places
        # Index -1 marks a missing k-mer in a short text and selects the appended zero sentinel.
        selected_kmers = np.append(packed_kmers, np.uint64(0))[min_indices]
        ordered_kmers = (
            np.sort((selected_kmers << 32) | (selected_kmers >> 32), axis=0)
            & _LOW_32_BITS_MASK
        )
        hashes = np.zeros(min_indices.shape[1:], np.uint64)
        for kmer in ordered_kmers:
            hashes = mix64(hashes + kmer + GOLDEN_GAMMA)
        return hashes.astype(_TUPLE_HASH_DTYPE)

    def _sorted_kmers(self, texts: list[str], sizes: np.ndarray) -> np.ndarray:
        """Pack each k-mer's hash (high 32 bits) and position (low 32 bits), and sort per text."""
        padded = "".join(text + "\0" * (self.k - 1) for text in texts)
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        packed_kmers = window_hashes(code_points + 1, self.k) & ~_LOW_32_BITS_MASK
        packed_kmers |= np.arange(len(packed_kmers), dtype=np.uint64)
        bounds = pairwise(sizes_to_offsets(sizes + self.k - 1).tolist())
        return np.concatenate(
            [np.sort(packed_kmers[start : end - self.k + 1]) for start, end in bounds]
        )


def add_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    scheme: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a binary fingerprint of ``text_col`` to ``df``, without a shuffle.

    Identical texts, including duplicate rows, get identical fingerprints; null is treated as empty.
    Texts are right-padded, so those shorter than ``k`` are still distinguished. An existing
    ``output_col`` is replaced, other columns are unchanged, and empty input gives empty output.
    """

    def fingerprint_batch(batch: list[str]) -> pa.Array:
        return pa.array(
            [signature.tobytes() for signature in scheme.signatures(batch)], pa.binary()
        )

    non_null_text = coalesce(col(text_col).cast("string"), lit(""))
    return df.withColumn(
        output_col,
        map_texts(df.sparkSession, non_null_text, fingerprint_batch, "binary"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching tuples in two fingerprints of the same scheme."""
    tuple_regex = lit("." * 2 * _TUPLE_HASH_DTYPE.itemsize)
    tuple_hashes = [
        regexp_extract_all(F.hex(fingerprint), tuple_regex, 0)
        for fingerprint in (left, right)
    ]
    matches = array_remove(zip_with(*tuple_hashes, lambda x, y: x == y), False)
    return size(matches) * _TUPLE_HASH_DTYPE.itemsize / octet_length(left)
