"""Bloom filtering to rule out most non-matching rows before a shuffle join with a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from riskloom.session import MAX_BROADCAST_BYTES, get_setting
from riskloom.sources.sizes import MeasuredTable

MAY_MATCH = "_may_match"

# These values give a false positive rate of 1-2%.
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4
# Size of one word and its index in a broadcast table.
_BYTES_PER_WORD = 48


def mark_bloom_filter_matches(
    df: DataFrame, table: MeasuredTable, keys: Sequence[str]
) -> DataFrame:
    """Add ``MAY_MATCH``, which is false only if the row's integer ``keys`` are not in ``table``.

    The table's keys are broadcast as a Bloom filter, each setting a few bits of one 64-bit word.
    The filter size is capped at the broadcast limit, at the cost of more false positives.
    """
    max_words = get_setting(df.sparkSession, MAX_BROADCAST_BYTES) // _BYTES_PER_WORD
    n_words = max(min(table.n_rows // _KEYS_PER_WORD, max_words), 1)
    hash_sql = f"xxhash64({', '.join(f'bigint(`{key}`)' for key in keys)})"
    word_index = expr(
        f"shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {n_words}"
    )
    bit_positions = (
        f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    bloom_df = table.rows.groupBy(word_index.alias("_word_no")).agg(
        bit_or(mask).alias("_word")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("_word_no"), "left")
    has_all_bits = col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.withColumn(MAY_MATCH, has_all_bits).drop("_word_no", "_word")
