"""Count tokens per document, tokenizing each distinct pre-token only once.

Token counts for the most frequent pre-tokens are broadcast and joined map-side, so frequent words
are never shuffled. The remaining pre-tokens use a shuffle join. A document's token id sequence is
never materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    inline,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
)

from riskloom.llm.arrays import to_list_array, sizes_to_offsets, sizes_to_parent_indices
from riskloom.llm.corpus import doc_id, text_or_empty
from riskloom.llm.vocabularies import (
    BATCH_BYTES,
    Vocabulary,
    lookup_indices,
    broadcast_vocabulary,
)
from riskloom.llm.workers import map_texts, ship_package, text_batches
from riskloom.sources.scratch import materialize

_MAX_COMMON_BYTES = 64
_LEVELS_PER_DOUBLING = 8


def count_tokens(
    documents: DataFrame, tokenizer_file: str, max_common: int = 200_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 length) and ``n_tokens`` for each input row.

    ``tokenizer_file`` is the path to a ``.json`` or ``.model`` file. Counts match the tokenizer
    library's output for the full text, excluding BOS and EOS tokens. Up to ``max_common``
    pre-tokens of at most 64 bytes are broadcast; this limit only affects performance.

    Null or empty text has 0 bytes and 0 tokens. Null ids, duplicate ids and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    get_vocabulary = broadcast_vocabulary(spark, tokenizer_file)
    texts = documents.select(doc_id(), text_or_empty())
    common_table = _find_common_pre_tokens(texts, get_vocabulary, max_common)
    # Materialize the row ids before using them as a join key, so task retries cannot change them.
    document_stats = materialize(
        texts.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            _pre_token_frequencies(texts, get_vocabulary, common_table).alias("seen"),
        ),
        "pre-tokens",
    ).rows

    rare_df = document_stats.select("row", inline("seen.rare"))
    piece_counts = (
        rare_df.select("pre_token")
        .distinct()
        .withColumn("n_pieces", _count_pieces(get_vocabulary))
    )
    rare_totals = (
        rare_df.join(piece_counts.hint("merge"), "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("n_pieces")).alias("n_rare"))
    )
    return document_stats.join(rare_totals, "row", "left").selectExpr(
        "doc_id", "n_bytes", "seen.n_common + coalesce(n_rare, 0) AS n_tokens"
    )


def _find_common_pre_tokens(
    texts: DataFrame, get_vocabulary: Callable[[], Vocabulary], max_common: int
) -> pa.Table:
    """Return the short pre-tokens repeated most often within batches, with their ``n_pieces``."""

    def count_repeated_pre_tokens(batches):
        for batch in batches:
            for chunk in text_batches(batch.column(0), BATCH_BYTES):
                pre_tokens, _ = get_vocabulary().split(chunk)
                counts = np.bincount(pre_tokens.indices.to_numpy())
                counts_batch = pa.record_batch(
                    {"pre_token": pre_tokens.dictionary, "n": counts}
                )
                yield counts_batch.filter(counts > 1)

    levels_df = materialize(
        texts.select(make_valid_utf8("text"))
        .mapInArrow(count_repeated_pre_tokens, "pre_token string, n long")
        .filter(octet_length("pre_token") <= _MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .agg(floor(_LEVELS_PER_DOUBLING * log2(F.sum("n"))).alias("level")),
        "repeated-pre-tokens",
    ).rows
    # Pick the cutoff from a small histogram of log-frequency levels to avoid sorting pre-tokens.
    histogram = sorted(levels_df.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_levels = [
        level
        for (level, _), total in zip(histogram, running_totals)
        if total <= max_common
    ]
    common_df = levels_df.filter(col("level").isin(top_levels))
    return common_df.select(
        "pre_token", _count_pieces(get_vocabulary).alias("n_pieces")
    ).toArrow()


def _pre_token_frequencies(
    texts: DataFrame, get_vocabulary: Callable[[], Vocabulary], common_table: pa.Table
) -> Column:
    """Return each text's token count from common pre-tokens and its rare pre-token frequencies."""
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        (
            common_table["pre_token"].combine_chunks(),
            np.append(common_table["n_pieces"].to_numpy(), 0),
        )
    )

    def summarize_batch(batch: list[str]) -> pa.Array:
        common_pre_tokens, n_pieces = common_broadcast.value
        pre_tokens, sizes = get_vocabulary().split(batch)
        indices = lookup_indices(common_pre_tokens, pre_tokens.dictionary)
        codes = pre_tokens.indices.to_numpy()
        n_common = np.diff(
            sizes_to_offsets(n_pieces[indices][codes])[sizes_to_offsets(sizes)]
        )
        is_rare = (indices < 0)[codes]
        packed_keys = (sizes_to_parent_indices(sizes)[is_rare] << 32) | codes[is_rare]
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        rare_pre_tokens = pre_tokens.dictionary.take(packed_keys & 0xFFFFFFFF)
        rare_counts = pa.StructArray.from_arrays(
            [rare_pre_tokens, frequencies], ["pre_token", "frequency"]
        )
        rare_counts = to_list_array(
            rare_counts, np.bincount(packed_keys >> 32, minlength=len(batch))
        )
        return pa.StructArray.from_arrays([n_common, rare_counts], ["n_common", "rare"])

    schema = "n_common long, rare array<struct<pre_token string, frequency long>>"
    return map_texts(
        texts.sparkSession, col("text"), summarize_batch, schema, BATCH_BYTES
    )


def _count_pieces(get_vocabulary: Callable[[], Vocabulary]) -> Column:
    def count(pre_tokens: pa.Array) -> pa.Array:
        return get_vocabulary().ids_of(pre_tokens).value_lengths()

    return arrow_udf(count, "int")("pre_token")
