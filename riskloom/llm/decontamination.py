"""Detect documents containing a benchmark item, verbatim or with changed numbers, names and units.

Items and documents are converted to templates, and their word windows are joined on hash. Matches
at the same relative offset form an *alignment*. An alignment is valid only if its slot bindings are
consistent: each item value maps to one document value, and distinct names map to distinct names.

A size-bounded Bloom filter of the benchmark windows is applied during the document scan, so only
likely matches reach the join and the document texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    expr,
    inline_outer,
    min_by,
    pmod,
    xxhash64,
)

from riskloom.llm.arrays import to_list_array, sizes_to_offsets, ranges
from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    join_document_results,
)
from riskloom.llm.templates import NAME, WORD, Template
from riskloom.llm.workers import map_texts
from riskloom.operators.lookup import lookup_join
from riskloom.sources.scratch import materialize
from riskloom.sources.sizes import MeasuredTable

_WINDOWS_SCHEMA = """array<struct<
    hash long, verbatim boolean, start int, n_words int, values array<long>, slots array<byte>
>>"""
# The Bloom filter has one 64-bit word per window, up to 16 MB. Each window sets bits in a single
# word, at the positions given by the 6-bit fields of its hash at these offsets.
_MAX_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    Matching windows must cover ``enough_words`` words of an item, or the fraction ``enough_share``
    of it. Items shorter than ``window`` words must match in full. Items shorter than
    ``least_words`` are treated as common phrases and ignored. ``consistency`` is the minimum
    fraction of an alignment's slots that must be bound without conflict.
    """

    window: int = 8
    least_words: int = 5
    enough_words: int = 13
    enough_share: float = 0.7
    consistency: float = 0.8


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and match details for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The match details are the best
    matching ``item_id``, the matched word count ``n_matched``, the item's ``coverage`` and a
    ``reparameterised`` flag. Clean documents have a null item, 0 matched words and 0 coverage.

    Null and empty texts never match, on either side. Null ids are treated like any other id. Ties
    between items are broken by the smallest id. Duplicate rows get the same result, other columns
    are ignored, and an empty benchmark flags no documents.
    """
    matches = _find_benchmark_matches(documents, benchmark, rule)
    joined_df = lookup_join(
        documents.select(*document_key()), matches, DOCUMENT_KEY, null_safe=True
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_matched IS NOT NULL AS contaminated",
        "item_id",
        "coalesce(n_matched, 0) AS n_matched",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by :func:`detect_contamination` and return the rest unchanged."""
    joined_df = join_document_results(
        documents, _find_benchmark_matches(documents, benchmark, rule)
    )
    return joined_df.filter("n_matched IS NULL").select("document.*")


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> MeasuredTable:
    """Return the best benchmark match for each contaminated document."""
    benchmark_windows = _build_benchmark_windows(benchmark, rule)
    item_windows_df = (
        broadcast(benchmark_windows.rows)
        if benchmark_windows.fits_broadcast
        else benchmark_windows.rows
    )
    alignment_keys = [*DOCUMENT_KEY, "item", "verbatim", "shift"]
    matched_words_df = (
        _find_candidate_windows(documents, benchmark_windows)
        .selectExpr(*DOCUMENT_KEY, "hash", "start AS found_at", "values AS found")
        .join(item_windows_df, "hash")
        .selectExpr(
            *DOCUMENT_KEY,
            "struct(item_id, item_hash, n_words, n_needed) AS item",
            "verbatim",
            "found_at - start AS shift",
            "inline(arrays_zip(sequence(start, start + size(slots) - 1), slots, values, found))"
            " AS (position, slot, value, found)",
        )
        .distinct()
    )

    def count_distinct_sql(condition: str, value: str) -> str:
        return f"size(collect_set(if({condition}, {value}, NULL)))"

    is_slot = f"slot <> {WORD}"
    is_name = f"slot = {NAME}"
    binding = "xxhash64(value, found)"
    conflict_count_sql = (
        f"{count_distinct_sql(is_slot, binding)} - {count_distinct_sql(is_slot, 'value')}"
        f" + {count_distinct_sql(is_name, binding)} - {count_distinct_sql(is_name, 'found')}"
    )
    # An alignment has at most as many words as its item, which bounds the collected sets and lists.
    consistent_alignments_df = (
        matched_words_df.groupBy(*alignment_keys)
        .agg(
            collect_list("position").alias("positions"),
            expr("any(value <> found) AS differs"),
            expr(f"count_if({is_slot}) AS n_slots"),
            expr(f"{conflict_count_sql} AS n_conflicts"),
        )
        .filter(f"n_slots - n_conflicts >= {rule.consistency} * n_slots")
    )
    item_matches_df = (
        consistent_alignments_df.selectExpr(
            *DOCUMENT_KEY, "item", "differs", "explode(positions) AS position"
        )
        .groupBy(*DOCUMENT_KEY, "item")
        .agg(
            count_distinct("position").alias("n_matched"),
            F.max("differs").alias("differs"),
        )
        .filter("n_matched >= item.n_needed")
    )
    best_match_sql = """min(struct(
        -n_matched AS shortfall, item.item_id, n_matched, n_matched / item.n_words AS coverage,
        differs AS reparameterised
    )) AS best"""
    best_matches_df = (
        item_matches_df.groupBy(*DOCUMENT_KEY)
        .agg(expr(best_match_sql))
        .select(*DOCUMENT_KEY, "best.*")
    )
    return materialize(best_matches_df.drop("shortfall"), "leaks")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> MeasuredTable:
    """Return the first occurrence of each window per distinct item, with its ``n_needed``."""

    def has_expected_width(
        width: int, hashes: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        return np.minimum(n_words, rule.window) == width

    widths = range(min(rule.least_words, rule.window), rule.window + 1)
    items_df = benchmark.groupBy(text_or_empty()).agg(F.min("item_id").alias("item_id"))
    items_df = items_df.select(
        "item_id",
        xxhash64("text").alias("item_hash"),
        _extract_windows(items_df, widths, has_expected_width).alias("windows"),
    )
    # Repetitive items have few distinct windows, so cap the match threshold at the words they cover.
    distinct_count_sql = (
        "size(array_distinct(filter(windows, one -> one.verbatim).hash)) AS n_distinct"
    )
    match_threshold_sql = (
        f"least({rule.enough_words}, bigint(ceil({rule.enough_share} * n_words)),"
        " n_distinct + size(slots) - 1)"
    )
    first_occurrences_df = (
        items_df.selectExpr(
            "item_id", "item_hash", distinct_count_sql, "explode(windows) AS one"
        )
        .groupBy("item_id", "item_hash", "n_distinct", col("one.hash").alias("key"))
        .agg(min_by("one", "one.start").alias("one"))
        .select("item_id", "item_hash", "n_distinct", "one.*")
    )
    return materialize(
        first_occurrences_df.withColumn("n_needed", expr(match_threshold_sql)),
        "benchmark-windows",
    )


def _find_candidate_windows(
    documents: DataFrame, benchmark_windows: MeasuredTable
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from the benchmark windows."""
    n_blocks = min(
        1 << max(benchmark_windows.n_rows.bit_length(), 16), _MAX_BLOOM_FILTER_WORDS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    block_masks = (
        benchmark_windows.rows.groupBy(pmod("hash", n_blocks))
        .agg(expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def may_match(width: int, hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        blocks = broadcast_filter.value[hashes & n_blocks - 1]
        is_candidate = blocks != 0
        nonzero_indices = np.flatnonzero(is_candidate)
        for shift in _BLOOM_FILTER_SHIFTS:
            is_candidate[nonzero_indices] &= (
                blocks[nonzero_indices] >> (hashes[nonzero_indices] >> shift & 63) & 1
                == 1
            )
        return is_candidate

    widths = [
        width
        for (width,) in benchmark_windows.rows.selectExpr("size(slots)")
        .distinct()
        .collect()
    ]
    candidate_windows = _extract_windows(documents, widths or [1], may_match).alias(
        "windows"
    )
    candidates_df = documents.select(*document_key(), candidate_windows)
    # Use inline_outer so that Spark does not infer a filter that would process the texts twice.
    return candidates_df.select(*DOCUMENT_KEY, inline_outer("windows"))


def _extract_windows(
    df: DataFrame,
    widths: Sequence[int],
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Column:
    """Extract the windows of each text that satisfy ``predicate(width, hashes, n_words)``."""

    def extract_batch(batch: list[str]) -> pa.Array:
        template = Template.of(batch)
        n_words = np.repeat(template.sizes, template.sizes)
        offsets = sizes_to_offsets(template.sizes)
        chunks = []
        for width in widths:
            for verbatim, hashes, is_valid in template.windows(width):
                hashes = hashes.view(np.int64)
                starts = np.flatnonzero(is_valid & predicate(width, hashes, n_words))
                chunks.append(
                    (
                        starts,
                        hashes[starts],
                        np.full(len(starts), verbatim),
                        np.full(len(starts), width),
                    )
                )
        columns = [np.concatenate(column) for column in zip(*chunks)]
        order = np.argsort(columns[0], kind="stable")
        starts, hashes, verbatim, lengths = (column[order] for column in columns)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        word_indices = ranges(starts, lengths)
        fields = {
            "hash": hashes,
            "verbatim": verbatim,
            "start": (starts - offsets[text_indices]).astype(np.int32),
            "n_words": n_words[starts].astype(np.int32),
            "values": to_list_array(
                template.values[word_indices].view(np.int64), lengths
            ),
            "slots": to_list_array(template.slots[word_indices], lengths),
        }
        window_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return to_list_array(
            window_structs, np.bincount(text_indices, minlength=len(batch))
        )

    return map_texts(df.sparkSession, text_or_empty(), extract_batch, _WINDOWS_SCHEMA)
