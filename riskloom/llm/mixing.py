"""Mix possibly overlapping sources to target weights while minimising repetition.

Document sizes are aggregated by *pattern*, the set of sources a document belongs to. A minimum-cost
flow allocates each pattern's words to the source quotas, with each additional copy of a pattern
costing more than the last. A pattern is then copied in full as many times as its allocation allows,
and the remainder is sampled in order of a seeded hash (the ``draw`` column). Sampling applies a
hash threshold, so the texts are never sorted or shuffled, regardless of source size.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_size,
    array_sort,
    col,
    dense_rank,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    shiftright,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from riskloom.llm.corpus import doc_id, pack_documents, text_or_empty, word_count
from riskloom.llm.flow import SINK, SOURCE, Arc, min_cost_flow
from riskloom.operators.lookup import lookup_join
from riskloom.sources.literals import create_local_df
from riskloom.sources.scratch import materialize
from riskloom.sources.sizes import MeasuredTable

# The flow is solved on the driver, so inputs with more patterns than this are rejected.
MAX_PATTERNS = 100_000

_DRAW_BITS = 60
_BITS_PER_PASS = 12
# Number of documents past the cutoff considered for filling the shortfall (less than one document).
_MAX_FILL_CANDIDATES = 16

Source = str | None
SourceSet = tuple[Source, ...]


@dataclass(frozen=True)
class MixPlan:
    """Per-source ``targets`` and allocated words (``routed``), with the per-pattern ``selection``.

    An allocation falls below its target only when overlapping sources compete for too few words.
    """

    targets: dict[Source, float]
    routed: dict[Source, int]
    selection: MeasuredTable


class SourceMixer:
    """Computes document sizes once, then plans and applies source mixes for the corpus.

    ``source_col`` holds a source name or an array of names. Nulls and empty arrays map to an extra
    source, ``None``. ``size`` defaults to the word count, which is 0 for null or blank text. The
    sampling order is a seeded hash of the id (which may be null) and the text, so reruns are
    deterministic, and duplicate rows are counted separately but selected or dropped together. Other
    columns may have any name, and empty input gives an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        source_col: str = "source",
        size: Column | None = None,
        seed: int = 0,
    ):
        self._documents = documents
        self._spark = documents.sparkSession
        sample_hash = pmod(
            xxhash64(lit(seed), doc_id(), text_or_empty()), 1 << _DRAW_BITS
        )
        is_array = isinstance(
            documents.select(source_col).schema[0].dataType, ArrayType
        )
        source = (
            col(source_col)
            .cast("array<string>" if is_array else "string")
            .alias("source")
        )
        pattern = _source_set_key(source if is_array else array(source))
        self._placing = [pattern.alias("pattern"), sample_hash.alias("draw")]
        size = greatest((word_count() if size is None else size).cast("long"), lit(0))
        sizes_df = documents.select(
            doc_id(), source, size.alias("size"), *self._placing
        )
        self._measured = materialize(sizes_df, "sizes").rows
        totals = self._measured.groupBy("pattern").sum("size").take(MAX_PATTERNS + 1)
        if len(totals) > MAX_PATTERNS:
            raise ValueError(
                f"More than {MAX_PATTERNS} combinations of sources; merge some first"
            )
        self._names = {tuple(json.loads(key)): key for key, _ in totals}
        self._pattern_sizes = {
            tuple(json.loads(key)): total for key, total in sorted(totals)
        }

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Total size of each source, ordered by name in code point order with ``None`` last."""
        sizes: Counter[Source] = Counter()
        for pattern, size in self._pattern_sizes.items():
            sizes.update(dict.fromkeys(pattern, size))
        return {
            name: sizes[name]
            for name in sorted(sizes, key=lambda name: (name is None, name))
        }

    def plan(
        self,
        weights: Mapping[Source, float],
        fraction: float = 1.0,
        max_copies: int = 3,
    ) -> MixPlan:
        """Plan a mix of ``fraction`` times the corpus size. Sources without a weight get no quota.

        Each pattern's sampled size is within half a document of its allocation, and no document is
        selected more than ``max_copies`` times.
        """
        target_size = Fraction(fraction) * sum(self._pattern_sizes.values())
        limits = {
            source: max_copies * size for source, size in self.source_sizes.items()
        }
        targets = allocate_capped_shares(target_size, weights, limits)
        quotas = {source: round(target) for source, target in targets.items()}
        words_by_pattern = dict.fromkeys(self._pattern_sizes, 0)
        words_by_source = dict.fromkeys(targets, 0)
        for (pattern, source), n_words in allocate_words(
            self._pattern_sizes, quotas, max_copies
        ).items():
            words_by_pattern[pattern] += n_words
            words_by_source[source] += n_words

        copies_and_remainders = {
            self._names[pattern]: divmod(n_words, self._pattern_sizes[pattern] or 1)
            for pattern, n_words in words_by_pattern.items()
        }
        cutoffs = self._cuts(
            {
                key: remainder
                for key, (_, remainder) in copies_and_remainders.items()
                if remainder
            }
        )
        rows = [
            (key, n_full_copies, *cutoffs.get(key, (0, [])))
            for key, (n_full_copies, _) in copies_and_remainders.items()
        ]
        schema = "pattern string, n_whole int, cut long, fillers array<long>"
        return MixPlan(targets, words_by_source, self._table(rows, schema))

    def copies(self, mix_plan: MixPlan) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size`` and the number of ``copies`` for each input row."""
        return _add_copy_counts(self._measured, mix_plan).select(
            "doc_id", "source", "size", "copies"
        )

    def apply(self, mix_plan: MixPlan) -> DataFrame:
        """Return the input rows unchanged, each repeated according to its planned copy count."""
        copy_counts_df = _add_copy_counts(
            pack_documents(self._documents, *self._placing), mix_plan
        )
        repeated_df = copy_counts_df.select(
            "document", explode(array_repeat(lit(0), col("copies")))
        )
        return repeated_df.select("document.*")

    def _cuts(self, remainders: dict[str, int]) -> dict[str, tuple[int, list[int]]]:
        """Return each pattern's exclusive hash cutoff and the extra hashes that fill its shortfall."""
        boundaries = self._table(
            self._boundaries(remainders), "pattern string, cut long, lacking long"
        )
        fill_candidates_df = (
            lookup_join(self._measured, boundaries, ["pattern"])
            .filter("draw >= cut")
            .withColumn(
                "rank", dense_rank().over(Window.partitionBy("pattern").orderBy("draw"))
            )
            .filter(col("rank") <= _MAX_FILL_CANDIDATES)
            .groupBy("pattern", "cut", "lacking", "draw")
            .agg(F.sum("size").alias("words"))
            .groupBy("pattern", "cut", "lacking")
            .agg(expr("sort_array(collect_list(struct(draw, words)))"))
        )
        return {
            pattern: (cutoff, _first_fit(candidates, shortfall))
            for pattern, cutoff, shortfall, candidates in fill_candidates_df.collect()
        }

    def _boundaries(self, remainders: dict[str, int]) -> list[tuple[str, int, int]]:
        """Return each pattern with its hash cutoff and the word shortfall below that cutoff.

        Each pass buckets the documents by the next bits of their hash, then narrows the search to
        the bucket where the running total of words reaches the pattern's remainder.
        """
        boundaries = []
        pending = [(key, 0, remainder) for key, remainder in remainders.items()]
        shift = _DRAW_BITS
        while pending:
            prefixes = self._table(pending, "pattern string, prefix long, wanted long")
            running_total = F.sum("words").over(
                Window.partitionBy("pattern").orderBy("cell")
            )
            boundary_buckets_df = (
                lookup_join(self._measured, prefixes, ["pattern"])
                .filter(shiftright("draw", shift) == col("prefix"))
                .withColumn("cell", shiftright("draw", shift - _BITS_PER_PASS))
                .groupBy("pattern", "wanted", "cell")
                .agg(
                    *map(
                        expr,
                        ["sum(size) words", "min(draw) lowest", "max(draw) highest"],
                    )
                )
                .withColumn("lacking", col("wanted") - running_total + col("words"))
                .filter("lacking > 0 AND lacking <= words")
            )
            pending = []
            for bucket in boundary_buckets_df.collect():
                if bucket.lowest == bucket.highest:
                    boundaries.append((bucket.pattern, bucket.lowest, bucket.lacking))
                else:
                    pending.append((bucket.pattern, bucket.cell, bucket.lacking))
            shift -= _BITS_PER_PASS
        return boundaries

    def _table(self, rows: list[tuple], schema: str) -> MeasuredTable:
        return MeasuredTable(create_local_df(self._spark, rows, schema))


def allocate_capped_shares(
    total: Fraction | int, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's limit to the rest."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    shares = dict.fromkeys(limits, 0.0)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        share = min(limits[source], total * positive_weights[source] / remaining_weight)
        shares[source] = float(share)
        total = total - share
        remaining_weight = remaining_weight - positive_weights[source]
    return shares


def allocate_words(
    pattern_sizes: Mapping[SourceSet, int],
    quotas: Mapping[Source, int],
    max_copies: int,
) -> dict[tuple[SourceSet, Source], int]:
    """Allocate each pattern's words to its sources, where using a word k times costs k squared."""
    pairs = [(pattern, source) for pattern in pattern_sizes for source in pattern]
    arcs = [
        Arc(("pattern", source_set), ("quota", source), quotas[source])
        for source_set, source in pairs
    ]
    arcs += [Arc(("quota", source), SINK, quota) for source, quota in quotas.items()]
    arcs += [
        Arc(SOURCE, ("pattern", pattern), size, cost=2 * copy_index + 1)
        for pattern, size in pattern_sizes.items()
        for copy_index in range(max_copies)
    ]
    return dict(zip(pairs, min_cost_flow(arcs)))


def _first_fit(candidates: list[tuple[int, int]], shortfall: int) -> list[int]:
    """Select hashes by first fit to fill ``shortfall``, allowing one overshoot if it is closer."""
    selected_hashes, best_fit = [], (shortfall, [])
    for sample_hash, n_words in candidates:
        best_fit = min(
            best_fit, (abs(shortfall - n_words), [*selected_hashes, sample_hash])
        )
        if n_words <= shortfall:
            selected_hashes.append(sample_hash)
            shortfall -= n_words
    return best_fit[1]


def _source_set_key(source_names: Column) -> Column:
    """Encode a row's distinct sources as a sorted JSON array."""
    sources_json = to_json(array_sort(array_distinct(source_names)))
    return when(array_size(source_names) > 0, sources_json).otherwise("[null]")


def _add_copy_counts(df: DataFrame, mix_plan: MixPlan) -> DataFrame:
    joined_df = lookup_join(df, mix_plan.selection, ["pattern"])
    copy_count_sql = "n_whole + int(draw < cut OR array_contains(fillers, draw))"
    return joined_df.withColumn("copies", expr(copy_count_sql))
