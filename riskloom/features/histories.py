"""Range-partition a log's events by customer and time, and compute their timeline features.

A single range shuffle is reused for the windows, the large lookup joins and the sort. Windows are
precomputed only for customers whose history spans a range boundary, including those with the most
events.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, when

from riskloom.features import timeline
from riskloom.features.events import deduplicate_labels
from riskloom.functions.clock import to_seconds
from riskloom.functions.numeric import or_zero
from riskloom.operators.lookup import lookup_join
from riskloom.operators.ranges import RANGE_ID, RangeBounds, replicate_to_ranges
from riskloom.operators.sieve import MAY_MATCH, mark_bloom_filter_matches
from riskloom.schema import AMOUNT, EVENT_KEY, EVENT_TIME
from riskloom.sources.scratch import materialize
from riskloom.sources.sizes import MeasuredTable

# Struct of timeline features for customers that span a range boundary; null for all other events.
_PRECOMPUTED_TIMELINE_COL = "known_timeline"


@dataclass(frozen=True)
class CustomerHistories:
    """Events that have been assigned a range id but not yet shuffled.

    If ``kept`` is set, lookup rows are fetched only for that subset of the events.
    """

    numbered: DataFrame
    ranges: RangeBounds
    totals: timeline.TrailingTotals
    scope: Sequence[str]
    kept: DataFrame | None = None

    @classmethod
    def of(cls, events: DataFrame, scope: Sequence[str]) -> CustomerHistories:
        """Assign ranges to prepared events with valid timestamps, which should be cheap to scan."""
        totals = timeline.TrailingTotals(events, timeline.PERIODS)
        sort_keys = [col("customer_id"), to_seconds(col(EVENT_TIME)), col("event_id")]
        ranges = RangeBounds.of(events, sort_keys, totals.n_events)
        with_range_ids = ranges.number(events.filter(~_spans_range_boundary(ranges)))
        if ranges.cuts:
            boundary_events = timeline.add_timeline_features(
                events.filter(_spans_range_boundary(ranges)), scope
            )
            boundary_with_range_ids = ranges.number(boundary_events, "earlier_events")
            materialized = materialize(
                boundary_with_range_ids, "timeline", compact=True
            ).rows
            timeline_struct = struct(*timeline.TIMELINE_FEATURES).alias(
                _PRECOMPUTED_TIMELINE_COL
            )
            # With a nullable range id, a join would inline the whole range search into a filter.
            precomputed = materialized.select(
                *events.columns, or_zero(RANGE_ID).alias(RANGE_ID), timeline_struct
            )
            with_range_ids = with_range_ids.unionByName(
                precomputed, allowMissingColumns=True
            )
        return cls(with_range_ids, ranges, totals, scope)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> CustomerHistories:
        """Apply a transformation that only adds columns or filters entire scope groups."""
        kept = None if self.kept is None else func(self.kept)
        return replace(self, numbered=func(self.numbered), kept=kept)

    def for_labelled(self, labels: DataFrame) -> CustomerHistories:
        """Return histories optimized for a caller that keeps only labelled events.

        Events ruled out by the Bloom filter still contribute to the windows. They are shuffled with
        only the columns the windows read, the rest set to null, and need no lookup table rows.
        """
        if not self.ranges.cuts:
            return self
        required_cols = {*EVENT_KEY, EVENT_TIME, AMOUNT, RANGE_ID, *self.scope}
        payload_cols = [
            name for name in self.numbered.columns if name not in required_cols
        ]
        flagged = mark_bloom_filter_matches(
            self.numbered, MeasuredTable(labels), EVENT_KEY
        )
        mask_exprs = {name: when(col(MAY_MATCH), col(name)) for name in payload_cols}
        masked = flagged.withColumns(mask_exprs).drop(MAY_MATCH)
        return replace(self, numbered=masked, kept=flagged.filter(MAY_MATCH))

    def with_timeline(self) -> DataFrame:
        """Shuffle the events into one partition per range and add the ``TIMELINE_FEATURES``."""
        partitioned = self.ranges.gather(self.numbered)
        df = timeline.add_bounded_timeline_features(
            partitioned, [*self.scope, RANGE_ID], self.totals
        )
        if not self.ranges.cuts:
            return df
        features = {
            name: expr(
                f"if({_PRECOMPUTED_TIMELINE_COL} IS NULL, {name}, {_PRECOMPUTED_TIMELINE_COL}.{name})"
            )
            for name in timeline.TIMELINE_FEATURES
        }
        return df.withColumns(features).drop(_PRECOMPUTED_TIMELINE_COL)

    def join(
        self,
        df: DataFrame,
        table: MeasuredTable,
        keys: Sequence[str],
        *,
        null_safe: bool = False,
        **_skew_options: object,
    ) -> DataFrame:
        """Like :func:`lookup_join`, but avoids reshuffling the output of :meth:`with_timeline`."""
        if table.fits_broadcast:
            return lookup_join(df, table, keys, null_safe=null_safe)
        replicated_lookup = replicate_to_ranges(
            self._served, table.rows, keys, null_safe
        )
        return self.ranges.join(df, replicated_lookup, keys, null_safe=null_safe)

    def join_labels(self, df: DataFrame, labels: DataFrame, how: str) -> DataFrame:
        """Add ``target`` to the output of :meth:`with_timeline` using a left or inner join."""
        if MeasuredTable(labels).fits_broadcast:
            return df.join(broadcast(deduplicate_labels(labels)), list(EVENT_KEY), how)

        def replicate_labels(condition: Column, keys: Sequence[str]) -> DataFrame:
            deduped_labels = deduplicate_labels(labels.filter(condition))
            return replicate_to_ranges(
                self._served.filter(condition), deduped_labels, keys
            )

        # Unless a customer spans a range boundary, customer_id alone determines a label's range.
        spans_boundary = _spans_range_boundary(self.ranges)
        range_labels = replicate_labels(~spans_boundary, ["customer_id"]).unionByName(
            replicate_labels(spans_boundary, EVENT_KEY)
        )
        return self.ranges.join(df, range_labels, EVENT_KEY, how)

    @property
    def _served(self) -> DataFrame:
        return self.numbered if self.kept is None else self.kept


def _spans_range_boundary(ranges: RangeBounds) -> Column:
    """Return a non-null predicate for rows whose customer's history contains a range boundary."""
    boundary_customers = {customer_id for customer_id, *_ in ranges.cuts}
    customer_id = col("customer_id")
    on_boundary = customer_id.isin(sorted(boundary_customers - {None}))
    return (
        customer_id.isNull() | on_boundary
        if None in boundary_customers
        else customer_id.isNotNull() & on_boundary
    )
