"""Assemble all event features in the order used by the feature tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from riskloom.features import customers, sessions, timeline
from riskloom.features.frequency import FREQUENCY_KEYS, FrequencyModel, rare_flag_names
from riskloom.features.histories import CustomerHistories
from riskloom.features.rowwise import (
    CALENDAR_FEATURES,
    DEVICE_FLAGS,
    add_calendar,
    add_device_flags,
    add_log_amount,
)
from riskloom.features.target import TargetEncoder, encoding_names
from riskloom.functions.clock import from_seconds
from riskloom.operators.lookup import end_join_chain
from riskloom.schema import AMOUNT, EVENT_TIME, FILE_SCOPE
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize
from riskloom.sources.sizes import MeasuredTable
from riskloom.sources.store import OUTPUT_COL

# The 43 features derived solely from the events of a single log.
BEHAVIOUR_FEATURES = (
    *CALENDAR_FEATURES,
    "time_diff",
    *timeline.GAP_STATS,
    *timeline.SPEED_FLAGS,
    "fast_ops_ratio",
    *timeline.trailing_feature_names(),
    "log_amt",
    *customers.AMOUNT_STATS,
    "amt_zscore",
    *DEVICE_FLAGS,
    *sessions.SESSION_FEATURES,
    *customers.CUSTOMER_SESSION_STATS,
)
# The 75 features that need no labels, and the full set of 79.
LABEL_FREE_FEATURES = (*BEHAVIOUR_FEATURES, *FREQUENCY_KEYS, *rare_flag_names())
FEATURES = (*LABEL_FREE_FEATURES, *encoding_names())

# Sort order of the stored tables. The last column breaks ties even between duplicate rows, so
# range partitioning can always distribute the rows evenly.
HISTORY_ORDER = ("customer_id", EVENT_TIME, "event_id", "earlier_events")


class BehaviourAggregates(NamedTuple):
    """File-, session- and customer-level aggregates of a log's events."""

    files: MeasuredTable
    sessions: MeasuredTable
    customers: MeasuredTable

    @classmethod
    def of(
        cls, events: DataFrame, scope: Sequence[str] = FILE_SCOPE
    ) -> BehaviourAggregates:
        """Aggregate prepared events with valid timestamps, shuffling only the required columns."""
        session_keys = ["session_id", *scope]
        customer_keys = [*scope, "customer_id"]
        required_cols = dict.fromkeys(
            [
                *customer_keys,
                *session_keys,
                AMOUNT,
                *sessions.DISTINCT_COUNT_COLUMNS.values(),
            ]
        )
        gaps_table = materialize(
            timeline.select_with_gaps(events, [*required_cols], scope),
            "gaps",
            compact=True,
        )
        gaps = gaps_table.rows.withColumn(EVENT_TIME, from_seconds(col("seconds")))

        def summarize_files() -> MeasuredTable:
            return materialize(timeline.summarize_gaps(gaps, scope), "files")

        def summarize_sessions_and_customers() -> tuple[MeasuredTable, MeasuredTable]:
            summary = sessions.summarize_sessions(
                gaps, session_keys, ["seconds", "customer_id"]
            )
            session_stats = materialize(summary, "sessions", compact=True)
            amount_stats = gaps.groupBy(*customer_keys).agg(
                *customers.amount_agg_exprs()
            )
            customer_session_stats = customers.aggregate_customer_sessions(
                gaps, session_stats, scope
            )
            return session_stats, materialize(
                amount_stats.join(customer_session_stats, customer_keys), "customers"
            )

        file_stats, session_and_customer_stats = run_concurrently(
            events.sparkSession, summarize_files, summarize_sessions_and_customers
        )
        return cls(file_stats, *session_and_customer_stats)


@dataclass(frozen=True)
class BehaviourFeatures:
    """A log's customer histories and its file-, session- and customer-level aggregates.

    These features need no fitted model. All windows and session and customer statistics are
    partitioned by the ``scope`` columns.
    """

    histories: CustomerHistories
    files: MeasuredTable
    sessions: MeasuredTable
    customers: MeasuredTable
    scope: tuple[str, ...]
    reviewed: DataFrame | None = None

    @classmethod
    def of(
        cls,
        events: DataFrame,
        scope: Sequence[str] = FILE_SCOPE,
        summarize: Callable[
            [DataFrame, Sequence[str]], BehaviourAggregates
        ] = BehaviourAggregates.of,
    ) -> BehaviourFeatures:
        """Build from prepared events with valid timestamps. Scans ``events`` several times."""
        if not scope:
            events, scope = events.withColumn("whole_log", isnull(EVENT_TIME)), [
                "whole_log"
            ]
        histories, aggregates = run_concurrently(
            events.sparkSession,
            lambda: CustomerHistories.of(events, scope),
            lambda: summarize(events, scope),
        )
        return cls(histories, *aggregates, tuple(scope))

    def of_files(self, files: Sequence[int]) -> BehaviourFeatures:
        """Filter to the given export files. The scope must include ``file_no``."""
        file_filter = col("file_no").isin(list(files))
        tables = (self.files, self.sessions, self.customers)
        filtered_tables = [
            table.seen_as(table.rows.filter(file_filter)) for table in tables
        ]
        histories = self.histories.transform(lambda events: events.filter(file_filter))
        return BehaviourFeatures(histories, *filtered_tables, self.scope, self.reviewed)

    def of_labelled(self, labels: DataFrame) -> BehaviourFeatures:
        """Keep only labelled events, with ``target``. Windows and aggregates cover all events."""
        return replace(
            self, histories=self.histories.for_labelled(labels), reviewed=labels
        )

    def features(
        self,
        frequencies: FrequencyModel,
        sort_by: Sequence[str] = (),
        labels: DataFrame | None = None,
        encoder: TargetEncoder | None = None,
    ) -> DataFrame:
        """Return one row per event with the ``LABEL_FREE_FEATURES`` and some helper columns.

        ``labels`` adds ``target``, and ``encoder`` adds the target encodings. Rows are shuffled
        once, before features are added, no matter how many lookup tables are too large to
        broadcast. A second shuffle is needed only for a sort order other than ``HISTORY_ORDER``,
        optionally prefixed by ``OUTPUT_COL``.
        """
        df = add_calendar(self.histories.with_timeline())
        join = self.histories.transform(add_calendar).join
        if self.reviewed is not None:
            df = self.histories.join_labels(df, self.reviewed, "inner")
        if labels is not None:
            df = self.histories.join_labels(df, labels, "left")
        df = join(df, self.customers, [*self.scope, "customer_id"])
        df = sessions.join_sessions(
            df, self.sessions, ["session_id", *self.scope], join=join
        )
        df = join(df, self.files, self.scope)
        if encoder:
            df = encoder.encode(df, join=join)
        df = frequencies.add_counts(end_join_chain(df), join)
        if sort_by and tuple(sort_by) not in (
            HISTORY_ORDER,
            (OUTPUT_COL, *HISTORY_ORDER),
        ):
            df = df.repartitionByRange(*sort_by)
        # Add row-wise features last to keep them out of both the shuffle and the sort.
        return (
            (df.sortWithinPartitions(*sort_by) if sort_by else end_join_chain(df))
            .transform(timeline.add_speed_flags)
            .transform(sessions.add_fast_ops_ratio)
            .transform(customers.add_amount_scores)
            .transform(add_log_amount)
            .transform(add_device_flags)
            .transform(frequencies.add_rare_flags)
        )


def build_features(
    events: DataFrame, frequencies: FrequencyModel, scope: Sequence[str] = FILE_SCOPE
) -> DataFrame:
    """Append the 75 ``LABEL_FREE_FEATURES`` to prepared events with valid timestamps."""
    features = BehaviourFeatures.of(events, scope).features(frequencies)
    return features.select(*events.columns, *LABEL_FREE_FEATURES)
