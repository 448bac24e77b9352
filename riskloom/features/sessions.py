"""Session-level features based on the online session ids in the logs.

By default a session is all events in a file with the same ``session_id``, regardless of customer,
and a file's events with a null id form one session. That key is heavily skewed, so these functions
avoid processing a large session in one task. For finer grouping, pass other ``keys``, for example
including ``customer_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.features.timeline import is_fast
from riskloom.functions.numeric import or_zero
from riskloom.operators.lookup import Join, lookup_join
from riskloom.operators.quantiles import middle_values, with_ranks
from riskloom.operators.running import SlicedWindow
from riskloom.operators.slicing import SLICE_ID
from riskloom.schema import AMOUNT, EVENT_KEY, EVENT_TIME, FILE_SCOPE
from riskloom.sources.sizes import MeasuredTable

SESSION_KEYS = ("session_id", *FILE_SCOPE)

# Maps each distinct-count feature to its source column.
DISTINCT_COUNT_COLUMNS = {
    "session_unique_event_types": "event_type_nm",
    "session_unique_channel_types": "channel_indicator_type",
    "session_unique_os_types": "operating_system_type",
}

SESSION_FEATURES = (
    "session_num_events",
    "session_sum_amt",
    "session_mean_amt",
    "session_median_amt",
    "session_max_amt",
    "session_duration",
    "session_avg_time_diff",
    *DISTINCT_COUNT_COLUMNS,
)


def aggregate_session_totals(
    events: DataFrame, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Compute the event count and total amount per session."""
    return events.groupBy(*keys).agg(_num_events(), _sum_amt())


def count_session_fast_events(
    gaps: DataFrame, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Count all events and fast events (``session_num_fast``) per session."""
    return gaps.groupBy(*keys).agg(_num_events(), _num_fast())


def summarize_sessions(
    gaps: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    spread_by: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Compute ``SESSION_FEATURES`` and ``session_num_fast`` from events with ``time_diff``.

    Null amounts count as 0, the median is exact, and distinct counts include null. ``gaps`` is
    scanned more than once, so it should be materialized. The ``spread_by`` columns distribute
    a skewed session's rows with equal amounts across slices.
    """
    # A struct key makes the join null-safe while reusing the shuffles of both aggregations.
    session_key = struct(*keys).alias("_session")
    timing_stats = gaps.groupBy(session_key).agg(
        expr(f"bigint(max({EVENT_TIME}) - min({EVENT_TIME})) AS session_duration"),
        expr("try_divide(sum(time_diff), count(time_diff)) AS session_avg_time_diff"),
        _num_fast(),
    )
    ranks = {
        name: greatest(name, rank)
        for name, rank in _distinct_count_ranks(["_session"]).items()
    }
    agg_exprs = [
        "sum(n) AS session_num_events",
        "sum(total) AS session_sum_amt",
        "sum(total) / sum(n) AS session_mean_amt",
        "(max(lower) + max(upper)) / 2 AS session_median_amt",
        "max(largest) AS session_max_amt",
        *(f"bigint(max({name})) AS {name}" for name in DISTINCT_COUNT_COLUMNS),
    ]
    partial_aggs = (
        _partial_session_aggregates(gaps, keys, spread_by)
        .select(session_key, "*")
        .withColumns(ranks)
    )
    summary = partial_aggs.groupBy("_session").agg(*map(expr, agg_exprs))
    joined = summary.join(timing_stats.hint("merge"), "_session")
    return joined.select("_session.*", *SESSION_FEATURES, "session_num_fast")


def join_sessions(
    df: DataFrame,
    sessions: MeasuredTable,
    keys: Sequence[str] = SESSION_KEYS,
    spread_by: Sequence[str] = EVENT_KEY,
    join: Join = lookup_join,
) -> DataFrame:
    """Join session columns onto each row; ``spread_by`` distributes the rows of skewed sessions."""
    return join(
        df,
        sessions,
        keys,
        null_safe=True,
        weight="session_num_events",
        spread_by=spread_by,
    )


def add_fast_ops_ratio(events: DataFrame) -> DataFrame:
    """Add ``fast_ops_ratio``: the session's fast event count over the customer's prior fast count.

    Requires ``session_num_fast`` and ``earlier_fast``. It is null for a customer's first event.
    """
    return events.withColumn(
        "fast_ops_ratio", try_divide("session_num_fast", "earlier_fast")
    )


def _distinct_count_ranks(keys: Sequence[str]) -> dict[str, Column]:
    """Build dense ranks whose max is the distinct count, without expanding or collecting rows."""
    window = Window.partitionBy(*keys)
    return {
        name: dense_rank().over(window.orderBy(source))
        for name, source in DISTINCT_COUNT_COLUMNS.items()
    }


def _partial_session_aggregates(
    events: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate amounts and distinct counts.

    Returns one row per session, or per slice, event type, channel and OS for a skewed session.
    """
    amount = or_zero(AMOUNT)
    slice_keys = [*keys, SLICE_ID]
    source_cols = [
        source for source in DISTINCT_COUNT_COLUMNS.values() if source not in keys
    ]
    amount_window = SlicedWindow.over(events, keys, amount, tiebreak=spread_by)
    # The tiebreaker only distributes equal amounts across slices; it does not affect the median.
    ranked = with_ranks(replace(amount_window, tiebreak=()), weight=lit(1)).rows
    if not amount_window.is_sliced:
        ranked = ranked.withColumn(SLICE_ID, lit(0))
    lower, upper = middle_values(amount)
    # One row per event type, channel and OS: cardinality is low even in the largest session.
    category_aggs = ranked.groupBy(*slice_keys, *source_cols).agg(
        count("*").alias("n"),
        F.sum(amount).alias("total"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.max(amount).alias("largest"),
    )
    sliced_categories = {
        source: when(col(SLICE_ID) != 0, col(source)) for source in source_cols
    }
    with_counts = category_aggs.withColumns(
        _distinct_count_ranks(slice_keys)
    ).withColumns(sliced_categories)
    return with_counts.groupBy(*slice_keys, *source_cols).agg(
        *(F.sum(name).alias(name) for name in ("n", "total")),
        *(
            F.max(name).alias(name)
            for name in ("lower", "upper", "largest", *DISTINCT_COUNT_COLUMNS)
        ),
    )


def _num_events() -> Column:
    return count("*").alias("session_num_events")


def _sum_amt() -> Column:
    return F.sum(or_zero(AMOUNT)).alias("session_sum_amt")


def _num_fast() -> Column:
    return count_if(is_fast()).alias("session_num_fast")
