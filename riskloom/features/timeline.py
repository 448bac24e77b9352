"""Window features over each customer's event history: gaps, velocity and trailing aggregates.

All functions take prepared events with a valid timestamp. A customer's events are ordered by time,
then ``event_id``; ``scope`` lists additional window partition columns. :class:`SlicedWindow`
handles skew by splitting high-volume customers across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.functions.clock import DAY, MINUTE, WEEK, from_seconds, to_seconds
from riskloom.functions.numeric import (
    to_decimal_parts,
    flag,
    from_decimal_parts,
    or_zero,
)
from riskloom.operators.quantiles import describe_by_group
from riskloom.operators.running import (
    ORDER_KEY,
    PRECEDING_ROWS,
    PRECEDING_RANGE,
    RANGE_THROUGH_CURRENT,
    WindowFrame,
    Max,
    Lag,
    SlicedWindow,
    Sum,
)
from riskloom.schema import AMOUNT, EVENT_KEY, EVENT_TIME, FILE_SCOPE

# Maps each speed flag to its exclusive upper bound on the gap, in seconds.
SPEED_FLAGS = {"td_lt_10s": 10, "td_lt_1m": 60, "td_lt_5m": 300, "td_lt_30m": 1800}
FAST_GAP_SECONDS = MINUTE

# Maps each trailing window's column suffix to its length in seconds.
PERIODS = {"1d": DAY, "7d": WEEK}

GAP_STATS = ("mean_time_diff", "median_time_diff", "max_time_diff")

WindowEnd = Literal["event", "before_event", "previous_event"]


def trailing_feature_names(periods: Mapping[str, int] = PERIODS) -> list[str]:
    """Return the names of the columns added by :func:`add_trailing_features`."""
    return [
        f"{measure}_{suffix}"
        for suffix in periods
        for measure in ("cnt", "sum", "mean")
    ]


TIMELINE_FEATURES = (
    "time_diff",
    *trailing_feature_names(),
    "earlier_events",
    "earlier_fast",
)


def customer_timeline(
    events: DataFrame,
    scope: Sequence[str] = FILE_SCOPE,
    periods: Mapping[str, int] | None = None,
    n_events: int | None = None,
) -> SlicedWindow:
    """Build a per-customer window ordered by epoch seconds, supporting frames of ``periods``."""
    return SlicedWindow.over(
        events,
        keys=["customer_id", *scope],
        clock=to_seconds(col(EVENT_TIME)),
        tiebreak=["event_id"],
        cycle=math.gcd(*periods.values()) if periods else None,
        n_rows=n_events,
    )


def add_gaps(
    events: DataFrame, scope: Sequence[str] = FILE_SCOPE, first_gap: int | None = 0
) -> DataFrame:
    """Add ``time_diff``: seconds since the customer's previous event, or ``first_gap`` if none."""
    timeline = customer_timeline(events, scope).with_running(_previous_time())
    return timeline.with_columns(
        {"time_diff": coalesce(_gap(), lit(first_gap))}
    ).to_frame()


def select_with_gaps(
    events: DataFrame, columns: Sequence[str], scope: Sequence[str] = FILE_SCOPE
) -> DataFrame:
    """Select ``columns``, the event time as ``seconds``, and ``time_diff``.

    Ids and timestamps compress poorly, so ``event_id`` is used only for ordering and the event time
    is shuffled in one representation instead of two.
    """
    projected = events.select(
        *dict.fromkeys([*EVENT_KEY, EVENT_TIME, *scope, *columns])
    )
    lagged = customer_timeline(projected, scope).with_running(_previous_time()).rows
    return lagged.select(
        *columns, col(ORDER_KEY).alias("seconds"), or_zero(_gap()).alias("time_diff")
    )


def add_speed_flags(
    gaps: DataFrame, limits: Mapping[str, int] = SPEED_FLAGS
) -> DataFrame:
    """Flag the events whose ``time_diff`` is strictly below each limit."""
    gap = col("time_diff")
    return gaps.withColumns({name: flag(gap < limit) for name, limit in limits.items()})


def summarize_gaps(gaps: DataFrame, keys: Sequence[str] = FILE_SCOPE) -> DataFrame:
    """Compute ``n_gaps`` and the mean, exact median and maximum of ``time_diff`` per group."""
    summary = describe_by_group(gaps, keys, "time_diff").select(
        *keys, "count", "mean", "median", "max"
    )
    return summary.toDF(*keys, "n_gaps", *GAP_STATS)


def add_trailing_features(
    events: DataFrame,
    end: WindowEnd,
    periods: Mapping[str, int] = PERIODS,
    scope: Sequence[str] = FILE_SCOPE,
) -> DataFrame:
    """Add the customer's event count, amount sum and amount mean over each trailing period.

    The window's lower bound is exclusive. ``end`` sets the upper bound:

    * ``"event"``: the event's timestamp, including the event and any ties;
    * ``"before_event"``: strictly before that timestamp;
    * ``"previous_event"``: the ``"event"`` window of the previous event, however old; null for a
      customer's first event.

    The count includes events with a null amount, the mean ignores them and an empty sum is 0.
    """
    frames = {
        "event": RANGE_THROUGH_CURRENT,
        "before_event": PRECEDING_RANGE,
        "previous_event": RANGE_THROUGH_CURRENT,
    }
    totals = TrailingTotals(events, periods)
    timeline = (
        customer_timeline(events, scope, periods, totals.n_events)
        .with_running(totals.running(frames[end]))
        .with_columns(totals.columns())
    )
    if end == "previous_event":
        timeline = timeline.with_running(_lagged_trailing(periods))
    return timeline.to_frame()


def add_timeline_features(
    events: DataFrame, scope: Sequence[str] = FILE_SCOPE
) -> DataFrame:
    """Add ``time_diff``, lagged trailing features and the :func:`add_prior_event_counts` columns.

    All features share one shuffle, which also orders duplicate rows consistently across them.
    """
    totals = TrailingTotals(events, PERIODS)
    timeline = customer_timeline(
        _pack_passthrough_columns(events, scope), scope, PERIODS, totals.n_events
    )
    return _compute_timeline_features(timeline, totals)


def add_bounded_timeline_features(
    events: DataFrame, scope: Sequence[str], totals: TrailingTotals
) -> DataFrame:
    """Like :func:`add_timeline_features`, for a ``scope`` that bounds window partition sizes.

    Does not trigger a Spark job.
    """
    timeline = SlicedWindow.over_small_groups(
        _pack_passthrough_columns(events, scope),
        keys=["customer_id", *scope],
        clock=to_seconds(col(EVENT_TIME)),
        tiebreak=["event_id"],
        cycle=math.gcd(*PERIODS.values()),
    )
    return _compute_timeline_features(timeline, totals)


def add_prior_event_counts(
    events: DataFrame, scope: Sequence[str] = FILE_SCOPE
) -> DataFrame:
    """Add ``time_diff`` and the per-customer counts ``earlier_events`` and ``earlier_fast``."""
    return (
        customer_timeline(events, scope)
        .with_running(_previous_time())
        .with_columns({"time_diff": or_zero(_gap())})
        .with_running(_prior_event_counts())
        .to_frame()
    )


def add_burst_start_time(
    events: DataFrame, scope: Sequence[str] = FILE_SCOPE
) -> DataFrame:
    """Add ``start_time``, the start of the burst of fast events containing each event."""
    is_burst_start = coalesce(_gap() >= FAST_GAP_SECONDS, lit(True))
    return (
        customer_timeline(events, scope)
        .with_running(_previous_time())
        .with_running(
            {"_start": Max(when(is_burst_start, col(ORDER_KEY)), include_tick=True)}
        )
        .with_columns({"start_time": from_seconds(col("_start"))})
        .to_frame()
    )


def is_fast() -> Column:
    """Check whether the gap is below ``FAST_GAP_SECONDS``. A first event (gap 0) counts as fast."""
    return col("time_diff") < FAST_GAP_SECONDS


class TrailingTotals:
    """Trailing window aggregates over ``events``, computed as differences of running totals.

    Spark recomputes a sliding frame for every row, whereas a running total costs O(1) per row.
    """

    def __init__(self, events: DataFrame, periods: Mapping[str, int]):
        self._periods = periods
        self.n_events, max_abs_amount = events.agg(
            count("*"), F.max(F.abs(AMOUNT))
        ).collect()[0]
        self._parts = to_decimal_parts(col(AMOUNT), max_abs_amount)

    def running(self, end: WindowFrame) -> dict[str, Sum]:
        """Return the running totals up to ``end`` and up to the start of each trailing period."""
        measures = {"events": lit(1), "amounts": flag(col(AMOUNT).isNotNull())}
        measures |= {f"part{index}": part for index, part in enumerate(self._parts)}
        frames = {"end": end} | {
            suffix: WindowFrame(-length) for suffix, length in self._periods.items()
        }
        return {
            f"_{name}_to_{bound}": Sum(value, frame)
            for name, value in measures.items()
            for bound, frame in frames.items()
        }

    def columns(self) -> dict[str, Column]:
        """Derive the :func:`trailing_feature_names` columns from the :meth:`running` totals."""

        def sum_over_period(name: str, suffix: str) -> Column:
            return expr(f"_{name}_to_end - _{name}_to_{suffix}")

        columns = {}
        for suffix in self._periods:
            total = from_decimal_parts(
                [sum_over_period(f"part{i}", suffix) for i in range(len(self._parts))]
            )
            columns[f"cnt_{suffix}"] = sum_over_period("events", suffix)
            columns[f"sum_{suffix}"] = total
            columns[f"mean_{suffix}"] = try_divide(
                total, sum_over_period("amounts", suffix)
            )
        return columns


def _pack_passthrough_columns(events: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Pack columns unused by the windows into a struct, which each step copies as one block."""
    required_cols = [*EVENT_KEY, EVENT_TIME, AMOUNT, *scope]
    passthrough = struct(
        *(name for name in events.columns if name not in required_cols)
    )
    return events.select(*required_cols, passthrough.alias("others"))


def _compute_timeline_features(
    packed_timeline: SlicedWindow, totals: TrailingTotals
) -> DataFrame:
    timeline = (
        packed_timeline.with_running(
            _previous_time() | totals.running(RANGE_THROUGH_CURRENT)
        )
        .with_columns({"time_diff": or_zero(_gap())} | totals.columns())
        .with_running(_lagged_trailing(PERIODS) | _prior_event_counts())
    )
    return timeline.to_frame().select("others.*", "*").drop("others")


def _previous_time() -> dict[str, Lag]:
    return {"_previous_time": Lag(col(ORDER_KEY))}


def _gap() -> Column:
    return expr(f"{ORDER_KEY} - _previous_time")


def _lagged_trailing(periods: Mapping[str, int]) -> dict[str, Lag]:
    return {name: Lag(col(name)) for name in trailing_feature_names(periods)}


def _prior_event_counts() -> dict[str, Sum]:
    return {
        "earlier_events": Sum(lit(1), PRECEDING_ROWS),
        "earlier_fast": Sum(flag(is_fast()), PRECEDING_ROWS),
    }
