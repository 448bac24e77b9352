"""Point-in-time features, computed as of each event's timestamp and unaffected by later events.

All functions take prepared events with valid timestamps. Null amounts are treated as 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, try_divide, when

from riskloom.features.sessions import SESSION_KEYS
from riskloom.features.timeline import TrailingTotals, customer_timeline
from riskloom.functions.clock import DAY, WEEK, to_seconds
from riskloom.functions.numeric import (
    to_decimal_parts,
    flag,
    from_decimal_parts,
    or_zero,
)
from riskloom.operators.running import (
    ORDER_KEY,
    PRECEDING_ROWS,
    PRECEDING_RANGE,
    RANGE_THROUGH_CURRENT,
    WindowFrame,
    Max,
    SlicedWindow,
    Sum,
)
from riskloom.schema import AMOUNT, EVENT_KEY, EVENT_TIME, FILE_SCOPE
from riskloom.sources.scratch import materialize

SESSION_TO_DATE_FEATURES = (
    "session_num_events",
    "session_sum_amt",
    "session_max_amt",
    "session_duration",
    "session_unique_event_types",
)

# Maps each per-customer frequency feature to the column on which prior events must match.
CUSTOMER_FREQUENCY_COLUMNS = {
    "customer_mcc_freq": "mcc_code",
    "customer_timezone_freq": "timezone",
}
HISTORY_FEATURES = (
    "num_events",
    "time_diff",
    "mean_amt",
    "cnt_7d",
    "sum_7d",
    *CUSTOMER_FREQUENCY_COLUMNS,
)

VELOCITY_FEATURES = ("time_diff", "cnt_1d", "sum_1d")


def add_customer_stats_to_date(
    events: DataFrame, scope: Sequence[str] = FILE_SCOPE
) -> DataFrame:
    """Add ``num_events``, ``mean_amt``, ``std_amt`` and ``max_amt`` over strictly earlier events.

    The standard deviation accumulates each event's increment to the sum of squared deviations
    (Welford, 1962), avoiding the catastrophic cancellation of the naive sum-of-squares formula.
    """
    amount = or_zero(AMOUNT)
    n_before = col("_n_before")
    delta = amount - try_divide("_sum_before", n_before)
    m2_increment = delta * delta * n_before / (n_before + 1)
    # Rounding error in a large running sum would give identical amounts a nonzero variance.
    all_equal = "max_amt = -_minus_min"
    variance = f"if({all_equal}, 0, _squares / (num_events - 1))"
    return (
        customer_timeline(events, scope)
        .with_running(
            {
                "_n_before": Sum(lit(1), PRECEDING_ROWS),
                "_sum_before": Sum(amount, PRECEDING_ROWS),
            }
        )
        .with_running(
            {
                "num_events": Sum(lit(1), PRECEDING_RANGE),
                "_sum": Sum(amount, PRECEDING_RANGE),
                "_squares": Sum(m2_increment, PRECEDING_RANGE),
                "max_amt": Max(amount),
                "_minus_min": Max(-amount),
            }
        )
        .with_columns(
            {
                "mean_amt": expr(
                    f"if({all_equal}, max_amt, try_divide(_sum, num_events))"
                ),
                "std_amt": expr(f"if(num_events > 1, sqrt({variance}), NULL)"),
            }
        )
        .to_frame()
    )


def add_session_stats_to_date(
    events: DataFrame, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Add ``SESSION_TO_DATE_FEATURES`` over session events at or before each event's timestamp."""
    # Compute the running distinct count by summing marker rows, one per type's first occurrence.
    markers = events.groupBy(*keys, "event_type_nm").agg(
        F.min(EVENT_TIME).alias(EVENT_TIME), lit(1).alias("_is_marker")
    )
    is_event = isnull("_is_marker")
    amount = when(is_event, or_zero(AMOUNT))
    session_window = SlicedWindow.over(
        events.unionByName(
            materialize(markers, "first-types").rows, allowMissingColumns=True
        ),
        keys,
        clock=to_seconds(col(EVENT_TIME)),
        tiebreak=EVENT_KEY,
    ).with_running(
        {
            "session_num_events": Sum(flag(is_event), RANGE_THROUGH_CURRENT),
            "session_sum_amt": Sum(amount, RANGE_THROUGH_CURRENT),
            "session_max_amt": Max(amount, include_tick=True),
            "_minus_start": Max(-col(ORDER_KEY), include_tick=True),
            "session_unique_event_types": Sum(col("_is_marker"), RANGE_THROUGH_CURRENT),
        }
    )
    return (
        session_window.rows.filter(is_event)
        .withColumn("session_duration", col(ORDER_KEY) + col("_minus_start"))
        .select(*events.columns, *SESSION_TO_DATE_FEATURES)
    )


def add_velocity(events: DataFrame) -> DataFrame:
    """Add the ``VELOCITY_FEATURES`` over the customer's strictly earlier events across all files.

    ``time_diff`` is the number of seconds since the latest such event, or 0 if there is none.
    """
    periods = {"1d": DAY}
    totals = TrailingTotals(events, periods)
    return (
        customer_timeline(events, scope=(), periods=periods, n_events=totals.n_events)
        .with_running(
            {"_latest": Max(col(ORDER_KEY))} | totals.running(PRECEDING_RANGE)
        )
        .with_columns(
            {"time_diff": or_zero(col(ORDER_KEY) - col("_latest"))} | totals.columns()
        )
        .rows.select(*events.columns, *VELOCITY_FEATURES)
    )


def build_history_features(events: DataFrame, other_events: DataFrame) -> DataFrame:
    """Return the keys of ``events`` with ``HISTORY_FEATURES`` over the customer's prior history.

    The history consists of all strictly earlier rows from both DataFrames, across all files.
    """
    amounts = events.select(AMOUNT).union(other_events.select(AMOUNT))
    (max_abs_amount,) = amounts.agg(F.max(F.abs(AMOUNT))).first()
    amount_parts = {
        f"part{n}": part
        for n, part in enumerate(to_decimal_parts(or_zero(AMOUNT), max_abs_amount))
    }
    history = materialize(
        _preaggregate_history(events, other_events, amount_parts), "history"
    )
    weight = col("n_events")
    total_amount = from_decimal_parts([col(f"_{part}") for part in amount_parts])
    df = (
        customer_timeline(history.rows, (), {"7d": WEEK}, history.n_rows)
        .with_running(
            {
                "num_events": Sum(weight, PRECEDING_RANGE),
                "_n_old": Sum(weight, WindowFrame(-WEEK)),
                **{
                    f"_{part}": Sum(col(part), PRECEDING_RANGE) for part in amount_parts
                },
                **{
                    f"_{part}_old": Sum(col(part), WindowFrame(-WEEK))
                    for part in amount_parts
                },
                "_latest": Max(col(ORDER_KEY)),
            }
        )
        .with_columns(
            {
                "time_diff": expr(f"{ORDER_KEY} - _latest"),
                "mean_amt": try_divide(total_amount, "num_events"),
                "cnt_7d": expr("num_events - _n_old"),
                "sum_7d": from_decimal_parts(
                    [expr(f"_{part} - _{part}_old") for part in amount_parts]
                ),
            }
        )
        .to_frame()
    )
    for name, category in CUSTOMER_FREQUENCY_COLUMNS.items():
        df = (
            customer_timeline(df, scope=[category], n_events=history.n_rows)
            .with_running({"_same": Sum(weight, PRECEDING_RANGE)})
            .with_columns({name: when(col(category).isNotNull(), col("_same"))})
            .to_frame()
        )
    return df.filter("is_wanted").select(*EVENT_KEY, *HISTORY_FEATURES)


def _preaggregate_history(
    events: DataFrame, other_events: DataFrame, amount_parts: Mapping[str, Column]
) -> DataFrame:
    """Union both DataFrames as weighted rows, pre-aggregating old events by customer and category.

    Rows a week or more before the earliest row of ``events`` contribute only through their totals,
    so most of a long history is aggregated map-side and never sorted.
    """
    category_cols = list(CUSTOMER_FREQUENCY_COLUMNS.values())
    seconds = to_seconds(col(EVENT_TIME))
    min_event_seconds = events.agg(F.min(seconds)).first()[0]
    is_recent = seconds > lit(min_event_seconds).cast("long") - WEEK
    aggregated_history = other_events.groupBy(
        "customer_id", *category_cols, when(is_recent, seconds)
    ).agg(
        F.max(EVENT_TIME).alias(EVENT_TIME),
        F.max("event_id").alias("event_id"),
        count("*").alias("n_events"),
        *(F.sum(part).alias(name) for name, part in amount_parts.items()),
        lit(False).alias("is_wanted"),
    )
    output_events = events.withColumns(
        {"n_events": lit(1), **amount_parts, "is_wanted": lit(True)}
    )
    columns = [
        *EVENT_KEY,
        EVENT_TIME,
        *category_cols,
        "n_events",
        *amount_parts,
        "is_wanted",
    ]
    return aggregated_history.select(*columns).union(output_events.select(*columns))
