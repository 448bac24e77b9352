"""Customer-level statistics over all of a customer's events, including later ones.

These features are not point-in-time correct; for ones that are, see
:mod:`riskloom.features.point_in_time`. Null amounts are treated as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_samp, when

from riskloom.features.sessions import join_sessions
from riskloom.functions.numeric import or_zero
from riskloom.operators.lookup import lookup_join
from riskloom.schema import AMOUNT, FILE_SCOPE
from riskloom.sources.sizes import MeasuredTable

CUSTOMER_KEYS = (*FILE_SCOPE, "customer_id")

AMOUNT_STATS = ("num_events", "mean_amt", "std_amt", "max_amt")
CUSTOMER_SESSION_STATS = (
    "cust_avg_num_events_per_session",
    "cust_max_num_events_per_session",
    "cust_avg_sum_amt_per_session",
    "cust_max_sum_amt_per_session",
)

# Added to the standard deviation to avoid division by zero when all amounts are equal.
STD_FLOOR = 1e-6


def amount_agg_exprs() -> list[Column]:
    """Return aggregate expressions for ``AMOUNT_STATS``. ``std_amt`` is null for a single event."""
    amount = or_zero(AMOUNT)
    # Merging partial moments can introduce rounding error, which STD_FLOOR would magnify.
    all_equal = (count("*") > 1) & (F.min(amount) == F.max(amount))
    return [
        count("*").alias("num_events"),
        avg(amount).alias("mean_amt"),
        when(all_equal, 0.0).otherwise(stddev_samp(amount)).alias("std_amt"),
        F.max(amount).alias("max_amt"),
    ]


def aggregate_customer_sessions(
    events: DataFrame, session_stats: MeasuredTable, scope: Sequence[str] = FILE_SCOPE
) -> DataFrame:
    """Compute each customer's ``CUSTOMER_SESSION_STATS`` from a table of session totals.

    Averages are weighted by event count, so longer sessions contribute more. Events are
    pre-aggregated by customer and session, so only the counts are joined.
    """
    event_counts = events.groupBy(*scope, "customer_id", "session_id").agg(
        count("*").alias("n")
    )
    joined = join_sessions(
        event_counts, session_stats, ["session_id", *scope], spread_by=["customer_id"]
    )
    return joined.groupBy(*scope, "customer_id").agg(
        expr(
            "sum(double(n) * session_num_events) / sum(n) AS cust_avg_num_events_per_session"
        ),
        F.max("session_num_events").alias("cust_max_num_events_per_session"),
        expr("sum(n * session_sum_amt) / sum(n) AS cust_avg_sum_amt_per_session"),
        F.max("session_sum_amt").alias("cust_max_sum_amt_per_session"),
    )


def join_customers(
    events: DataFrame,
    customer_stats: MeasuredTable,
    keys: Sequence[str] = CUSTOMER_KEYS,
) -> DataFrame:
    """Join customer-level columns to each event. ``customer_stats`` must include ``num_events``."""
    return lookup_join(
        events, customer_stats, keys, weight="num_events", spread_by=["event_id"]
    )


def add_amount_scores(events: DataFrame) -> DataFrame:
    """Add two amount scores based on each row's ``mean_amt`` and ``std_amt``.

    ``amt_standardized`` is the usual z-score. ``amt_zscore``, used in the feature tables, is
    ``amount - mean / std``, which preserves the scale of the amount.
    """
    amount = or_zero(AMOUNT)
    mean = col("mean_amt")
    std = col("std_amt") + STD_FLOOR
    return events.withColumns(
        {"amt_zscore": amount - mean / std, "amt_standardized": (amount - mean) / std}
    )
