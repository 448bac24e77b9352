"""Summaries of customer sessions and event bursts for analyst review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from riskloom.features.customers import CUSTOMER_KEYS
from riskloom.features.events import attach_labels
from riskloom.features.timeline import add_burst_start_time
from riskloom.functions.numeric import total
from riskloom.operators.running import UNBOUNDED_FRAME, SlicedWindow, Sum
from riskloom.schema import AMOUNT, EVENT_TIME
from riskloom.sources.scratch import materialize


def aggregate_customer_sessions(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate by customer and session ID; ``n_customers`` counts the customers sharing the ID."""
    session_events_df = attach_labels(events.filter("session_id IS NOT NULL"), labels)
    by_customer_session = session_events_df.groupBy("customer_id", "session_id")
    sessions = materialize(
        by_customer_session.agg(
            F.min(EVENT_TIME).alias("start_time"), *_episode_aggregates()
        ),
        "sessions",
    )
    session_window = SlicedWindow.over(
        sessions.rows, ["session_id"], col("customer_id")
    )
    return session_window.with_running(
        {"n_customers": Sum(lit(1), UNBOUNDED_FRAME)}
    ).to_frame()


def find_event_bursts(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per burst: a maximal run of two or more events with gaps under a minute."""
    burst_events_df = attach_labels(add_burst_start_time(events), labels)
    return (
        burst_events_df.groupBy(*CUSTOMER_KEYS, "start_time")
        .agg(*_episode_aggregates())
        .filter("num_events > 1")
    )


def _episode_aggregates() -> list[Column]:
    return [
        F.max(EVENT_TIME).alias("end_time"),
        count("*").alias("num_events"),
        total(AMOUNT).alias("sum_amt"),
        count_if(col("target") == 1).alias("fraud_count"),
    ]
