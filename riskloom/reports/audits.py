"""Data quality checks to run on the raw inputs before building features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from riskloom.functions.numeric import or_zero, total
from riskloom.functions.parsing import parse_time, parse_tinyint
from riskloom.operators.grouping import aggregate_small_groups
from riskloom.schema import EVENT_KEY, EVENT_TIME, LOG_SCHEMA, check_schema
from riskloom.sources.logs import union_logs
from riskloom.sources.scratch import materialize

# Duplicate rows share a timestamp, so one grouping by timestamp finds both duplicates and ties.
_CUSTOMER_TIME_KEYS = ("split", "file_no", "customer_id", "time")


def audit_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Report row count, duplicates, malformed values, timestamp ties and time range per file.

    Raises ``SchemaError`` if a log has a missing column or a type mismatch.
    """
    for split, log in logs.items():
        check_schema(log, LOG_SCHEMA, split)
    compromised = col("compromised")
    is_malformed = compromised.isNotNull() & parse_tinyint(compromised).isNull()
    event_time = parse_time(col(EVENT_TIME))
    events = union_logs(logs).withColumns({"time": event_time, "is_junk": is_malformed})
    timestamp_counts_df = aggregate_small_groups(
        events.select(*_CUSTOMER_TIME_KEYS, "event_id", "is_junk"),
        _CUSTOMER_TIME_KEYS,
        count("*").alias("n"),
        count_distinct("event_id").alias("n_operations"),
        count_if("is_junk").alias("n_junk"),
    )
    return timestamp_counts_df.groupBy("split", "file_no").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(n - n_operations) AS n_repeated"),
        total(expr("if(time IS NULL, n, 0)")).alias("n_bad_times"),
        F.sum("n_junk").alias("n_bad_compromised"),
        total(expr("if(time IS NOT NULL AND n_operations > 1, n, 0)")).alias("n_tied"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def audit_labels(labels: DataFrame, log: DataFrame) -> DataFrame:
    """Report each labelled event's labels, whether they conflict, and whether it is in the log.

    ``status`` is ``matched``, ``other_customer`` if the log has the event only under another
    customer, or ``no_event``.
    """
    label_stats_df = labels.groupBy(*EVENT_KEY).agg(
        count("*").alias("n_labels"),
        F.max("target").alias("target"),
        (F.min("target") != F.max("target")).alias("conflicting"),
    )
    # Aggregate before the join so that heavily duplicated rows do not skew it.
    event_counts_df = log.groupBy(*EVENT_KEY).agg(count("*").alias("n_events"))
    matched_df = materialize(
        event_counts_df.join(label_stats_df, "event_id", "left_semi"), "reviewed"
    ).rows
    known_ids_df = matched_df.select("event_id", lit(True).alias("is_known")).distinct()
    status = (
        when(col("n_events") > 0, "matched")
        .when(col("is_known"), "other_customer")
        .otherwise("no_event")
    )
    return (
        label_stats_df.join(matched_df, list(EVENT_KEY), "left")
        .join(known_ids_df, "event_id", "left")
        .select(
            *label_stats_df.columns,
            or_zero("n_events").alias("n_events"),
            status.alias("status"),
        )
    )
