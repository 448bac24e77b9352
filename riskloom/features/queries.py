"""Standalone queries that compute each feature group from a directory of raw logs.

Unless noted otherwise, a query reads the train log, does not deduplicate rows, and processes
each export file independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import (
    customers,
    point_in_time,
    rowwise,
    sessions,
    target,
    timeline,
)
from riskloom.features.events import (
    attach_labels,
    filter_labelled,
    prepare,
    filter_valid_time,
)
from riskloom.features.frequency import (
    PAIR_KEYS,
    SINGLE_KEYS,
    FrequencyModel,
    count_keys,
    rare_flag_names,
)
from riskloom.features.inputs import read_events, read_labelled_log, read_prepared
from riskloom.features.sampling import first_rows_per_file
from riskloom.operators.families import KeySets
from riskloom.schema import AMOUNT, CATEGORIES, EVENT_KEY, EVENT_TIME, HISTORY_SPLITS
from riskloom.sources.logs import read_labels, read_log, read_logs, union_logs
from riskloom.sources.scratch import materialize

_ROW_ID_COLUMNS = ("file_no", *EVENT_KEY)
_ENCODED_SPLITS = ("train", "test")


def labelled_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with its fraud label, which is null for unreviewed operations."""
    return read_labelled_log(spark, data_dir)


def scan_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the categorical columns of each history file's first million rows for a quick fit."""
    sample = first_rows_per_file(union_logs(read_logs(spark, data_dir, HISTORY_SPLITS)))
    return sample.select(
        "split", "file_no", "row_no", *EVENT_KEY, EVENT_TIME, *CATEGORIES
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's hour and weekday; both are null if its timestamp cannot be parsed."""
    events = rowwise.add_calendar(prepare(read_log(spark, data_dir, "train")))
    return events.select(*_ROW_ID_COLUMNS, *rowwise.CALENDAR_FEATURES)


def device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each row for missing device data, VoIP calls, remote desktop use and root access."""
    events = rowwise.add_device_flags(prepare(read_log(spark, data_dir, "train")))
    return events.select(*_ROW_ID_COLUMNS, *rowwise.DEVICE_FLAGS)


def velocity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's gap since the customer's previous event and four velocity flags."""
    events = timeline.add_speed_flags(timeline.add_gaps(read_events(spark, data_dir)))
    return events.select(*_ROW_ID_COLUMNS, "time_diff", *timeline.SPEED_FLAGS)


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and maximum gap per file, across all its customers."""
    return timeline.summarize_gaps(
        timeline.add_gaps(read_events(spark, data_dir))
    ).drop("n_gaps")


def customer_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and maximum gap per customer."""
    gaps = timeline.add_gaps(read_events(spark, data_dir))
    return timeline.summarize_gaps(gaps, customers.CUSTOMER_KEYS).drop("n_gaps")


def fast_ops_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, divide its session's fast event count by the customer's prior fast count."""
    events = timeline.add_prior_event_counts(read_events(spark, data_dir))
    gaps = materialize(
        events.select(*_ROW_ID_COLUMNS, "session_id", "time_diff", "earlier_fast"),
        "gaps",
    )
    session_counts = materialize(
        sessions.count_session_fast_events(gaps.rows), "sessions"
    )
    ratios = sessions.add_fast_ops_ratio(
        sessions.join_sessions(gaps.rows, session_counts)
    )
    return ratios.select(*_ROW_ID_COLUMNS, "session_id", "fast_ops_ratio")


def rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-day and 7-day rolling customer aggregates up to and including each event."""
    return _compute_trailing_features(spark, data_dir, "event")


def rolling_before_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-day and 7-day rolling customer aggregates strictly before each event."""
    return _compute_trailing_features(spark, data_dir, "before_event")


def rolling_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-day and 7-day rolling aggregates as of the customer's previous event."""
    return _compute_trailing_features(spark, data_dir, "previous_event")


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's event count and amount mean, standard deviation and maximum."""
    per_customer = read_events(spark, data_dir).groupBy(*customers.CUSTOMER_KEYS)
    return per_customer.agg(*customers.amount_agg_exprs())


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null-filled amounts, log amounts and z-scores over all the customer's amounts."""
    events = read_events(spark, data_dir)
    stats = events.groupBy(*customers.CUSTOMER_KEYS).agg(*customers.amount_agg_exprs())
    return (
        customers.join_customers(events, materialize(stats, "customers"))
        .transform(customers.add_amount_scores)
        .transform(rowwise.add_log_amount)
        .select(*_ROW_ID_COLUMNS, AMOUNT, "log_amt", "amt_zscore", "amt_standardized")
    )


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's event count, amount stats, duration, mean gap and distinct counts."""
    required_cols = [
        "event_id",
        EVENT_TIME,
        AMOUNT,
        "time_diff",
        *sessions.DISTINCT_COUNT_COLUMNS.values(),
    ]
    events = timeline.add_gaps(read_events(spark, data_dir))
    gaps = materialize(events.select(*sessions.SESSION_KEYS, *required_cols), "gaps")
    summary = sessions.summarize_sessions(gaps.rows)
    return summary.select("file_no", "session_id", *sessions.SESSION_FEATURES)


def customer_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical and maximum event count and total amount of each customer's sessions."""
    events = read_events(spark, data_dir)
    totals = materialize(sessions.aggregate_session_totals(events), "sessions")
    return customers.aggregate_customer_sessions(events, totals)


def customer_stats_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each amount using statistics of the customer's strictly earlier amounts."""
    events = point_in_time.add_customer_stats_to_date(read_events(spark, data_dir))
    scored = customers.add_amount_scores(events)
    return scored.select(*_ROW_ID_COLUMNS, *customers.AMOUNT_STATS, "amt_standardized")


def session_stats_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time session statistics as of each event."""
    events = point_in_time.add_session_stats_to_date(read_events(spark, data_dir))
    return events.select(
        *_ROW_ID_COLUMNS, "session_id", *point_in_time.SESSION_TO_DATE_FEATURES
    )


def scoring_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each test event's features from the customer's full prior history in all four logs."""
    logs = read_prepared(spark, data_dir)
    test_events = filter_valid_time(logs.pop("test"))
    return point_in_time.build_history_features(
        test_events, filter_valid_time(union_logs(logs))
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the category values of train and test rows using the history logs."""
    return _encode_frequencies(spark, data_dir, SINGLE_KEYS, list(SINGLE_KEYS))


def cross_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the category pairs of train and test rows using the history logs."""
    return _encode_frequencies(spark, data_dir, PAIR_KEYS, list(PAIR_KEYS))


def rare_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the category values of train and test rows that are rare in the history logs."""
    return _encode_frequencies(
        spark, data_dir, SINGLE_KEYS, rare_flag_names(SINGLE_KEYS)
    )


def cross_rare_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the category pairs of train and test rows that are rare in the history logs."""
    return _encode_frequencies(spark, data_dir, PAIR_KEYS, rare_flag_names(PAIR_KEYS))


def rare_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequency table's rarity threshold and the number of keys and rows below it."""
    summary = FrequencyModel(
        count_keys(read_prepared(spark, data_dir, HISTORY_SPLITS))
    ).summary()
    return summary.select("model", "n_keys", "threshold", "n_rare_keys", "n_rare_rows")


def rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rare category values and pairs in the history logs for analyst review."""
    model = FrequencyModel.fit(read_prepared(spark, data_dir, HISTORY_SPLITS))
    return model.rare_keys().select("model", "key1", "key2", "freq", "threshold")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode four categorical columns of train and test rows using the train labels."""
    logs = read_prepared(spark, data_dir, _ENCODED_SPLITS)
    labelled = filter_labelled(
        filter_valid_time(logs["train"]), read_labels(spark, data_dir)
    )
    encoded = target.TargetEncoder.fit(labelled).encode(union_logs(logs))
    return encoded.select("split", *EVENT_KEY, *target.encoding_names())


def target_encode_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode all labelled events using the preceding labels in customer and time order."""
    labelled = filter_labelled(
        read_events(spark, data_dir), read_labels(spark, data_dir)
    )
    return target.encode_expanding(labelled)


def target_encode_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode events across all files using the labels of strictly earlier events."""
    events = attach_labels(read_events(spark, data_dir), read_labels(spark, data_dir))
    return target.encode_past_only(events)


def target_encode_other_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode events across all files using only other customers' labels."""
    events = attach_labels(read_events(spark, data_dir), read_labels(spark, data_dir))
    return target.encode_by_other_customers(events)


def _compute_trailing_features(
    spark: SparkSession, data_dir: str, end: timeline.WindowEnd
) -> DataFrame:
    events = timeline.add_trailing_features(read_events(spark, data_dir), end)
    return events.select(*_ROW_ID_COLUMNS, *timeline.trailing_feature_names())


def _encode_frequencies(
    spark: SparkSession, data_dir: str, key_sets: KeySets, features: Sequence[str]
) -> DataFrame:
    logs = read_prepared(spark, data_dir)
    model = FrequencyModel.fit(
        {split: logs[split] for split in HISTORY_SPLITS}, key_sets
    )
    events = rowwise.add_calendar(
        union_logs({split: logs[split] for split in _ENCODED_SPLITS})
    )
    return model.encode(events).select("split", *EVENT_KEY, *features)
