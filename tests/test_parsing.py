"""Tests for parsing raw rows into typed columns. The malformed values are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from riskloom.features.events import attach_labels, filter_labelled, prepare
from riskloom.features.rowwise import add_row_features
from riskloom.functions.clock import from_seconds, start_of_hour, to_seconds
from riskloom.schema import AMOUNT, EVENT_TIME, LOG_SCHEMA, SchemaError, check_schema
from riskloom.sources.logs import read_export_files
from tests.logs import (
    INVALID_TIMESTAMPS,
    column,
    make_events,
    make_labels,
    make_raw_log,
    row,
    to_arrow,
)
from tests.settings import settings


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_timestamps_in_exact_format(spark, ansi):
    valid_values = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "0001-01-01 00:00:00"]
    raw_values = [*valid_values, None, *INVALID_TIMESTAMPS, "２024-03-05 10:00:00"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = column(
            prepare(make_raw_log(spark, map(row, range(99), raw_values))), EVENT_TIME
        )
    assert parsed[:3] == [datetime.fromisoformat(value) for value in valid_values]
    assert parsed[3:] == [None] * (len(raw_values) - 3)


def test_compromised_parses_only_integer_strings_in_byte_range(spark):
    expected = {"1": 1, "+1": 1, "001": 1, "0": 0, "2": 2, "-128": -128, "127": 127}
    expected |= dict.fromkeys(
        [None, "", "128", "9" * 30, "1.0", " 1", "1\n", "true", "١"]
    )
    log_df = make_raw_log(
        spark, [row(i, compromised=value) for i, value in enumerate(expected)]
    )
    assert column(prepare(log_df), "compromised") == list(expected.values())


def test_timestamp_conversions_ignore_daylight_saving_time(spark):
    event_time = col(EVENT_TIME)
    events = make_events(
        spark, [row(1, "2024-03-10 02:30:00"), row(2, "1969-12-31 23:59:59")]
    )
    result_df = events.select(
        to_seconds(event_time),
        from_seconds(to_seconds(event_time)),
        start_of_hour(event_time),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (-1, datetime(1969, 12, 31, 23, 59, 59), datetime(1969, 12, 31, 23)),
        (1710037800, datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2)),
    ]


def test_row_features(spark):
    rows = [
        row(
            1,
            "2024-01-01 00:00:00",
            compromised="1",
            device_system_version="",
            **{AMOUNT: 0.0}
        ),
        row(2, "2024-01-07 23:00:00", compromised="2", **{AMOUNT: -1.0}),
        row(3, "junk", compromised="300"),
    ]
    features = add_row_features(prepare(make_raw_log(spark, rows)))
    assert column(features, "hour") == [0, 23, None]
    assert column(features, "weekday") == [1, 7, None]
    assert column(features, "log_amt") == [0.0, None, None]
    assert column(features, AMOUNT) == [0.0, -1.0, 0.0]
    assert column(features, "compromised_flag") == [1, 0, None]
    assert column(features, "device_missing") == [0, 1, 1]


def test_label_joins_do_not_duplicate_or_add_rows(spark):
    log_df = make_raw_log(spark, [row(1), row(1), row(2), row(3)])
    labels = make_labels(
        spark, [(1, 1, 0), (1, 1, 1), (1, 2, 0), (1, 2, 0), (2, 3, 1), (1, 4, 1)]
    )
    assert column(attach_labels(log_df, labels), "target") == [1, 1, 0, None]
    assert column(filter_labelled(log_df, labels), "target") == [1, 1, 0]


def test_schema_check_reports_all_errors(spark):
    log_df = (
        make_raw_log(spark, [row(1)]).drop("pos_cd").withColumn("mcc_code", lit(5411))
    )
    with pytest.raises(
        SchemaError, match="mcc_code is int, expected string; pos_cd is missing"
    ):
        check_schema(log_df, LOG_SCHEMA, "train")


def test_export_files_are_numbered_in_input_order(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("b.parquet", "a.parquet")]
    for event_id, path in enumerate(paths):
        pq.write_table(to_arrow([row(event_id)]).drop_columns("file_no"), path)
    assert column(read_export_files(spark, paths), "file_no") == [1, 2]
