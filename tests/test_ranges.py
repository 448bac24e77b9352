"""Tests for range partitioning and the features computed within each range."""

from collections import Counter

from pyspark.sql.functions import col

from riskloom.definitions import load_sql_definition
from riskloom.features.assembly import (
    BEHAVIOUR_FEATURES,
    HISTORY_ORDER,
    BehaviourFeatures,
)
from riskloom.features.events import filter_valid_time
from riskloom.features.frequency import FrequencyModel
from riskloom.features.inputs import read_prepared
from riskloom.operators.ranges import RANGE_ID, RangeBounds, replicate_to_ranges
from riskloom.schema import EVENT_TIME, HISTORY_SPLITS, LOG_SCHEMA
from riskloom.session import MAX_BROADCAST_BYTES, TASK_ROWS
from riskloom.sources.logs import read_labels
from tests.compare import assert_same_rows, run_sql
from tests.settings import count_shuffles_with_column, settings


def test_ranges_preserve_sort_order_and_split_hot_keys(spark):
    key_expr = (
        "CASE WHEN id < 1000 THEN 5 WHEN id < 1600 THEN NULL ELSE id - 2000 END AS key"
    )
    df = spark.range(3000).selectExpr(key_expr, "id")
    with settings(spark, {TASK_ROWS: 200}):
        ranges = RangeBounds.of(df, [col("key")], 3000)
    rows = ranges.gather(ranges.number(df, "id")).sortWithinPartitions("key").collect()
    assert [r.key for r in rows] == [r.key for r in df.sort("key").collect()]
    assert max(Counter(r[RANGE_ID] for r in rows).values()) < 600


def test_replicated_lookup_joins_without_reshuffling_input(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 4, 0) AS key", "string(id) AS cargo"
    )
    lookup_df = spark.range(3).selectExpr("nullif(id, 0) AS key", "string(id) AS found")
    with settings(spark, {TASK_ROWS: 100}):
        ranges = RangeBounds.of(df, [col("id")], 500)
    numbered_df = ranges.number(df)
    for null_safe, null_key_value in ((True, "0"), (False, None)):
        replicated_df = replicate_to_ranges(numbered_df, lookup_df, ["key"], null_safe)
        joined_df = ranges.join(
            ranges.gather(numbered_df), replicated_df, ["key"], null_safe=null_safe
        )
        assert count_shuffles_with_column(joined_df, "cargo") == 1
        actual = [r.found for r in joined_df.sortWithinPartitions("id").collect()]
        assert actual == [null_key_value, "1", "2", None] * 125


def test_features_are_correct_and_sorted_across_range_boundaries(spark, mixed_logs):
    history = read_prepared(spark, mixed_logs, HISTORY_SPLITS)
    frequency_keys = {"event_type_hour_freq": ("event_type_nm", "hour")}
    columns = [*LOG_SCHEMA.names, "target", *BEHAVIOUR_FEATURES, *frequency_keys]
    with settings(spark, {TASK_ROWS: 300, MAX_BROADCAST_BYTES: 0}):
        behaviour = BehaviourFeatures.of(filter_valid_time(history["train"]))
        frequencies = FrequencyModel.fit(history, frequency_keys)
        labels = read_labels(spark, mixed_logs)
        actual = (
            behaviour.features(frequencies, HISTORY_ORDER, labels)
            .select(*columns)
            .toArrow()
        )
    assert len(behaviour.histories.ranges.cuts) > 4
    sort_keys = [(r["customer_id"], r[EVENT_TIME]) for r in actual.to_pylist()]
    assert sort_keys == sorted(sort_keys)
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({load_sql_definition('all_features')})"
    )
    assert_same_rows(
        actual, run_sql(f"{expected_sql} WHERE split = 'train'", mixed_logs)
    )
