"""Tests that task count scales with input size while rows per task stay bounded."""

from pyspark.sql.functions import count, spark_partition_id

from riskloom.features import target
from riskloom.schema import EVENT_TIME
from riskloom.session import HOT_GROUP_ROWS, TASK_ROWS
from tests.settings import settings


def get_max_task_size(spark, encode_fn, n_rows):
    time_expr = f"TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS {EVENT_TIME}"
    events_df = spark.range(n_rows).selectExpr(
        "id div 5 AS customer_id",
        "id AS event_id",
        time_expr,
        "id % 2 AS target",
        "id % 7 AS pos_cd",
    )
    with settings(spark, {TASK_ROWS: 500, HOT_GROUP_ROWS: 500}):
        by_partition = encode_fn(events_df, ["pos_cd"]).groupBy(spark_partition_id())
        partition_sizes = [
            size for _, size in by_partition.agg(count("pos_cd_te")).collect()
        ]
    assert sum(partition_sizes) == n_rows
    return max(partition_sizes)


def test_encode_by_other_customers_bounds_partition_size(spark):
    assert get_max_task_size(spark, target.encode_by_other_customers, 12_000) < 1000


def test_encode_past_only_bounds_partition_size(spark):
    assert get_max_task_size(spark, target.encode_past_only, 12_000) < 2000


def test_encode_past_only_avoids_skew_with_many_partitions(spark):
    assert get_max_task_size(spark, target.encode_past_only, 30_000) < 850
