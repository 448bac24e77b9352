"""Tests for derived Spark sessions and concurrent jobs."""

import pytest
from pyspark.sql import SparkSession

from riskloom.session import (
    HOT_GROUP_ROWS,
    run_concurrently,
    run_once,
    get_setting,
    shuffle_partitions,
    with_shuffle_partitions,
)
from tests.settings import settings


def test_derived_session_inherits_config_without_modifying_parent(spark):
    n_partitions = shuffle_partitions(spark)
    with settings(spark, {HOT_GROUP_ROWS: 123}):
        derived = with_shuffle_partitions(spark, n_partitions + 1)
    assert (get_setting(derived, HOT_GROUP_ROWS), shuffle_partitions(derived)) == (
        123,
        n_partitions + 1,
    )
    assert shuffle_partitions(spark) == n_partitions
    assert shuffle_partitions(SparkSession.getActiveSession()) == n_partitions
    assert shuffle_partitions(SparkSession.builder.getOrCreate()) == n_partitions


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_shared_action_runs_once_across_concurrent_calls(spark):
    runs = []
    shared_action = run_once(lambda: runs.append(spark.range(5).count()))
    run_concurrently(spark, shared_action, shared_action, shared_action)
    assert runs == [5]
