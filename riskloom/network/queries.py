"""Customer graph queries over all four logs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.events import filter_labelled
from riskloom.network.links import distance_to_fraud, find_linked_groups
from riskloom.sources.logs import read_labels, read_logs, union_logs


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared session ids to find possible fraud rings or id errors."""
    return find_linked_groups(union_logs(read_logs(spark, data_dir)))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-session hops from each customer to the nearest one with confirmed fraud."""
    logs = read_logs(spark, data_dir)
    fraud_events = filter_labelled(
        logs["train"], read_labels(spark, data_dir).filter("target = 1")
    )
    return distance_to_fraud(union_logs(logs), fraud_events)
