"""Read common job inputs from a directory of raw logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.events import attach_labels, prepare, filter_valid_time
from riskloom.schema import SPLITS
from riskloom.sources.logs import read_labels, read_log, read_logs


def read_prepared(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> dict[str, DataFrame]:
    """Read all rows of each log with parsed columns, keyed by split."""
    return {
        split: prepare(log) for split, log in read_logs(spark, data_dir, splits).items()
    }


def read_events(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Read and parse one log, keeping only rows with a valid timestamp."""
    return filter_valid_time(prepare(read_log(spark, data_dir, split)))


def read_labelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw rows of the train log and attach their ``target``."""
    return attach_labels(
        read_log(spark, data_dir, "train"), read_labels(spark, data_dir)
    )
