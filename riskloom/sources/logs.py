"""Readers for the raw transaction logs and fraud labels.

A data directory contains ``txn_<split>.parquet`` for each split, plus ``txn_labels.parquet``. Each
can be a single Parquet file or a directory of them, on any file system that Spark can read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.schema import LABEL_SCHEMA, LOG_SCHEMA, SPLITS, check_schema
from riskloom.session import map_concurrently


def read_log(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the raw log for one split and validate its schema."""
    table_name = f"txn_{split}"
    return check_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), LOG_SCHEMA, table_name
    )


def read_logs(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> dict[str, DataFrame]:
    """Read the raw logs for ``splits`` concurrently and return them keyed by split."""
    return map_concurrently(spark, partial(read_log, spark, data_dir), splits)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fraud labels, including duplicate, conflicting and orphaned records."""
    table_name = "txn_labels"
    return check_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), LABEL_SCHEMA, table_name
    )


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union export files that lack ``file_no``, numbering them from 1 in input order."""
    file_dfs = [
        check_schema(
            spark.read.parquet(path).withColumn("file_no", lit(file_no)),
            LOG_SCHEMA,
            path,
        )
        for file_no, path in enumerate(paths, start=1)
    ]
    return reduce(DataFrame.unionByName, file_dfs)


def union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the logs, adding each log's name as a leading ``split`` column."""
    split_dfs = [
        df.select(lit(split).alias("split"), "*") for split, df in logs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), split_dfs
    )
