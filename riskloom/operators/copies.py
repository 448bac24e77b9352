"""Collapse duplicate rows into counts and expand them again, for any number of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from riskloom.session import HOT_GROUP_ROWS, get_setting, shuffle_partitions

DUPLICATE_COUNT = "_n_copies"
DUPLICATE_INDEX = "_copy_no"


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``DUPLICATE_COUNT``."""
    return df.groupBy(*df.columns).agg(count("*").alias(DUPLICATE_COUNT))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``DUPLICATE_COUNT`` times, adding a zero-based ``DUPLICATE_INDEX``.

    Heavily duplicated rows are expanded in chunks across multiple tasks. The index is
    deterministic, so it is stable across task retries.
    """
    spark = df.sparkSession
    chunk_size = get_setting(spark, HOT_GROUP_ROWS)
    chunk_starts_sql = f"explode(sequence(0L, {DUPLICATE_COUNT} - 1, {chunk_size}L))"
    chunk_indices_sql = f"explode(sequence(_chunk_start, least(_chunk_start + {chunk_size}, {DUPLICATE_COUNT}) - 1))"
    return (
        df.withColumn("_chunk_start", expr(chunk_starts_sql))
        # An explicit partition count stops AQE from coalescing these small partitions.
        .repartition(shuffle_partitions(spark), *df.columns, "_chunk_start")
        .withColumn(DUPLICATE_INDEX, expr(chunk_indices_sql))
        .drop("_chunk_start", DUPLICATE_COUNT)
    )
