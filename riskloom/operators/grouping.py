"""Aggregation over high-cardinality keys, with almost as many groups as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from riskloom.session import TASK_ROWS, get_setting, task_count

_SAMPLES_PER_TASK = 64
_SAMPLE_SEED = 29


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*measures)`` while keeping task size bounded.

    Map-side aggregation would hold a whole input split in memory without shrinking the shuffle, so
    rows are repartitioned first. Only hot keys, detected by sampling, are pre-aggregated, so their
    rows never land in a single task. Sampling does not affect the result.
    """
    spark, n_rows = df.sparkSession, df.count()
    if n_rows <= get_setting(spark, TASK_ROWS):
        return df.groupBy(*keys).agg(*measures)
    n_tasks = task_count(spark, n_rows)
    key_hash = xxhash64(*keys)
    sample = df.sample(
        fraction=min(_SAMPLES_PER_TASK * n_tasks / n_rows, 1.0), seed=_SAMPLE_SEED
    )
    sample_counts = sample.groupBy(key_hash.alias("hash")).count()
    hot_hashes = [
        row.hash
        for row in sample_counts.filter(col("count") >= _SAMPLES_PER_TASK / 2).collect()
    ]
    small_groups = df.filter(~key_hash.isin(hot_hashes)).repartition(n_tasks, *keys)
    hot_groups = df.filter(key_hash.isin(hot_hashes))
    return (
        small_groups.groupBy(*keys)
        .agg(*measures)
        .union(hot_groups.groupBy(*keys).agg(*measures))
    )
