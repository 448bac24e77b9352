"""Assemble feature vectors and training sets for MLlib estimators."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import RLock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.copies import DUPLICATE_COUNT, collapse_duplicates
from riskloom.session import TASK_ROWS, get_setting

SEED = 7
WEIGHT_COL = DUPLICATE_COUNT

# Estimators scan every partition on each iteration, so tiny partitions only add overhead.
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 250_000
_SMALL_PARTITION_COUNT = 8
# Held while a training set large enough to saturate the cluster is cached.
_CLUSTER_LOCK = RLock()


def with_feature_vector(
    df: DataFrame, columns: Sequence[str], fill_value: float = 0.0
) -> DataFrame:
    """Assemble ``columns`` into a ``features`` vector, replacing nulls with ``fill_value``.

    Values are rounded to single precision to mask differences caused by summation order.
    """
    # Fill nulls in one lambda; a coalesce per column generates a method too large to JIT-compile.
    array_sql = f"array({', '.join(f'float(`{name}`)' for name in columns)})"
    filled = expr(f"transform({array_sql}, value -> coalesce(value, {fill_value!r}F))")
    return df.withColumn("features", array_to_vector(filled))


@contextmanager
def training_set(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached training set from rows with ``features``, or raise if the input is empty.

    Duplicates are collapsed into one row weighted by ``WEIGHT_COL``. Estimators sample rows by
    position, so rows are partitioned and sorted by value. This makes the model independent of the
    input's storage layout, other rows stored with it, and recomputation of lost partitions.

    Training sets that saturate the cluster are cached one at a time. Cached concurrently, they
    would evict each other's rows to disk, forcing every iteration to read them back.
    """
    n_rows = examples.count()
    if not n_rows:
        raise ValueError("There are no rows to learn from")
    # Partitioning affects random sampling, so derive the partition count from the row count only.
    rows_per_partition = min(
        max(n_rows / _SMALL_PARTITION_COUNT, _MIN_PARTITION_ROWS), _MAX_PARTITION_ROWS
    )
    n_partitions = math.ceil(n_rows / rows_per_partition)
    partitioned = (
        collapse_duplicates(examples)
        .repartition(n_partitions, *examples.columns)
        .sortWithinPartitions(*examples.columns)
    )
    spark = examples.sparkSession
    saturates_cluster = (
        n_rows >= get_setting(spark, TASK_ROWS) * spark.sparkContext.defaultParallelism
    )
    with _CLUSTER_LOCK if saturates_cluster else nullcontext():
        try:
            yield partitioned.persist()
        finally:
            partitioned.unpersist()
