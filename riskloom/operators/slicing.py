"""Split the oversized groups of an ordered table into slices of roughly equal size.

A small sample provides boundaries for each oversized group, about one per slice, and each row is
assigned a slice by binary search over its group's boundaries. Groups are split at three levels,
each used only if the sample requires it: between *order keys* (values of the leading order column),
within a hot order key, and among exact duplicates of a single row.

Sampling affects only load balance, never results. For any boundaries:

* slice IDs are non-decreasing in sort order;
* rows that share an order key are either in one slice or in slices that hold no other order key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from riskloom.operators.copies import (
    DUPLICATE_INDEX,
    collapse_duplicates,
    expand_duplicates,
)
from riskloom.operators.lookup import left_join
from riskloom.session import HOT_GROUP_ROWS, get_setting, task_count
from riskloom.sources.sizes import estimate_row_count

SLICE_ID = "_slice"

# Slices are hash-partitioned, which only balances well with several slices per partition.
_SLICES_PER_PARTITION = 8
# Groups that would have fewer slices than this are not split.
_MIN_SLICES = 4
_SAMPLES_PER_SLICE = 32
_SAMPLE_SEED = 17
# Gap between the IDs of consecutive order key slices, which leaves room for finer splits.
_ORDER_KEY_STRIDE = 2**32


class SlicedRows(NamedTuple):
    """Rows with their ``SLICE_ID``, which is 0 for unsliced groups.

    ``is_cut`` is a cheap predicate on the keys that is true for all rows of the sliced groups.
    """

    rows: DataFrame
    is_cut: Column


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_key: Column,
    tiebreak: Sequence[str],
    n_rows: int | None = None,
) -> SlicedRows | None:
    """Slice the groups defined by ``keys``, ordered by a non-null ``order_key``, then ``tiebreak``.

    Returns None if no group is oversized. Sampling is skipped for small tables.
    Pass ``n_rows`` if it is known, to avoid a count.
    """
    spark = df.sparkSession
    skew_threshold = get_setting(spark, HOT_GROUP_ROWS)
    if (
        estimate_row_count(df) <= skew_threshold
        or (n_rows := n_rows or df.count()) <= skew_threshold
    ):
        return None
    max_slices = _SLICES_PER_PARTITION * task_count(spark, n_rows)
    rows_per_slice = max(skew_threshold // _MIN_SLICES, n_rows // max_slices, 1)

    keyed_df = df.withColumns(
        {"_tick": order_key, "_tie": struct(*(tiebreak or [lit(0)]))}
    )
    # There is one boundary per slice, so at most about max_slices are collected.
    sampled = _sample_boundaries(keyed_df, keys, rows_per_slice).toArrow()
    if not sampled.num_rows:
        return None
    boundaries_df = spark.createDataFrame(sampled)
    stats = sampled.drop_columns([*keys, "_marks"]).to_pydict()

    sliced_df = _split_by_order_key(
        keyed_df, boundaries_df, keys, max(stats["_n_ticks"])
    )
    if max_ties := max(stats["_n_crowding"]):
        sliced_df = _split_by_tiebreak(sliced_df, boundaries_df, keys, max_ties + 1)
    if any(stats["_has_repeats"]):
        sliced_df = _salt_duplicates(sliced_df, boundaries_df, keys)
    is_sliced = expr(f"{_group_hash(keys)} IN ({', '.join(map(str, stats['_hash']))})")
    return SlicedRows(sliced_df.drop("_tick", "_tie"), is_sliced)


def round_robin_partition(n_tasks: int) -> Column:
    """Map ``SLICE_ID`` to a partition ID, assigning the slices of one group round-robin."""
    return expr(
        f"int(pmod({SLICE_ID} div {_ORDER_KEY_STRIDE} + {SLICE_ID} % {_ORDER_KEY_STRIDE}, {n_tasks}))"
    )


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return each oversized group's boundaries (``_marks``), about ``rows_per_slice`` rows apart."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    window = Window.partitionBy(*keys).orderBy("_tick", "_tie")
    return (
        df.select(*keys, "_tick", "_tie")
        .sample(fraction=stride / rows_per_slice, seed=_SAMPLE_SEED)
        .withColumn("_sample_no", row_number().over(window))
        .filter(col("_sample_no") % stride == 0)
        .groupBy(*keys)
        .agg(expr("collect_list(struct(_tick, _tie)) AS _marks"))
        .filter(size("_marks") >= _MIN_SLICES)
        .selectExpr(
            "*",
            f"{_group_hash(keys)} AS _hash",
            "size(array_distinct(_marks._tick)) AS _n_ticks",
            "size(_marks) - size(array_distinct(_marks._tick)) AS _n_crowding",
            "size(_marks) > size(array_distinct(_marks)) AS _has_repeats",
        )
    )


def _split_by_order_key(
    df: DataFrame, boundaries_df: DataFrame, keys: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Start a new slice at each distinct boundary order key."""
    order_keys_df = boundaries_df.selectExpr(
        *keys, "sort_array(array_distinct(_marks._tick)) AS _cuts"
    )
    joined_df = left_join(df, broadcast(order_keys_df), keys, null_safe=True)
    slice_id = expr(f"if(_cuts IS NULL, 0, (_passed + 1) * {_ORDER_KEY_STRIDE})")
    bucketed_df = with_bucket_index(joined_df, "_tick", max_boundaries)
    return bucketed_df.withColumn(SLICE_ID, slice_id).drop("_cuts", "_passed")


def _split_by_tiebreak(
    sliced_df: DataFrame,
    boundaries_df: DataFrame,
    keys: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Give an order key with several boundaries its own slices, just before its original slice."""
    hot_keys_df = (
        boundaries_df.select(*keys, inline("_marks"))
        .groupBy(*keys, "_tick")
        .agg(sort_array(collect_list("_tie")).alias("_cuts"))
        .filter("size(_cuts) > 1")
    )
    joined_df = left_join(
        sliced_df, broadcast(hot_keys_df), [*keys, "_tick"], null_safe=True
    )
    slice_id = expr(
        f"if(_cuts IS NULL, {SLICE_ID}, {SLICE_ID} - size(_cuts) - 1 + _passed)"
    )
    bucketed_df = with_bucket_index(joined_df, "_tie", max_boundaries)
    return bucketed_df.withColumn(SLICE_ID, slice_id).drop("_cuts", "_passed")


def _salt_duplicates(
    sliced_df: DataFrame, boundaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Salt rows at a repeated boundary across the otherwise empty slices between its repeats."""
    join_keys = [*keys, "_tick", "_tie"]
    repeated_df = (
        boundaries_df.select(*keys, inline("_marks"))
        .groupBy(*join_keys)
        .agg(count("*").alias("_repeats"))
        .filter("_repeats > 1")
    )
    joined_df = left_join(sliced_df, broadcast(repeated_df), join_keys, null_safe=True)
    duplicates_df = expand_duplicates(
        collapse_duplicates(joined_df.filter("_repeats IS NOT NULL"))
    )
    salted_df = duplicates_df.withColumn(
        SLICE_ID, expr(f"{SLICE_ID} - {DUPLICATE_INDEX} % _repeats")
    ).drop(DUPLICATE_INDEX)
    return joined_df.filter("_repeats IS NULL").unionByName(salted_df).drop("_repeats")


def with_bucket_index(df: DataFrame, value_col: str, max_boundaries: int) -> DataFrame:
    """Add ``_passed``, the number of sorted boundaries in ``_cuts`` at or below ``value_col``.

    The binary search is unrolled so that, unlike higher-order array functions, it stays in
    generated code, which reads the broadcast array without copying it into every row.
    """
    df = df.withColumn("_passed", lit(0))
    for level in reversed(range(max_boundaries.bit_length())):
        step = 2**level
        condition = f"get(_cuts, _passed + {step - 1}) <= {value_col}"
        df = df.withColumn("_passed", expr(f"_passed + if({condition}, {step}, 0)"))
    return df


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
