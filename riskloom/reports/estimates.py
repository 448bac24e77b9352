"""Approximate statistics from mergeable sketches, used where exact results need a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)

from riskloom.functions.numeric import or_zero
from riskloom.operators.families import TableFamily, single_column_key_sets
from riskloom.schema import CATEGORIES
from riskloom.sources.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Each HyperLogLog sketch has 2**14 registers: at most 8 KB, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

_BUCKETS_PER_HOT_KEY = 50


def approx_median(column: Column) -> Column:
    """Return a median aggregate with a relative rank error of at most ``1 / QUANTILE_ACCURACY``."""
    return percentile_approx(column, 0.5, QUANTILE_ACCURACY).cast("double")


def approx_distinct(col_name: str) -> Column:
    """Return an aggregate that estimates the distinct non-null count of a column of any type."""
    # Hash the values first: the HLL sketch does not support doubles and ignores empty strings.
    hash_expr = f"if(`{col_name}` IS NULL, NULL, xxhash64(`{col_name}`))"
    return or_zero(
        expr(f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_LOG_SIZE}))")
    )


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Return the exact ``n_values`` and approximate ``value`` for each group and ``percent``.

    Groups with no non-null values are omitted.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_values"),
            percentile_approx(value_col, quantiles, QUANTILE_ACCURACY).alias("value"),
        )
    )
    percentile_pairs = arrays_zip(lit(list(percentiles)).alias("percent"), "value")
    return summary_df.select(*group_cols, "n_values", inline(percentile_pairs))


def distinct_profile(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per group and column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_filled"),
            approx_distinct(name).alias("n_distinct"),
        )
        for name in columns
    ]
    summary_df = df.groupBy(group_col).agg(array(*column_stats).alias("profiles"))
    return summary_df.select(group_col, inline("profiles"))


def customers_per_category(
    df: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the exact row count and approximate distinct customer count per category value."""
    category_stats = TableFamily.aggregate(
        df,
        single_column_key_sets(categories),
        count("*").alias("freq"),
        approx_distinct("customer_id").alias("n_customers"),
    )
    return category_stats.as_text("column_name", "value")


def find_hot_keys(
    df: DataFrame, id_cols: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the ID values that appear in at least ``min_share`` of rows, with exact counts.

    The first pass counts rows per hash bucket. A hot key must fall in a hot bucket, and each column
    has at most ``1 / min_share`` of them, so the second pass only counts IDs in those buckets.
    """
    n_buckets = round(_BUCKETS_PER_HOT_KEY / min_share)
    ids_df = df.unpivot([], id_cols, "column_name", "id").withColumn(
        "bucket", pmod(xxhash64("id"), lit(n_buckets))
    )
    buckets_df = materialize(
        ids_df.groupBy("column_name", "bucket").count(), "buckets"
    ).rows
    n_rows = buckets_df.agg(F.sum("count") / len(id_cols)).scalar()
    is_hot = col("count") / n_rows >= min_share
    candidates_df = ids_df.join(
        broadcast(buckets_df.filter(is_hot)), ["column_name", "bucket"], "left_semi"
    )
    counts_df = candidates_df.groupBy("column_name", "id").count()
    return counts_df.filter(is_hot).withColumnRenamed("count", "n_rows")
