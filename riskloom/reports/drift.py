"""Drift reports comparing a newer log and its features with the data the models were fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.features.frequency import FREQUENCY_KEYS
from riskloom.features.rowwise import add_calendar
from riskloom.functions.numeric import total
from riskloom.operators.families import (
    TABLE_NAME_COL,
    KeySets,
    TableFamily,
    key_columns,
    single_column_key_sets,
)
from riskloom.operators.running import (
    ROWS_THROUGH_CURRENT,
    UNBOUNDED_FRAME,
    SlicedWindow,
    Sum,
)
from riskloom.schema import CATEGORIES
from riskloom.sources.scratch import materialize
from riskloom.sources.sizes import MeasuredTable

# Bins per unit on the log scale. The full range of doubles fits in fewer than 200,000 bins.
_BINS_PER_UNIT = 128


def category_drift(
    older_df: DataFrame, newer_df: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compare two logs per category: total variation distance and counts of new and lost values."""
    counts = _count_keys_by_log(older_df, newer_df, single_column_key_sets(categories))
    older_share = try_divide("n_older", older_df.agg(count("*")).scalar())
    newer_share = try_divide("n_newer", newer_df.agg(count("*")).scalar())
    share_diff = F.abs(zeroifnull(older_share) - zeroifnull(newer_share))
    diffs_df = counts.stacked.withColumn("moved", share_diff)
    return diffs_df.groupBy(col(TABLE_NAME_COL).alias("column_name")).agg(
        least(F.sum("moved") / 2, lit(1.0)).alias("distance"),
        count("*").alias("n_values"),
        expr("count_if(n_older = 0) AS n_new"),
        expr("count_if(n_newer = 0) AS n_gone"),
    )


def frequency_coverage(
    history_df: DataFrame, newer_df: DataFrame, key_sets: KeySets = FREQUENCY_KEYS
) -> DataFrame:
    """Count the newer prepared rows with null, matched and unseen keys for each frequency table."""
    counts = _count_keys_by_log(
        add_calendar(history_df), add_calendar(newer_df), key_sets
    )
    has_null = counts.has_null_key()
    is_known = col("n_older") > 0
    n_rows = col("n_newer")
    return counts.stacked.groupBy(col(TABLE_NAME_COL).alias("model")).agg(
        total(when(has_null, n_rows)).alias("n_null_key"),
        total(when(~has_null & is_known, n_rows)).alias("n_matched"),
        total(when(~has_null & ~is_known, n_rows)).alias("n_unseen"),
    )


def feature_drift(
    older_df: DataFrame, newer_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between two tables for each feature.

    This is the maximum difference between their empirical CDFs, with nulls ordered first. It
    measures how differently a single decision tree split can divide the two tables. A distance of 1
    means the feature's current range was never seen in training.

    Values are first counted in bins, which gives the exact CDFs at each bin's upper edge. Only bins
    that could contain a larger difference are then counted per distinct value.
    """
    tagged_df = older_df.selectExpr(*features, "true AS is_older")
    combined_df = tagged_df.union(newer_df.selectExpr(*features, "false"))
    feature_array = array(*(col(name).cast("double") for name in features))
    binned_df = (
        materialize(combined_df, "features", compact=True)
        .rows.select("is_older", posexplode(feature_array).alias("feature", "value"))
        .withColumn(
            "bin", expr(f"rint(signum(value) * log1p(abs(value)) * {_BINS_PER_UNIT})")
        )
    )
    counts_df = materialize(_refined_bin_counts(binned_df), "values").rows
    sort_key = coalesce("value", lit(float("-inf")))
    cumulative = SlicedWindow.over(counts_df, ["feature"], sort_key).with_running(
        {
            "older_so_far": Sum(col("n_older"), ROWS_THROUGH_CURRENT),
            "older_in_all": Sum(col("n_older"), UNBOUNDED_FRAME),
            "newer_so_far": Sum(col("n_newer"), ROWS_THROUGH_CURRENT),
            "newer_in_all": Sum(col("n_newer"), UNBOUNDED_FRAME),
        }
    )
    cdf_diff = "try_divide(older_so_far, older_in_all) - try_divide(newer_so_far, newer_in_all)"
    distances_df = cumulative.rows.groupBy("feature").agg(
        expr(f"max(abs({cdf_diff})) AS distance")
    )
    report_df = distances_df.withColumn("feature", lit(list(features))[col("feature")])
    return report_df.sort(desc("distance"), "feature")


def _refined_bin_counts(values: DataFrame) -> DataFrame:
    """Count both tables' rows per feature and value.

    Bins that cannot contain a larger CDF difference are collapsed to their maximum value.
    """
    bin_counts_df = values.groupBy("feature", "bin").agg(
        *_log_count_aggregates(),
        F.min("value").alias("lowest"),
        F.max("value").alias("value"),
    )
    window = Window.partitionBy("feature")

    def cdf_bounds(count_col: str) -> tuple[Column, Column]:
        running_count = F.sum(count_col).over(window.orderBy("bin"))
        total_count = F.sum(count_col).over(window)
        return try_divide(running_count - col(count_col), total_count), try_divide(
            running_count, total_count
        )

    (older_start, older_end), (newer_start, newer_end) = cdf_bounds(
        "n_older"
    ), cdf_bounds("n_newer")
    bounds_df = bin_counts_df.withColumns(
        {
            "at_end": F.abs(older_end - newer_end),
            "at_most": greatest(older_end - newer_start, newer_end - older_start),
        }
    )
    needs_refinement = expr("lowest < value") & (
        col("at_most") > F.max("at_end").over(window)
    )
    output_cols = ["feature", "value", "n_older", "n_newer"]
    flagged_df = bounds_df.select(
        *output_cols, "bin", needs_refinement.eqNullSafe(True).alias("is_open")
    )
    bins_df = materialize(flagged_df, "bins").rows
    bins_to_refine = MeasuredTable(bins_df.filter("is_open").select("feature", "bin"))
    bin_keys_df = (
        broadcast(bins_to_refine.rows)
        if bins_to_refine.fits_broadcast
        else bins_to_refine.rows
    )
    by_value = values.join(bin_keys_df, ["feature", "bin"], "semi").groupBy(
        "feature", "value"
    )
    return (
        bins_df.filter("NOT is_open")
        .select(*output_cols)
        .union(by_value.agg(*_log_count_aggregates()))
    )


def _count_keys_by_log(
    older_df: DataFrame, newer_df: DataFrame, key_sets: KeySets
) -> TableFamily:
    """Count each log's rows per key, using a union and conditional aggregation to avoid a join."""
    columns = key_columns(key_sets)
    combined_df = older_df.selectExpr(*columns, "true AS is_older").union(
        newer_df.selectExpr(*columns, "false")
    )
    return TableFamily.aggregate(combined_df, key_sets, *_log_count_aggregates())


def _log_count_aggregates() -> list[Column]:
    return [
        expr("count_if(is_older) AS n_older"),
        expr("count_if(NOT is_older) AS n_newer"),
    ]
