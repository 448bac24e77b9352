"""Exact medians and quantiles for groups of any size.

Spark's exact ``median`` and ``percentile`` collect all of a group's distinct values in one task.
This module instead ranks the values with a :class:`SlicedWindow`, then selects those at the
required ranks with a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from riskloom.functions.numeric import or_zero
from riskloom.operators.running import (
    PRECEDING_ROWS,
    UNBOUNDED_FRAME,
    SlicedWindow,
    Sum,
)
from riskloom.sources.scratch import materialize

QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
SUMMARY_STATS = ("count", "null_count", "mean", "std", "min", *QUARTILES, "max")


def with_ranks(window: SlicedWindow, weight: Column) -> SlicedWindow:
    """Add the rank range covered by each row's ``weight`` to a window ordered by value.

    The result can be aggregated with :func:`median` and filtered with :func:`contains_quantile`.
    """
    rank_aggs = {
        "_n_below": Sum(weight, PRECEDING_ROWS),
        "_n_values": Sum(weight, UNBOUNDED_FRAME),
    }
    return window.with_running(rank_aggs).with_columns({"_n_here": weight})


def median(value: Column | str) -> Column:
    """Aggregate ranked rows to their median, averaging the two middle values for an even count."""
    lower, upper = middle_values(col(value) if isinstance(value, str) else value)
    return (lower + upper) / 2


def middle_values(value: Column) -> list[Column]:
    """Aggregate ranked rows to the lower and upper middle values, each null if not present."""
    middle_ranks = ("(_n_values - 1) div 2", "_n_values div 2")
    return [F.max(when(_contains_rank(rank_sql), value)) for rank_sql in middle_ranks]


def contains_quantile(quantile: float) -> Column:
    """Match the ranked row that covers zero-based rank ``quantile * (n - 1)``, rounded half up."""
    numerator, denominator = Fraction(quantile).limit_denominator().as_integer_ratio()
    return _contains_rank(
        f"({2 * numerator} * (_n_values - 1) + {denominator}) div {2 * denominator}"
    )


def _contains_rank(rank_sql: str) -> Column:
    return expr(f"{rank_sql} BETWEEN _n_below AND _n_below + _n_here - 1")


def describe_by_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``SUMMARY_STATS`` and ``median`` of a numeric column for each group.

    Rows are first counted per value, so a few very large groups cost little more than a scan.
    """
    histogram = materialize(
        df.groupBy(*keys, col(value_col).alias("value")).agg(
            count(value_col).alias("n"), count("*").alias("n_rows")
        ),
        "histogram",
    )
    # The null bucket has zero weight, so its sort position does not matter.
    window = SlicedWindow.over(histogram.rows, keys, or_zero("value"))
    ranked = with_ranks(window, col("n")).with_running(
        {"_sum": Sum(expr("double(value) * n"), UNBOUNDED_FRAME)}
    )
    squared_deviations = "sum(n * pow(value - try_divide(_sum, _n_values), 2))"
    return ranked.rows.groupBy(*keys).agg(
        F.sum("n").alias("count"),
        expr("sum(n_rows - n) AS null_count"),
        expr("try_divide(sum(double(value) * n), sum(n)) AS mean"),
        expr(f"sqrt(try_divide({squared_deviations}, sum(n) - 1)) AS std"),
        F.min("value").alias("min"),
        *(
            F.max(when(contains_quantile(quantile), col("value"))).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max("value").alias("max"),
        median("value").alias("median"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per statistic in ``SUMMARY_STATS`` and one column per input column.

    Unlike ``DataFrame.summary``, this computes exact quartiles.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    column_stats = describe_by_group(
        numeric_df.unpivot([], columns, "name", "value"), ["name"], "value"
    )

    def pivot_statistic(statistic: str, name: str) -> Column:
        value = F.max(when(col("name") == name, col(statistic).cast("double")))
        return (or_zero(value) if statistic.endswith("count") else value).alias(name)

    summary_rows = [
        struct(
            lit(statistic).alias("statistic"),
            *(pivot_statistic(statistic, name) for name in columns),
        )
        for statistic in SUMMARY_STATS
    ]
    return column_stats.agg(array(*summary_rows).alias("table")).select(inline("table"))
