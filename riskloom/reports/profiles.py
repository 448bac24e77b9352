"""Data profiling for a raw log with a ``target`` column: shape, nulls, amounts and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, count_if, lit, posexplode

from riskloom.features.timeline import summarize_gaps
from riskloom.operators.quantiles import describe, describe_by_group
from riskloom.schema import AMOUNT


def table_profile(table: DataFrame) -> DataFrame:
    """Return each column's position and data type, with the table's row and column counts."""
    column_info = arrays_zip(
        lit(table.columns).alias("column_name"),
        lit([dtype for _, dtype in table.dtypes]).alias("data_type"),
    )
    row_count_df = table.agg(count("*").alias("n_rows"))
    return row_count_df.select("n_rows", posexplode(column_info)).select(
        (col("pos") + 1).alias("ordinal"),
        "col.*",
        "n_rows",
        lit(len(table.columns)).alias("n_cols"),
    )


def null_counts(table: DataFrame) -> DataFrame:
    """Compute the null count and null fraction of every column in a single scan."""
    counts_df = table.agg(
        count("*").alias("_n_rows"), *(count(c).alias(c) for c in table.columns)
    )
    return counts_df.unpivot(
        "_n_rows", table.columns, "column_name", "n_filled"
    ).selectExpr(
        "column_name",
        "_n_rows - n_filled AS n_null",
        "try_divide(_n_rows - n_filled, _n_rows) AS null_share",
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return the count and fraction of fraudulent, legitimate and unlabelled rows."""
    counts_df = labelled.groupBy("target").agg(count("*").alias("len"))
    return counts_df.withColumn(
        "ratio", col("len") / counts_df.agg(F.sum("len")).scalar()
    )


def describe_amount(log: DataFrame) -> DataFrame:
    """Return counts, mean, standard deviation, min, max and exact quartiles of the raw amounts."""
    return describe(log, [AMOUNT]).withColumnRenamed(AMOUNT, "value")


def amount_by_class(labelled: DataFrame) -> DataFrame:
    """Return the mean and exact median of the non-null amounts per class."""
    summary_df = describe_by_group(labelled, ["target"], AMOUNT)
    return summary_df.selectExpr(
        "target", "mean AS mean_amt", "median AS median_amt"
    ).sort("target")


def gap_by_class(gaps_df: DataFrame) -> DataFrame:
    """Return the mean and exact median ``time_diff`` per class, ignoring nulls."""
    return summarize_gaps(gaps_df, ["target"]).select(
        "target", "mean_time_diff", "median_time_diff"
    )


def customer_activity(labelled: DataFrame) -> DataFrame:
    """Count transactions and confirmed fraud cases per customer."""
    return labelled.groupBy("customer_id").agg(
        count("*").alias("num_events"),
        count_if(col("target") == 1).alias("fraud_count"),
    )


def describe_customers(labelled: DataFrame) -> DataFrame:
    """Return summary statistics across customers for each :func:`customer_activity` column."""
    activity_df = customer_activity(labelled)
    return describe(activity_df, activity_df.columns)
