"""Fraud rate breakdowns. Inputs have a ``target`` column that is null for unlabelled rows.

The fraud rate is the mean target over labelled rows, or null if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    desc_nulls_first,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from riskloom.features.rowwise import add_calendar
from riskloom.functions.numeric import total
from riskloom.schema import AMOUNT, EVENT_TIME

# Raw columns indicating a remote desktop connection, root access, developer mode and a VoIP call.
DEVICE_SIGNALS = (
    "web_rdp_connection",
    "compromised",
    "developer_tools",
    "phone_voip_call_state",
)


def fraud_rate_by(labelled: DataFrame, group_col: str) -> DataFrame:
    """Return each group's row count (``len``) and fraud rate, by descending rate, nulls first."""
    rates_df = labelled.groupBy(group_col).agg(
        count("*").alias("len"), avg("target").alias("fraud_rate")
    )
    return rates_df.sort(desc_nulls_first("fraud_rate"), group_col)


def fraud_rate_by_time_unit(prepared_df: DataFrame, unit: str) -> DataFrame:
    """Apply :func:`fraud_rate_by` to ``"hour"`` or ``"weekday"``.

    Rows with unparseable timestamps fall into the null group.
    """
    return fraud_rate_by(add_calendar(prepared_df), unit).select(
        unit, "fraud_rate", "len"
    )


def rate_by_signal(
    labelled: DataFrame, signals: Sequence[str] = DEVICE_SIGNALS
) -> DataFrame:
    """Return the fraud rate and labelled row count for each raw value of each device signal."""
    signals_df = labelled.filter("target IS NOT NULL").select(
        "target", *(col(name).cast("string") for name in signals)
    )
    return (
        signals_df.unpivot("target", signals, "flag", "value")
        .groupBy("flag", "value")
        .agg(avg("target").alias("fraud_rate"), count("*").alias("count"))
        .sort("flag", desc("fraud_rate"), "value")
    )


def week_hour_grid(events_df: DataFrame) -> DataFrame:
    """Return the fraud rate per weekday and hour, with its ``lift`` over the overall rate."""
    cells_df = (
        add_calendar(events_df)
        .groupBy("weekday", "hour")
        .agg(
            count("*").alias("len"),
            count("target").alias("n_labelled"),
            F.sum("target").alias("n_fraud"),
        )
    )
    # There are at most 168 cells, so it is safe to collect them into one row with the overall rate.
    grid_df = cells_df.agg(
        collect_list(struct(*cells_df.columns)).alias("cells"),
        try_divide(F.sum("n_fraud"), F.sum("n_labelled")).alias("overall_rate"),
    )
    return (
        grid_df.select("overall_rate", inline("cells"))
        .withColumn("fraud_rate", try_divide("n_fraud", "n_labelled"))
        .withColumn("lift", try_divide("fraud_rate", "overall_rate"))
        .drop("overall_rate", "n_fraud")
    )


def daily_trend(events_df: DataFrame) -> DataFrame:
    """Return daily event, label and fraud metrics, including the rolling 7-day fraud rate."""
    is_fraud = col("target") == 1
    daily_df = events_df.groupBy(col(EVENT_TIME).cast("date").alias("own_day")).agg(
        count("*").alias("len"),
        count("target").alias("n_labelled"),
        count_if(is_fraud).alias("fraud_count"),
        total(when(is_fraud, col(AMOUNT))).alias("fraud_amt"),
    )
    # Each day contributes to the rolling windows ending on that day and on the next six days.
    exploded_df = daily_df.withColumn("age", explode(sequence(lit(0), lit(6))))
    current_day_aggs = [
        F.max(when(col("age") == 0, col(name))).alias(name)
        for name in daily_df.columns[1:]
    ]
    trend_df = exploded_df.groupBy(date_add("own_day", "age").alias("day")).agg(
        *current_day_aggs,
        try_divide(F.sum("fraud_count"), F.sum("n_labelled")).alias("fraud_rate_7d"),
    )
    return trend_df.filter("len IS NOT NULL").select(
        *trend_df.columns[:-1],
        try_divide("fraud_count", "n_labelled").alias("fraud_rate"),
        "fraud_rate_7d",
    )


def rule_lift(labelled: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Evaluate binary flags as fraud rules: hits, precision (``fraud_rate``), recall and lift."""
    rule_aggs = [
        struct(
            lit(name).alias("flag"),
            expr(f"count_if({name} = 1 AND target IS NOT NULL) AS n_flagged"),
            expr(f"count_if({name} = 1 AND target = 1) AS n_fraud"),
        )
        for name in flag_cols
    ]
    counts_df = labelled.agg(
        array(*rule_aggs).alias("rules"),
        F.sum("target").alias("all_fraud"),
        avg("target").alias("overall_rate"),
    )
    return counts_df.select(inline("rules"), "all_fraud", "overall_rate").selectExpr(
        "flag",
        "n_flagged",
        "n_fraud",
        "try_divide(n_fraud, n_flagged) AS fraud_rate",
        "try_divide(n_fraud, all_fraud) AS recall",
        "try_divide(try_divide(n_fraud, n_flagged), overall_rate) AS lift",
    )
