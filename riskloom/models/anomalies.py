"""Unsupervised anomaly scoring of events against historical data.

Each event is reduced to a few categorical features. The probability of a feature value is its
relative frequency in the customer's history, smoothed towards the population frequency so that
customers with little history fall back to the population prior. The score sums each feature's
surprisal, ``-ln(probability)``, as in a histogram-based outlier score (Goldstein and Dengel, 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, struct, zeroifnull

from riskloom.operators.lookup import lookup_join
from riskloom.operators.running import ROWS_THROUGH_CURRENT, SlicedWindow, Sum
from riskloom.schema import AMOUNT, EVENT_KEY, EVENT_TIME
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize

# Maps feature names to SQL expressions over prepared events. Null is treated as its own category.
ANOMALY_FEATURES = {
    "operation_type": "event_type_nm",
    "channel": "channel_indicator_type",
    "merchant_category": "mcc_code",
    "currency": "currency_iso_cd",
    "device_zone": "timezone",
    "operating_system": "operating_system_type",
    "part_of_day": f"hour({EVENT_TIME}) div 3",
    "amount_size": f"int(signum({AMOUNT}) * ceil(log1p(abs({AMOUNT}))))",
    "internet_call": "phone_voip_call_state <=> 1",
    "remote_control": "web_rdp_connection <=> 1",
    "root_access": "compromised <=> 1",
}

# Smoothing weight of the population prior, as a pseudo-count of events per customer.
POPULATION_WEIGHT = 50


def score_anomalies(events: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate and score prepared ``events``, ranking them from 1 by descending ``score``.

    ``main_reason`` is the feature with the highest surprisal.
    """
    customer_value_counts = materialize(
        _unpivot_features(history)
        .groupBy("customer_id", "trait", "value")
        .agg(count("*").alias("n_own")),
        "habits",
    )
    per_value_df = customer_value_counts.rows.groupBy("trait", "value").agg(
        F.sum("n_own").alias("n_value")
    )
    per_customer_df = customer_value_counts.rows.groupBy("customer_id").agg(
        (F.sum("n_own") / len(ANOMALY_FEATURES)).alias("n_customer")
    )
    value_counts, customer_counts, n_history = run_concurrently(
        events.sparkSession,
        lambda: materialize(per_value_df, "values"),
        lambda: materialize(per_customer_df, "customers"),
        history.count,
    )

    features_df = _unpivot_features(events.dropDuplicates(list(EVENT_KEY)))
    for table, count_col in (
        (customer_counts, "n_customer"),
        (value_counts, "n_value"),
        (customer_value_counts, "n_own"),
    ):
        join_keys = [name for name in table.rows.columns if name != count_col]
        features_df = lookup_join(
            features_df,
            table,
            join_keys,
            null_safe=True,
            weight=count_col,
            spread_by=["event_id"],
        )

    # Add-one smoothing avoids infinite surprisal for values that never appear in the history.
    population_prior = (zeroifnull("n_value") + 1) / (n_history + 1)
    probability = (zeroifnull("n_own") + POPULATION_WEIGHT * population_prior) / (
        zeroifnull("n_customer") + POPULATION_WEIGHT
    )
    scores = (
        features_df.withColumn("surprise", -log(probability))
        .groupBy(*EVENT_KEY)
        .agg(
            F.round(F.sum("surprise"), 6).alias("score"),
            F.max(struct("surprise", "trait"))["trait"].alias("main_reason"),
        )
    )
    return _rank_by_score(scores)


def _unpivot_features(df: DataFrame) -> DataFrame:
    feature_exprs = [
        f"string({sql}) AS {name}" for name, sql in ANOMALY_FEATURES.items()
    ]
    wide_df = df.selectExpr(*EVENT_KEY, *feature_exprs)
    return wide_df.unpivot(list(EVENT_KEY), list(ANOMALY_FEATURES), "trait", "value")


def _rank_by_score(scores: DataFrame) -> DataFrame:
    table = materialize(scores, "scores")
    score_window = SlicedWindow.over(table.rows, (), -col("score"), EVENT_KEY)
    return score_window.with_running(
        {"rank": Sum(lit(1), ROWS_THROUGH_CURRENT)}
    ).to_frame()
