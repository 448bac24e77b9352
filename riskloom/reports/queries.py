"""Report queries over a directory of raw logs.

Unless stated otherwise, each report covers the full train log and does not deduplicate rows.
The two reports on the 79 features also accept the output directory of a completed feature run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from riskloom.features.assembly import FEATURES
from riskloom.features.events import (
    attach_labels,
    filter_labelled,
    prepare,
    filter_valid_time,
)
from riskloom.features.inputs import read_events, read_labelled_log, read_prepared
from riskloom.features.rowwise import MISSING_FLAGS, add_device_flags
from riskloom.features.timeline import SPEED_FLAGS, add_gaps, add_speed_flags
from riskloom.functions.numeric import or_zero
from riskloom.operators.lookup import fill_missing_keys
from riskloom.plans.training_tables import (
    add_in_sample_encodings,
    read_labelled_features,
    read_matrices,
)
from riskloom.reports import (
    audits,
    drift,
    episodes,
    estimates,
    fraud_rates,
    profiles,
    screening,
)
from riskloom.schema import AMOUNT, HISTORY_SPLITS, LOG_SCHEMA, SPLITS
from riskloom.sources.logs import read_labels, read_log, read_logs, union_logs


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, unparseable values, timestamp ties and time range per export file."""
    return audits.audit_logs(read_logs(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels that are duplicated, conflicting, orphaned or under the wrong customer."""
    return audits.audit_labels(
        read_labels(spark, data_dir), read_log(spark, data_dir, "train")
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and column types of the labelled log."""
    # Skip the label join: it adds a column but never changes the row count.
    log_df = read_log(spark, data_dir, "train")
    target_field = read_labels(spark, data_dir).schema["target"]
    return profiles.table_profile(
        log_df.withColumn(target_field.name, lit(None).cast(target_field.dataType))
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the labelled log."""
    return profiles.null_counts(read_labelled_log(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent, legitimate and unlabelled transactions."""
    return profiles.class_balance(read_labelled_log(spark, data_dir))


def describe_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for transaction amounts, with exact quartiles."""
    return profiles.describe_amount(read_log(spark, data_dir, "train"))


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact median amount of fraudulent, legitimate and unlabelled rows."""
    return profiles.amount_by_class(read_labelled_log(spark, data_dir))


def gap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time since the customer's previous event by class, excluding first events."""
    gaps_df = add_gaps(read_events(spark, data_dir), first_gap=None)
    return profiles.gap_by_class(attach_labels(gaps_df, read_labels(spark, data_dir)))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and confirmed fraud cases per customer."""
    return profiles.customer_activity(read_labelled_log(spark, data_dir))


def describe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of transaction and fraud counts across customers."""
    return profiles.describe_customers(read_labelled_log(spark, data_dir))


def fraud_rate_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by fraud rate."""
    return fraud_rates.fraud_rate_by(read_labelled_log(spark, data_dir), "mcc_code")


def fraud_rate_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types by fraud rate."""
    return fraud_rates.fraud_rate_by(
        read_labelled_log(spark, data_dir), "event_type_nm"
    )


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours of the day by fraud rate."""
    return fraud_rates.fraud_rate_by_time_unit(
        prepare(read_labelled_log(spark, data_dir)), "hour"
    )


def fraud_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days of the week by fraud rate."""
    return fraud_rates.fraud_rate_by_time_unit(
        prepare(read_labelled_log(spark, data_dir)), "weekday"
    )


def fraud_rate_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rates by the remote desktop, root access, developer mode and VoIP call flags."""
    return fraud_rates.rate_by_signal(read_labelled_log(spark, data_dir))


def fraud_rate_by_week_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rates by weekday and hour, to show any increase at night or on weekends."""
    return fraud_rates.week_hour_grid(
        filter_valid_time(prepare(read_labelled_log(spark, data_dir)))
    )


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, label coverage, fraud rate and fraud amount."""
    return fraud_rates.daily_trend(
        filter_valid_time(prepare(read_labelled_log(spark, data_dir)))
    )


def derived_flag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each velocity and missing-value flag as a fraud rule."""
    flagged_df = add_device_flags(
        add_speed_flags(add_gaps(read_events(spark, data_dir)))
    )
    labelled_df = filter_labelled(flagged_df, read_labels(spark, data_dir))
    return fraud_rates.rule_lift(labelled_df, [*SPEED_FLAGS, *MISSING_FLAGS])


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions per customer, without merging reused or null session IDs."""
    return episodes.aggregate_customer_sessions(
        read_events(spark, data_dir), read_labels(spark, data_dir)
    )


def fast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of rapid transactions per customer, a common fraud pattern."""
    return episodes.find_event_bursts(
        read_events(spark, data_dir), read_labels(spark, data_dir)
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's distribution drift between the train and test logs."""
    logs = read_logs(spark, data_dir, ["train", "test"])
    return drift.category_drift(logs["train"], logs["test"])


def frequency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many test rows each frequency table can encode, and why the rest are unmatched."""
    logs = read_prepared(spark, data_dir)
    test_df = logs.pop("test")
    return drift.frequency_coverage(union_logs(logs), test_df)


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class means and target correlation of the training table's 79 features."""
    features_df = add_in_sample_encodings(read_labelled_features(spark, data_dir))
    return screening.target_correlations(features_df, FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 79 features by drift between the training and scoring tables."""
    return drift.feature_drift(*read_matrices(spark, data_dir), FEATURES)


def encoder_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target encoding's ROC AUC in sample and on an out-of-time holdout."""
    labelled_df = filter_labelled(
        read_events(spark, data_dir), read_labels(spark, data_dir)
    )
    return screening.encoder_auc(labelled_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles for fraudulent, legitimate and unlabelled transactions."""
    quartiles_df = estimates.approx_percentiles(
        read_labelled_log(spark, data_dir), ["target"], AMOUNT
    )
    return quartiles_df.selectExpr(
        "target", "percent", "n_values AS n_amounts", "value AS amount"
    )


def approx_gap_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median time between a customer's events for each file in all four logs."""
    file_keys = ("split", "file_no")
    gaps_df = add_gaps(
        filter_valid_time(union_logs(read_prepared(spark, data_dir))), scope=file_keys
    )
    return gaps_df.groupBy(*file_keys).agg(
        count("*").alias("num_events"),
        estimates.approx_median(col("time_diff")).alias("median_time_diff"),
    )


def approx_session_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median amount per session, including the large null ``session_id`` group."""
    per_session = read_events(spark, data_dir).groupBy("file_no", "session_id")
    return per_session.agg(
        count("*").alias("session_num_events"),
        estimates.approx_median(or_zero(AMOUNT)).alias("session_median_amt"),
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in each of the four logs."""
    logs_df = union_logs(read_logs(spark, data_dir))
    profile_df = estimates.distinct_profile(logs_df, "split", LOG_SCHEMA.names)
    return fill_missing_keys(
        profile_df, {"split": SPLITS, "column_name": LOG_SCHEMA.names}
    ).fillna(0)


def approx_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per category value across the history splits."""
    return estimates.customers_per_category(
        union_logs(read_logs(spark, data_dir, HISTORY_SPLITS))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and session IDs that account for at least 1% of rows across all four logs."""
    return estimates.find_hot_keys(
        union_logs(read_logs(spark, data_dir)), ["customer_id", "session_id"]
    )
