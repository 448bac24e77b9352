"""Queries that train and apply models on a directory of raw logs.

Queries that use the 79 features also accept the directory of a completed feature run, in which
case no logs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.inputs import read_events, read_prepared
from riskloom.models import (
    anomalies,
    logistic,
    model_run,
    scoring,
    segments,
    validation,
)
from riskloom.models.classifier import FraudClassifier, max_score_per_event
from riskloom.plans.feature_run import run_features
from riskloom.plans.training_tables import (
    add_in_sample_encodings,
    read_labelled_features,
    read_matrices,
)
from riskloom.sources.literals import create_local_df
from riskloom.sources.logs import read_labels, read_log, read_logs, union_logs
from riskloom.sources.scratch import scratch_path
from riskloom.sources.store import Store


def fraud_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic model coefficients for amount, speed, device and target-encoded features."""
    labelled = logistic.build_logistic_inputs(
        read_events(spark, data_dir), read_labels(spark, data_dir)
    )
    coefficients = logistic.fit_logistic(labelled)
    return create_local_df(
        spark, coefficients.items(), "term string, coefficient double"
    )


def fraud_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last train month's labelled events with a model fitted on the earlier months."""
    return validation.score_holdout(read_labelled_features(spark, data_dir))


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score thresholds for six alert budgets, with their holdout precision and recall."""
    return validation.compute_review_metrics(fraud_holdout_scores(spark, data_dir))


def tune_fraud_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate three hyperparameter sets on monthly folds and save them with the results."""
    store = Store(spark, output_dir or scratch_path(spark, "tuning"))
    store.save(
        {"results": validation.cross_validate(read_labelled_features(spark, data_dir))}
    )
    return store.read("results").select(
        "candidate", "fold", "n_train", "n_valid", "auc", "chosen"
    )


def score_test_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier, then score the labelled train events and all test events."""
    store = Store(spark, output_dir or scratch_path(spark, "scoring"))
    train, test = read_matrices(spark, data_dir)
    classifier = scoring.ensure_classifier(store, train)
    test_scores = scoring.store_test_scores(store, classifier, test)
    return union_logs(
        {"train": max_score_per_event(classifier.score(train)), "test": test_scores}
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 79 features by random forest importance. The importances sum to 1."""
    matrix = add_in_sample_encodings(read_labelled_features(spark, data_dir))
    return scoring.rank_feature_importances(spark, FraudClassifier.fit(matrix))


def model_run_from_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Complete a feature run, run the model pipeline on its output and return the metrics."""
    run_dir = output_dir or scratch_path(spark, "run")
    run_features(read_logs(spark, data_dir), read_labels(spark, data_dir), run_dir)
    return model_run.read_report_metrics(model_run.run_models(spark, run_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the train log into five behavioural segments."""
    return segments.segment_customers(read_log(spark, data_dir, "train"))


def event_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test events by anomaly score, using the three history logs as the baseline."""
    logs = read_prepared(spark, data_dir)
    test_events = logs.pop("test")
    return anomalies.score_anomalies(test_events, union_logs(logs))
