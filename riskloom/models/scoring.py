"""Scoring job: fit a model on the training table, save it and score the test table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.models.classifier import (
    ForestSettings,
    FraudClassifier,
    max_score_per_event,
)
from riskloom.sources.literals import create_local_df
from riskloom.sources.logs import union_logs
from riskloom.sources.store import Store

MODEL = "model"
TEST_SCORES = "test_scores"


def ensure_classifier(
    store: Store, train_matrix: DataFrame, settings: ForestSettings = ForestSettings()
) -> FraudClassifier:
    """Load the classifier from the store, training and saving it first if it is missing."""
    if MODEL not in store:
        store.commit(
            store.write_with(MODEL, FraudClassifier.fit(train_matrix, settings).save)
        )
    return FraudClassifier.load(store.location(MODEL))


def store_test_scores(
    store: Store, classifier: FraudClassifier, test_matrix: DataFrame
) -> DataFrame:
    """Save one score per test event, with a null ``target``, and return the stored table."""
    unlabelled = test_matrix.withColumn("target", lit(None).cast("int"))
    store.save({TEST_SCORES: max_score_per_event(classifier.score(unlabelled))})
    return store.read(TEST_SCORES)


def score_train_and_test(
    classifier: FraudClassifier, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return one score per ``split`` and event. Test events have a null ``target``."""
    return max_score_per_event(
        classifier.score(union_logs({"train": train, "test": test})), "split"
    )


def rank_feature_importances(
    spark: SparkSession, classifier: FraudClassifier
) -> DataFrame:
    """Return each ``feature`` with its ``importance`` and one-based ``rank``."""
    importances = classifier.importances().items()
    rows = [(rank, *item) for rank, item in enumerate(importances, start=1)]
    return create_local_df(spark, rows, "rank int, feature string, importance double")
