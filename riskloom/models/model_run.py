"""Run feature screening, tuning, validation, feature importance and scoring on a feature run."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.features.assembly import FEATURES
from riskloom.models import scoring, validation
from riskloom.models.classifier import FraudClassifier
from riskloom.plans.training_tables import read_stored_matrices, drop_target_encodings
from riskloom.reports.screening import target_correlations
from riskloom.schema import EVENT_KEY
from riskloom.session import run_concurrently
from riskloom.sources.scratch import scratch_scope
from riskloom.sources.store import Store


class ReportSpec(NamedTuple):
    """The main metric column and the key columns of a stored report."""

    value: str
    keys: tuple[str, ...]


REPORTS = {
    "feature_target_correlation": ReportSpec("correlation", ("feature",)),
    "tune_fraud_model": ReportSpec("auc", ("candidate", "fold")),
    "feature_importance": ReportSpec("importance", ("feature",)),
    "fraud_holdout_scores": ReportSpec("score", EVENT_KEY),
    "score_test_events": ReportSpec("score", ("split", *EVENT_KEY)),
}


def run_models(spark: SparkSession, run_dir: str) -> Store:
    """Write the classifier and ``REPORTS`` to the ``models`` directory of a completed feature run.

    Only the run's train and test matrices are read. Their target encodings were fitted on all
    labels, so tuning and holdout scoring refit them to avoid leakage. All outputs are committed
    together, replacing any previous results.
    """
    train, test = read_stored_matrices(spark, run_dir)
    labelled = drop_target_encodings(train)
    store = Store(spark, f"{run_dir}/models")
    with scratch_scope(spark):
        classifier, (cv_results, holdout_scores) = run_concurrently(
            spark,
            lambda: FraudClassifier.fit(train),
            lambda: validation.tune_and_score_holdout(labelled),
        )
        tables = {
            "feature_target_correlation": target_correlations(train, FEATURES),
            "tune_fraud_model": cv_results,
            "feature_importance": scoring.rank_feature_importances(spark, classifier),
            "fraud_holdout_scores": holdout_scores,
            "score_test_events": scoring.score_train_and_test(classifier, train, test),
        }
        store.commit(
            store.write(tables) | store.write_with(scoring.MODEL, classifier.save)
        )
    return store


def read_report_metrics(store: Store) -> DataFrame:
    """Union the stored reports into rows of ``report``, up to three string keys, and ``value``."""
    tables = []
    for name, spec in REPORTS.items():
        keys = [*map(col, spec.keys), *[lit(None)] * (3 - len(spec.keys))]
        string_keys = [key.cast("string") for key in keys]
        tables.append(store.read(name).select(lit(name), *string_keys, spec.value))
    return reduce(DataFrame.union, tables).toDF(
        "report", "key1", "key2", "key3", "value"
    )
