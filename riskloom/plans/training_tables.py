"""Training and scoring tables for the classifiers.

The tables are either read from a feature run directory or built from a directory of raw logs
without materializing the features of unlabelled events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.assembly import LABEL_FREE_FEATURES, BehaviourFeatures
from riskloom.features.events import filter_valid_time
from riskloom.features.frequency import FrequencyModel
from riskloom.features.inputs import read_prepared
from riskloom.features.target import TARGET_ENCODED_COLUMNS, TargetEncoder
from riskloom.plans.feature_run import STAGES, open_finished_run
from riskloom.schema import EVENT_KEY, EVENT_TIME, HISTORY_SPLITS
from riskloom.session import run_concurrently
from riskloom.sources.folders import Folder
from riskloom.sources.logs import read_labels
from riskloom.sources.scratch import materialize


def build_labelled_features(
    behaviour: BehaviourFeatures, labels: DataFrame, frequencies: FrequencyModel
) -> DataFrame:
    """Materialize the labelled events and their 75 label-free features as a scratch table."""
    features_df = behaviour.of_labelled(labels).features(frequencies)
    return materialize(
        drop_target_encodings(features_df), "labelled", compact=True
    ).rows


def drop_target_encodings(labelled_df: DataFrame) -> DataFrame:
    """Select the event key, timestamp, target, label-free features and categories to re-encode."""
    return labelled_df.select(
        *EVENT_KEY, EVENT_TIME, "target", *TARGET_ENCODED_COLUMNS, *LABEL_FREE_FEATURES
    )


def read_stored_matrices(
    spark: SparkSession, run_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training and scoring tables of a finished feature run."""
    matrix_store = open_finished_run(spark, run_dir)["matrix"]
    return matrix_store.read("train"), matrix_store.read("test")


def add_in_sample_encodings(labelled_df: DataFrame) -> DataFrame:
    """Add target encodings fitted on the same rows, matching the training table."""
    return TargetEncoder.fit(labelled_df).encode(labelled_df)


def read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`build_labelled_features` table for a feature run or raw log directory."""
    if _is_run_dir(spark, data_dir):
        return drop_target_encodings(read_stored_matrices(spark, data_dir)[0])
    history = read_prepared(spark, data_dir, HISTORY_SPLITS)
    behaviour, frequencies = run_concurrently(
        spark,
        lambda: BehaviourFeatures.of(filter_valid_time(history["train"])),
        lambda: FrequencyModel.fit(history).measure(),
    )
    return build_labelled_features(behaviour, read_labels(spark, data_dir), frequencies)


def read_matrices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return labelled train events and all test events with 79 features, from a run or raw logs."""
    if _is_run_dir(spark, data_dir):
        return read_stored_matrices(spark, data_dir)
    logs = read_prepared(spark, data_dir)
    train_behaviour, test_behaviour, frequencies = run_concurrently(
        spark,
        lambda: BehaviourFeatures.of(filter_valid_time(logs["train"])),
        lambda: BehaviourFeatures.of(filter_valid_time(logs["test"])),
        lambda: FrequencyModel.fit(
            {split: logs[split] for split in HISTORY_SPLITS}
        ).measure(),
    )
    labelled_df = build_labelled_features(
        train_behaviour, read_labels(spark, data_dir), frequencies
    )
    encoder = TargetEncoder.fit(labelled_df)
    return encoder.encode(labelled_df), test_behaviour.features(
        frequencies, encoder=encoder
    )


def _is_run_dir(spark: SparkSession, path: str) -> bool:
    return not set(STAGES).isdisjoint(Folder(spark.sparkContext, path).children())
