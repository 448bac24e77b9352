"""Jobs that process a directory of raw logs, write their outputs and return rows read from them.

Pass ``output_dir`` to keep the outputs and resume from them. Otherwise they are written to a new
scratch directory that lasts for the lifetime of the Spark application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.events import filter_labelled, filter_valid_time
from riskloom.features.inputs import read_events, read_prepared
from riskloom.operators.stored_order import number_stored_rows
from riskloom.plans import daily_totals, exploration, model_stores, preparation, views
from riskloom.plans.feature_run import FeatureRun, run_features
from riskloom.schema import EVENT_KEY, EVENT_TIME, HISTORY_SPLITS, SPLITS
from riskloom.sources.logs import read_labels, read_log, read_logs, union_logs
from riskloom.sources.scratch import scratch_path
from riskloom.sources.store import Store


def prepare_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every export file of the four logs with typed timestamp and root-access columns."""
    store = _store(spark, output_dir)
    preparation.prepare_files(store, read_logs(spark, data_dir))
    return store.read()


def parse_timestamp_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export files with no malformed timestamps, and report which were rejected."""
    return preparation.load_valid_files(
        _store(spark, output_dir), read_logs(spark, data_dir)
    )


def chronological_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each train file sorted by customer and time; ``row_no`` is the stored row position."""
    store = _store(spark, output_dir)
    events = read_events(spark, data_dir)
    preparation.write_sorted(store, events, tiebreak=[col("_metadata.row_index")])
    numbered_df = number_stored_rows(
        store.read(empty=events.schema), ["file_no"], "row_no"
    )
    return numbered_df.select("file_no", "row_no", *EVENT_KEY, EVENT_TIME)


def fit_frequency_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count every category and category pair in the history logs, and write the 16 tables."""
    history = read_prepared(spark, data_dir, HISTORY_SPLITS)
    model = model_stores.ensure_frequency_model(_store(spark, output_dir), history)
    return model.to_frame().drop("first_split")


def frequency_model_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the history logs into the stored frequency model in delivery order.

    The last log is replayed to simulate a lost acknowledgement, and is counted only once.
    """
    store = _store(spark, output_dir)
    history = read_prepared(spark, data_dir, HISTORY_SPLITS)
    for split in (*HISTORY_SPLITS, HISTORY_SPLITS[-1]):
        model_stores.merge_into_frequency_model(store, split, history[split])
    return model_stores.load_frequency_model(store).to_frame()


def fit_target_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the overall fraud rate and each category value's raw and smoothed fraud rate."""
    labelled_df = filter_labelled(
        read_events(spark, data_dir), read_labels(spark, data_dir)
    )
    return model_stores.ensure_target_encoder(
        _store(spark, output_dir), labelled_df
    ).to_frame()


def customer_daily_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the four logs sequentially into a table of daily totals per customer.

    The last log is replayed to simulate a lost acknowledgement, and is counted only once.
    """
    store = _store(spark, output_dir)
    logs = read_prepared(spark, data_dir)
    for split in (*SPLITS, SPLITS[-1]):
        daily_totals.upsert_daily_totals(store, split, filter_valid_time(logs[split]))
    return daily_totals.read_daily_totals(store)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write twelve profiles and fraud-rate reports for the train log and return their metrics."""
    store = _store(spark, output_dir)
    exploration.write_exploration_reports(
        store, read_log(spark, data_dir, "train"), read_labels(spark, data_dir)
    )
    return exploration.read_exploration_metrics(store)


def build_train_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each train file's events with their target and 75 features."""
    run = _create_feature_run(spark, data_dir, output_dir, HISTORY_SPLITS)
    return run.build_train_features().select(*views.TRAIN_FEATURE_COLUMNS)


def train_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table: the labelled train events with their target and 79 features."""
    run = _create_feature_run(spark, data_dir, output_dir, HISTORY_SPLITS)
    return spark.read.parquet(run.build_train_matrix()).select(
        *views.TRAIN_MATRIX_COLUMNS
    )


def scoring_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scoring table: all test events with 79 features from models not fitted on them."""
    run = _create_feature_run(spark, data_dir, output_dir, SPLITS)
    return spark.read.parquet(run.build_test_matrix()).select(
        *views.TEST_MATRIX_COLUMNS
    )


def full_feature_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from raw logs and labels to the stored train and test tables."""
    table_paths = run_features(
        read_logs(spark, data_dir),
        read_labels(spark, data_dir),
        _folder(spark, output_dir),
    )
    matrices = {
        split: spark.read.parquet(path) for split, path in table_paths._asdict().items()
    }
    return union_logs(matrices).select(*views.COMBINED_MATRIX_COLUMNS)


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_path(spark, "output")


def _store(spark: SparkSession, output_dir: str | None) -> Store:
    return Store(spark, _folder(spark, output_dir))


def _create_feature_run(
    spark: SparkSession, data_dir: str, output_dir: str | None, splits: tuple[str, ...]
) -> FeatureRun:
    logs = read_logs(spark, data_dir, splits)
    return FeatureRun(logs, read_labels(spark, data_dir), _folder(spark, output_dir))
