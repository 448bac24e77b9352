"""Feature pipeline that builds the training and scoring tables from raw logs and labels.

Each stage writes to a store under the output directory and skips completed outputs, so rerunning
with the same directory resumes an interrupted run at file granularity::

    prepared/        every export file with typed columns
    frequency/       the 16 frequency tables, fitted without the test log
    rejected/        train and test rows without a valid timestamp
    summaries/       file, session and customer aggregates used by the features
    train_features/  each train file's events with their target and 75 features
    encoder/         the target encoder
    matrix/          "train" (labelled events) and "test" (all events), with 79 features
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from riskloom.features.assembly import (
    FEATURES,
    HISTORY_ORDER,
    LABEL_FREE_FEATURES,
    BehaviourFeatures,
    BehaviourAggregates,
)
from riskloom.features.events import (
    filter_labelled,
    prepare,
    filter_valid_time,
    filter_invalid_time,
)
from riskloom.features.frequency import FREQUENCY_KEYS, FrequencyModel
from riskloom.features.target import (
    TARGET_ENCODED_COLUMNS,
    TargetEncoder,
    encoding_names,
)
from riskloom.plans.model_stores import ensure_frequency_model, ensure_target_encoder
from riskloom.plans.preparation import (
    group_files,
    name_outputs_by_file,
    prepare_files,
    write_work_unit,
    list_stored_files,
)
from riskloom.schema import (
    HISTORY_SPLITS,
    LABEL_SCHEMA,
    LOG_SCHEMA,
    SPLITS,
    check_schema,
)
from riskloom.session import run_concurrently, run_once
from riskloom.sources.literals import create_local_df
from riskloom.sources.logs import union_logs
from riskloom.sources.scratch import scratch_scope
from riskloom.sources.sizes import MeasuredTable
from riskloom.sources.store import OUTPUT_COL, Store

STAGES = (
    "prepared",
    "frequency",
    "rejected",
    "summaries",
    "train_features",
    "encoder",
    "matrix",
)


class FeatureTables(NamedTuple):
    """Parquet paths of the final train and test tables."""

    train: str
    test: str


def run_features(
    logs: Mapping[str, DataFrame], labels: DataFrame, output_dir: str
) -> FeatureTables:
    """Run every stage not yet complete in ``output_dir`` on the raw logs, keyed by split."""
    return FeatureRun(logs, labels, output_dir).finish()


class FeatureRun:
    """A run of the feature pipeline. Each method completes its upstream stages first.

    The train and test tables can be built concurrently; shared dependencies are built once. Only
    the test log is optional, because every feature table needs counts over the full history.
    """

    def __init__(
        self, logs: Mapping[str, DataFrame], labels: DataFrame, output_dir: str
    ):
        if not set(HISTORY_SPLITS) <= set(logs) <= set(SPLITS):
            raise ValueError(f"Got the logs {sorted(logs)}; expected {SPLITS}")
        self.spark = labels.sparkSession
        self.logs = {
            split: check_schema(log, LOG_SCHEMA, split) for split, log in logs.items()
        }
        self.labels = check_schema(labels, LABEL_SCHEMA, "labels")
        self.stores = open_stores(self.spark, output_dir)
        self.prepare = run_once(self._prepare)
        self.frequency_model = run_once(self._frequency_model)
        self.target_encoder = run_once(self._target_encoder)

    def finish(self) -> FeatureTables:
        """Run all remaining stages, building the final tables only after the others complete."""
        if "test" not in self.logs:
            raise ValueError("A whole run needs the test log")
        run_concurrently(self.spark, self.build_train_features, self.target_encoder)
        builders = (self.build_train_matrix, self.build_test_matrix)
        return FeatureTables(*run_concurrently(self.spark, *builders))

    def prepared(self, split: str, files: Collection[int] | None = None) -> DataFrame:
        """Return the stored, typed rows of one log, optionally limited to ``files``."""
        store = self.prepare()
        outputs = list_stored_files(store, split)
        names = (
            list(outputs.values())
            if files is None
            else [outputs[file] for file in files]
        )
        return (
            store.read(*names).drop("split")
            if names
            else prepare(self.logs[split]).limit(0)
        )

    def build_train_features(self, files: Collection[int] | None = None) -> DataFrame:
        """Return stored features for the train ``files`` (default all), sorted by customer and time.

        Missing files are built from shared aggregates and committed independently.
        """
        store = self.stores["train_features"]
        files = list(
            list_stored_files(self.prepare(), "train") if files is None else files
        )
        if missing := [file for file in files if str(file) not in store]:
            with scratch_scope(self.spark):
                behaviour = self._behaviour("train", missing)
                write_files = partial(self._store_train_features, behaviour)
                run_concurrently(
                    self.spark, *(partial(write_files, g) for g in group_files(missing))
                )
        return store.read(*map(str, files))

    def build_train_matrix(self) -> str:
        """Write the labelled train events with all 79 features and return the table path."""
        store = self.stores["matrix"]
        if "train" not in store:
            features_df, encoder = run_concurrently(
                self.spark, self.build_train_features, self.target_encoder
            )
            train_df = with_encodings(features_df.filter("target IS NOT NULL"), encoder)
            store.save(
                {"train": train_df},
                {"train_features": self.stores["train_features"].version},
            )
        return store.location("train")

    def build_test_matrix(self) -> str:
        """Write the sorted test events with all 79 features and return the table path."""
        store = self.stores["matrix"]
        if "test" not in store:
            test_df = self.prepared("test")
            with scratch_scope(self.spark):
                behaviour, encoder = run_concurrently(
                    self.spark, lambda: self._behaviour("test"), self.target_encoder
                )
                frequencies = self.frequency_model()
                features_df = behaviour.features(
                    frequencies, sort_by=HISTORY_ORDER, encoder=encoder
                )
                store.save({"test": features_df.select(*test_df.columns, *FEATURES)})
        return store.location("test")

    def _prepare(self) -> Store:
        prepare_files(self.stores["prepared"], self.logs)
        return self.stores["prepared"]

    def _store_train_features(
        self, behaviour: BehaviourFeatures, files: Sequence[int]
    ) -> None:
        store = self.stores["train_features"]
        sort_keys = [OUTPUT_COL, *HISTORY_ORDER]
        subset = behaviour.of_files(files)
        subset = replace(
            subset, histories=subset.histories.transform(name_outputs_by_file)
        )
        features_df = subset.features(
            self.frequency_model(), sort_by=sort_keys, labels=self.labels
        )
        output_df = features_df.select(
            *self.logs["train"].columns, "target", *LABEL_FREE_FEATURES, OUTPUT_COL
        )
        write_work_unit(store, output_df, list(map(str, files)))

    def _frequency_model(self) -> FrequencyModel:
        history = {split: self.prepared(split) for split in HISTORY_SPLITS}
        n_files = {
            split: len(list_stored_files(self.prepare(), split))
            for split in HISTORY_SPLITS
        }
        return ensure_frequency_model(
            self.stores["frequency"], history, n_files=n_files
        ).measure()

    def _target_encoder(self) -> TargetEncoder:
        labelled_df = filter_labelled(
            filter_valid_time(self.prepared("train")), self.labels
        )
        return ensure_target_encoder(self.stores["encoder"], labelled_df)

    def _behaviour(
        self, split: str, files: Collection[int] | None = None
    ) -> BehaviourFeatures:
        """Build behaviour features for rows with a valid timestamp.

        The rejected rows and the frequency model are written concurrently.
        """
        summarize = partial(
            self._summaries, split, files or list_stored_files(self.prepare(), split)
        )
        behaviour, *_ = run_concurrently(
            self.spark,
            lambda: BehaviourFeatures.of(
                filter_valid_time(self.prepared(split, files)), summarize=summarize
            ),
            self.frequency_model,
            lambda: self._reject_untimed(split),
        )
        return behaviour

    def _summaries(
        self,
        split: str,
        files: Collection[int],
        events: DataFrame,
        scope: Sequence[str],
    ) -> BehaviourAggregates:
        """Return a log's stored aggregates, recomputing them if they do not cover ``files``."""
        store = self.stores["summaries"]
        names = [f"{split}_{name}" for name in BehaviourAggregates._fields]
        # Each write overwrites the aggregates, so only files in the latest batch are covered.
        sources = [split, *(f"{split}_{file}" for file in files)]
        latest_batch = store.loads.get(split, 0)
        if not all(store.has_loaded(source, latest_batch) for source in sources):
            tables = (table.rows for table in BehaviourAggregates.of(events, scope))
            store.save(
                dict(zip(names, tables)), dict.fromkeys(sources, latest_batch + 1)
            )
        return BehaviourAggregates(*(MeasuredTable(store.read(name)) for name in names))

    def _reject_untimed(self, split: str) -> None:
        if split not in self.stores["rejected"]:
            self.stores["rejected"].save(
                {split: filter_invalid_time(self.prepared(split))}
            )


def open_stores(spark: SparkSession, output_dir: str) -> dict[str, Store]:
    """Open one store per stage under ``output_dir``."""
    return {
        stage: Store(spark, f"{output_dir}/{stage}", compact=True) for stage in STAGES
    }


def open_finished_run(spark: SparkSession, run_dir: str) -> dict[str, Store]:
    """Open the stores of a finished run. Raises ``LookupError`` listing any missing outputs."""
    stores = open_stores(spark, run_dir)
    required_outputs = {
        "frequency": FREQUENCY_KEYS,
        "train_features": map(str, list_stored_files(stores["prepared"], "train")),
        "encoder": TARGET_ENCODED_COLUMNS,
        "matrix": FeatureTables._fields,
    }
    missing = [] if stores["prepared"].names else ["prepared"]
    for stage, names in required_outputs.items():
        missing += [f"{stage}/{name}" for name in names if name not in stores[stage]]
    if missing:
        raise LookupError(
            f"The run in {run_dir} is unfinished; it lacks {', '.join(missing)}"
        )
    return stores


def with_encodings(rows: DataFrame, encoder: TargetEncoder) -> DataFrame:
    """Append target encoding columns to ``rows``, replacing any existing ones."""
    unencoded_df = rows.drop(*encoding_names())
    return encoder.encode(unencoded_df).select(*unencoded_df.columns, *encoding_names())


def get_file_progress(logs: Mapping[str, DataFrame], run_dir: str) -> DataFrame:
    """Return a ``complete`` flag and the stored ``n_rows`` for each ``stage`` and export file.

    Covers the ``prepared`` stage for all files and ``train_features`` for train files.
    """
    stages_expr = "explode(if(split = 'train', array('prepared', 'train_features'), array('prepared')))"
    files_df = union_logs(logs).select("split", "file_no").distinct()
    outputs_df = files_df.withColumn("stage", expr(stages_expr)).withColumn(
        "name", expr("concat(if(stage = 'prepared', split || '_', ''), file_no)")
    )
    stores = open_stores(files_df.sparkSession, run_dir)
    counts_df = count_output_rows(
        {stage: stores[stage] for stage in ("prepared", "train_features")}
    )
    return outputs_df.join(counts_df, ["stage", "name"], "left").selectExpr(
        "stage", "split", "file_no", "n_rows IS NOT NULL AS complete", "n_rows"
    )


def count_output_rows(stores: Mapping[str, Store]) -> DataFrame:
    """Read back every completed output and return its ``stage``, ``name`` and row count."""
    count_dfs = [
        store.read(name).select(lit(stage), lit(name), count("*"))
        for stage, store in stores.items()
        for name in store.names
    ]
    spark = next(iter(stores.values())).spark
    empty_df = create_local_df(spark, [], "stage string, name string, n_rows bigint")
    return reduce(DataFrame.union, count_dfs, empty_df)
