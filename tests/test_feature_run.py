"""End-to-end feature run tests on edge-case data: crash twice, resume, and verify every column."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.definitions import load_sql_definition
from riskloom.features.assembly import (
    BEHAVIOUR_FEATURES,
    FEATURES,
    HISTORY_ORDER,
    BehaviourFeatures,
)
from riskloom.features.events import prepare, filter_valid_time
from riskloom.features.frequency import FrequencyModel
from riskloom.plans.feature_run import (
    FeatureRun,
    count_output_rows,
    open_finished_run,
    open_stores,
    run_features,
)
from riskloom.plans.label_merge import merge_labels
from riskloom.schema import EVENT_TIME, HISTORY_SPLITS, LOG_SCHEMA, SchemaError
from riskloom.session import HOT_GROUP_ROWS
from riskloom.sources.logs import read_labels, read_logs
from riskloom.sources.sizes import MeasuredTable, TableSize
from tests.compare import assert_same_rows, run_sql
from tests.faults import SimulatedCrash, get_file_mtimes, stop_before_commit
from tests.settings import LARGE_SCALE_CONF, count_shuffles_with_column, settings


@pytest.fixture(scope="module")
def inputs(spark, odd_logs):
    return read_logs(spark, odd_logs), read_labels(spark, odd_logs)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("feature-run")


@pytest.fixture(scope="module")
def tables(spark, inputs, folder):
    """Crash after one train file, crash again with only the test table left, then finish the run."""
    injected_crash = stop_before_commit(
        "2", "3", "9", "test", stages=("train_features", "matrix")
    )
    with settings(spark, {HOT_GROUP_ROWS: 8}), injected_crash, pytest.raises(
        SimulatedCrash
    ):
        run_features(*inputs, str(folder))
    first_crash_mtimes = get_file_mtimes(folder)
    with pytest.raises(LookupError, match="lacks train_features/2, .*matrix/test"):
        open_finished_run(spark, str(folder))
    with stop_before_commit("test", stages=("matrix",)), pytest.raises(SimulatedCrash):
        run_features(*inputs, str(folder))
    assert open_stores(spark, str(folder))["matrix"].names == ["train"]
    second_crash_mtimes = get_file_mtimes(folder)
    output_tables = run_features(*inputs, str(folder))
    assert (
        first_crash_mtimes.items()
        < second_crash_mtimes.items()
        < get_file_mtimes(folder).items()
    )
    return output_tables


def query_expected_rows(odd_logs, name, columns, split):
    return run_sql(
        f"SELECT {columns} FROM ({load_sql_definition(name)}) WHERE split = '{split}'",
        odd_logs,
    )


def test_train_table_matches_sql_definition(spark, odd_logs, tables):
    train_df = spark.read.parquet(tables.train)
    assert train_df.columns == [*LOG_SCHEMA.names, "target", *FEATURES]
    assert_same_rows(
        train_df.toArrow(),
        query_expected_rows(odd_logs, "matrices", "* EXCLUDE (split)", "train"),
    )


def test_test_table_matches_sql_definition(spark, odd_logs, tables):
    expected = query_expected_rows(
        odd_logs, "matrices", "* EXCLUDE (split, target)", "test"
    )
    assert_same_rows(spark.read.parquet(tables.test).toArrow(), expected)


def test_train_features_include_unlabelled_events(spark, odd_logs, tables, folder):
    features = open_stores(spark, str(folder))["train_features"].read()
    expected = query_expected_rows(
        odd_logs, "all_features", ", ".join(features.columns), "train"
    )
    assert len(features.columns) == 22 + 1 + 75
    assert_same_rows(features.toArrow(), expected)


def test_stored_features_are_sorted_by_customer_and_time(spark, tables, folder):
    first_file = open_stores(spark, str(folder))["train_features"].location("1")
    for location in (first_file, tables.test):
        parts = [pq.read_table(path) for path in sorted(Path(location).glob("part-*"))]
        keys = [
            (row["customer_id"], row[EVENT_TIME])
            for part in parts
            for row in part.to_pylist()
        ]
        assert keys and keys == sorted(keys)


def test_every_row_is_either_stored_or_rejected(spark, inputs, tables, folder):
    stores = open_stores(spark, str(folder))
    row_counts = {
        (row.stage, row.name): row.n_rows for row in count_output_rows(stores).collect()
    }
    logs, _ = inputs
    n_feature_rows = sum(
        count for (stage, _), count in row_counts.items() if stage == "train_features"
    )
    assert n_feature_rows + row_counts["rejected", "train"] == logs["train"].count()
    assert (
        row_counts["matrix", "test"] + row_counts["rejected", "test"]
        == logs["test"].count()
    )
    assert row_counts["train_features", "9"] == 0


def test_rerunning_finished_run_is_noop(inputs, tables, folder):
    mtimes_before = get_file_mtimes(folder)
    assert run_features(*inputs, str(folder)) == tables
    assert get_file_mtimes(folder) == mtimes_before


def test_validates_input_schemas_before_writing(inputs, tmp_path):
    logs, labels = inputs
    with pytest.raises(SchemaError, match="target is missing"):
        run_features(logs, labels.drop("target"), str(tmp_path))
    with pytest.raises(SchemaError, match="pretest: timezone is missing"):
        run_features(
            logs | {"pretest": logs["pretest"].drop("timezone")}, labels, str(tmp_path)
        )
    assert not get_file_mtimes(tmp_path)


def test_rejects_frequency_model_fitted_on_partial_history(inputs, tmp_path):
    logs, labels = inputs
    with pytest.raises(ValueError, match="expected"):
        run_features(
            {split: logs[split] for split in ("train", "test")}, labels, str(tmp_path)
        )
    partial_logs = logs | {"pretrain": logs["pretrain"].filter("file_no = 1")}
    FeatureRun(partial_logs, labels, str(tmp_path)).frequency_model()
    with pytest.raises(ValueError, match="stored tables count"):
        FeatureRun(logs, labels, str(tmp_path)).frequency_model()


def test_full_rows_are_shuffled_once_when_broadcast_is_disabled(
    spark, odd_logs, inputs
):
    logs, labels = inputs
    history = {split: prepare(logs[split]) for split in HISTORY_SPLITS}
    key_sets = {"accept_lang_freq": ("accept_language",), "mcc_freq": ("mcc_code",)}
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        events = filter_valid_time(history["train"])
        features = BehaviourFeatures.of(events).features(
            FrequencyModel.fit(history, key_sets), HISTORY_ORDER, labels
        )
        # The windows, lookup joins and sort all share a single shuffle.
        assert count_shuffles_with_column(features, "developer_tools") == 1
        columns = [*LOG_SCHEMA.names, "target", *BEHAVIOUR_FEATURES, *key_sets]
        actual = features.select(*columns).toArrow()
    assert_same_rows(
        actual,
        query_expected_rows(odd_logs, "all_features", ", ".join(columns), "train"),
    )


def test_small_lookups_are_not_shuffled_alongside_large_lookup(spark, odd_logs, inputs):
    logs, labels = inputs
    history = {split: prepare(logs[split]) for split in HISTORY_SPLITS}
    behaviour = BehaviourFeatures.of(filter_valid_time(history["train"]))
    large_lookup = MeasuredTable(
        behaviour.sessions.rows, TableSize(n_rows=10**10, n_bytes=10**12)
    )
    frequencies = FrequencyModel.fit(history, {"mcc_freq": ("mcc_code",)})
    features = replace(behaviour, sessions=large_lookup).features(
        frequencies, HISTORY_ORDER, labels
    )
    lookup_cols = ["mcc_freq", "target", "num_events", "session_sum_amt"]
    assert [count_shuffles_with_column(features, name) > 0 for name in lookup_cols] == [
        False,
        False,
        False,
        True,
    ]
    columns = [*LOG_SCHEMA.names, "target", *BEHAVIOUR_FEATURES, "mcc_freq"]
    expected = query_expected_rows(
        odd_logs, "all_features", ", ".join(columns), "train"
    )
    assert_same_rows(features.select(*columns).toArrow(), expected)


def test_merging_late_labels_matches_fresh_run(spark, inputs, tables, folder, tmp_path):
    logs, labels = inputs
    initial_labels = labels.filter("event_id % 3 > 0").selectExpr(
        *labels.columns[:2], "0 AS target"
    )
    initial_tables = run_features(logs, initial_labels, str(tmp_path))
    upstream_mtimes = {
        stage: get_file_mtimes(tmp_path / stage) for stage in ("prepared", "frequency")
    }
    with stop_before_commit("train", stages=("matrix",)), pytest.raises(SimulatedCrash):
        merge_labels(labels, str(tmp_path))
    assert run_features(logs, initial_labels, str(tmp_path)) == initial_tables

    merged_tables = merge_labels(labels, str(tmp_path))
    stores = open_stores(spark, str(tmp_path))
    fresh_stores = open_stores(spark, str(folder))
    for stage in ("train_features", "matrix"):
        for name in fresh_stores[stage].names:
            assert_same_rows(
                stores[stage].read(name).toArrow(),
                fresh_stores[stage].read(name).toArrow(),
            )
    assert upstream_mtimes == {
        stage: get_file_mtimes(tmp_path / stage) for stage in upstream_mtimes
    }
    mtimes_before = get_file_mtimes(tmp_path)
    assert merge_labels(labels, str(tmp_path)) == merged_tables
    assert get_file_mtimes(tmp_path) == mtimes_before
