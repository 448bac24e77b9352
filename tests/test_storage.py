"""Tests for stores, scratch tables, and the jobs that update a store incrementally."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from riskloom.features.inputs import read_events, read_prepared
from riskloom.plans.daily_totals import read_daily_totals, upsert_daily_totals
from riskloom.plans.model_stores import (
    ensure_frequency_model,
    load_frequency_model,
    merge_into_frequency_model,
)
from riskloom.plans.preparation import load_valid_files, prepare_files, write_sorted
from riskloom.schema import AMOUNT, EVENT_TIME, HISTORY_SPLITS, SchemaError
from riskloom.session import run_concurrently
from riskloom.sources.logs import read_logs
from riskloom.sources.scratch import materialize, scratch_path, scratch_scope
from riskloom.sources.store import OUTPUT_COL, Store
from tests.compare import assert_matches_definition
from tests.faults import SimulatedCrash, get_file_mtimes, stop_before_commit
from tests.logs import make_events, make_raw_log, row
from tests.settings import settings

TABLE_KEYS = {
    "pos_freq": ("pos_cd",),
    "event_type_hour_freq": ("event_type_nm", "hour"),
}


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same store, simulating a job restart."""
    return lambda: Store(spark, str(tmp_path))


def test_output_is_not_visible_until_committed(spark, reopen):
    store = reopen()
    staged = store.write({"numbers": spark.range(3)})
    assert reopen().names == []
    store.commit(staged, loads={"log": 4})
    assert reopen().read("numbers").count() == 3
    assert [reopen().has_loaded("log", batch_id) for batch_id in (3, 4, 5)] == [
        True,
        True,
        False,
    ]


def test_concurrent_writer_cannot_overwrite_commit(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.save({"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.save({"numbers": spark.range(2)})
    assert reopen().read().count() == 1


def test_expected_output_without_rows_is_stored_as_empty_table(spark, reopen):
    store = reopen()
    df = spark.range(2).withColumn(OUTPUT_COL, lit("a:b"))
    store.commit(store.write_divided(df, expected=["none"]))
    assert {name: reopen().read(name).count() for name in store.names} == {
        "a:b": 2,
        "none": 0,
    }


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_table = materialize(spark.range(1), "lasting")
    with scratch_scope(spark):
        paths = run_concurrently(spark, *[lambda: scratch_path(spark, "passing")] * 2)
        scope_dir = Path(paths[0].removeprefix("file:")).parent
        assert scope_dir.name.startswith("scope") and scope_dir.exists()
    assert not scope_dir.exists()
    assert outer_table.n_rows == 1


def test_scratch_path_uses_session_checkpoint_dir(spark, tmp_path):
    session = Mock(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert scratch_path(session, "table").startswith(f"{tmp_path}/riskloom-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = Mock(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda name: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(Mock(sparkContext=context, conf={}), "table")


def test_prepare_files_resumes_after_crash_before_commit(
    spark, odd_logs, reopen, tmp_path
):
    logs = read_logs(spark, odd_logs)
    single_file_df = logs["train"].filter("file_no = 2")
    prepare_files(reopen(), {"pretrain": logs["pretrain"], "train": single_file_df})
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        prepare_files(reopen(), {"train": logs["train"].limit(50)})
    mtimes_before = get_file_mtimes(tmp_path)
    snapshot = reopen()

    prepare_files(reopen(), logs)
    assert_matches_definition(reopen().read(), "prepare_events", odd_logs)
    assert all(
        reopen().location(name) == snapshot.location(name) for name in snapshot.names
    )
    assert mtimes_before.items() <= (mtimes_after := get_file_mtimes(tmp_path)).items()

    prepare_files(reopen(), logs)
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_prepare_files_commits_other_files_when_one_fails(spark, odd_logs, reopen):
    logs = read_logs(spark, odd_logs, ["train", "test"])
    failing_col = expr("if(file_no = 2, int(raise_error('lost block')), pos_cd)")
    with pytest.raises(Exception, match="lost block"):
        prepare_files(
            reopen(), logs | {"train": logs["train"].withColumn("pos_cd", failing_col)}
        )
    files = {
        f"{split}_{record.file_no}"
        for split, df in logs.items()
        for record in df.collect()
    }
    assert set(reopen().names) == files - {"train_2"}


def test_part_file_names_preserve_order_beyond_100000_tasks(reopen):
    task_ids = [9, 99_999, 100_000, 1_000_000]

    def write_part_files(path):
        Path(path).mkdir()
        for task_id in task_ids:
            Path(path, f"part-{task_id:05}-id.c000.parquet").write_text(str(task_id))

    store = reopen()
    store.commit(store.write_with("sorted", write_part_files))
    files = sorted(Path(store.location("sorted")).glob("part-*"))
    assert [int(file.read_text()) for file in files] == task_ids


def test_store_cleanup_deletes_only_outputs_of_current_run(spark, tmp_path):
    Store(spark, str(tmp_path / "first")).save({"numbers": spark.range(1)})
    shutil.copytree(tmp_path / "first", tmp_path / "found")
    store = Store(spark, str(tmp_path / "found"), tidy=True)
    locations = [store.location("numbers")]
    for n_rows in (2, 3, 4):
        store.save({"numbers": spark.range(n_rows)})
        locations.append(store.location("numbers"))
    assert [Path(location).exists() for location in locations] == [
        True,
        False,
        True,
        True,
    ]


def test_prepare_files_rejects_log_with_missing_column(spark, reopen):
    with pytest.raises(SchemaError, match="test: session_id is missing"):
        prepare_files(
            reopen(), {"test": make_raw_log(spark, [row(1)]).drop("session_id")}
        )


def test_load_valid_files_handles_all_files_rejected(spark, reopen):
    (report,) = load_valid_files(
        reopen(), {"test": make_raw_log(spark, [row(1), row(2, "")])}
    ).collect()
    assert tuple(report) == ("test", 1, 2, 1, False, 0, None, None)
    assert reopen().names == []


def test_rows_are_globally_sorted_in_file_name_order(spark, odd_logs, reopen):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_sorted(
            reopen(), read_events(spark, odd_logs), [col("_metadata.row_index")]
        )
    files = sorted(Path(reopen().location("1")).glob("part-*"))
    sort_cols = ["customer_id", EVENT_TIME, "event_id"]
    parts = [pq.read_table(file, columns=sort_cols) for file in files]
    sort_keys = [
        tuple(record.values()) for part in parts for record in part.to_pylist()
    ]
    assert len(files) > 2
    assert sort_keys == sorted(sort_keys)


def test_ensure_frequency_model_writes_only_missing_tables(
    spark, odd_logs, reopen, tmp_path
):
    history = read_prepared(spark, odd_logs, HISTORY_SPLITS)
    ensure_frequency_model(reopen(), history, {"pos_freq": TABLE_KEYS["pos_freq"]})
    original_location = reopen().location("pos_freq")
    with pytest.raises(LookupError, match="event_type_hour_freq"):
        load_frequency_model(reopen(), TABLE_KEYS)
    with pytest.raises(ValueError, match="stored tables count"):
        ensure_frequency_model(reopen(), {"train": history["train"]}, TABLE_KEYS)

    ensure_frequency_model(reopen(), history, TABLE_KEYS)
    assert reopen().location("pos_freq") == original_location
    stored_schema = pq.read_table(reopen().location("event_type_hour_freq")).schema
    assert [(field.name, str(field.type)) for field in stored_schema][:3] == [
        ("event_type_nm", "string"),
        ("hour", "int32"),
        ("freq", "int64"),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    ensure_frequency_model(reopen(), history, TABLE_KEYS)
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="stored tables count"):
        ensure_frequency_model(reopen(), {"train": history["train"]}, TABLE_KEYS)


def test_interrupted_merge_preserves_previous_model(spark, reopen):
    def read_counts():
        counts_df = load_frequency_model(reopen(), TABLE_KEYS).counts.table("pos_freq")
        return set(map(tuple, counts_df.collect()))

    later_df = make_events(spark, [row(2), row(3, pos_cd=7)])
    merge_into_frequency_model(
        reopen(), "first", make_events(spark, [row(1)]), key_sets=TABLE_KEYS
    )
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        merge_into_frequency_model(reopen(), "later", later_df, key_sets=TABLE_KEYS)
    assert read_counts() == {(None, 1, "first")}

    applied = [
        merge_into_frequency_model(reopen(), "later", later_df, key_sets=TABLE_KEYS)
        for _ in range(2)
    ]
    assert applied == [True, False]
    assert read_counts() == {(None, 2, "first"), (7, 1, "later")}


def test_upsert_daily_totals_rewrites_only_affected_months(spark, reopen):
    def read_totals():
        return {str(r.day): tuple(r)[2:] for r in read_daily_totals(reopen()).collect()}

    assert read_totals() == {}
    initial_rows = [
        row(1, "2024-01-31 10:00:00"),
        row(2, "2024-02-29 10:00:00", **{AMOUNT: -4.0}),
    ]
    upsert_daily_totals(reopen(), "first", make_events(spark, initial_rows))
    january_location = reopen().location("2024-01")
    totals_before = read_totals()

    late_df = make_events(spark, [row(3, "2024-02-29 23:00:00", **{AMOUNT: -1.0})] * 2)
    with stop_before_commit(), pytest.raises(SimulatedCrash):
        upsert_daily_totals(reopen(), "late", late_df)
    assert read_totals() == totals_before

    assert [upsert_daily_totals(reopen(), "late", late_df) for _ in range(2)] == [
        True,
        False,
    ]
    assert read_totals() == {"2024-01-31": (1, 0, 0, 1), "2024-02-29": (3, -6, -1, 2)}
    assert reopen().location("2024-01") == january_location
