"""Tests for streaming jobs with late data and crashes between sink write and checkpoint commit."""

from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.features.events import attach_labels
from riskloom.features.frequency import FrequencyModel
from riskloom.features.target import TargetEncoder
from riskloom.schema import AMOUNT, EVENT_TIME, LABEL_SCHEMA, LOG_SCHEMA
from riskloom.sources.literals import create_local_df
from riskloom.streaming.aggregates import SessionProfiles
from riskloom.streaming.fraud_rate import LiveFraudRate
from riskloom.streaming.inbox import read_inbox
from riskloom.streaming.ingestion import EncodedEvents, LiveFrequencyModel, PreparedLog
from riskloom.streaming.tables import AppendTable, SumTable, UpsertTable
from riskloom.streaming.velocity import LiveVelocity
from tests.compare import assert_matches_definition
from tests.faults import SimulatedCrash
from tests.logs import column, make_events, labels_to_arrow, make_labels, row, to_arrow


class StreamingJobHarness:
    """Feeds input batches to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, base_dir, job_cls, *models, with_labels=False):
        self.spark = spark
        self.folder = base_dir
        self.n_batches = 0
        self.open_job = lambda: job_cls(spark, str(base_dir / "job"), *models)
        self.inboxes = {"log": LOG_SCHEMA} | (
            {"labels": LABEL_SCHEMA} if with_labels else {}
        )
        for name in self.inboxes:
            (base_dir / name).mkdir()

    def deliver(self, rows=(), labels=()):
        for name, table in (
            ("log", to_arrow(rows)),
            ("labels", labels_to_arrow(labels)),
        ):
            if table.num_rows:
                pq.write_table(table, self.folder / name / f"{self.n_batches}.parquet")
        self.n_batches += 1
        streams = [
            read_inbox(self.spark, str(self.folder / name), schema)
            for name, schema in self.inboxes.items()
        ]
        self.query = self.open_job().start(*streams)
        self.query.awaitTermination()
        return self.open_job().result()

    def forget_last_batch(self):
        """Delete the last batch's commit so it replays, as after a crash following a sink write."""
        commits_dir = self.folder / "job" / "progress" / "commits"
        (commits_dir / str(self.n_batches - 1)).unlink()
        (commits_dir / f".{self.n_batches - 1}.crc").unlink(missing_ok=True)


def make_event(event_id, day_and_time, amount=None, **overrides):
    return row(event_id, f"2024-01-{day_and_time}", **{AMOUNT: amount}, **overrides)


def test_prepared_rows_are_written_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, PreparedLog)
    harness.deliver([row(1), row(1), row(2, "junk", file_no=2)])
    harness.forget_last_batch()
    assert column(harness.deliver([row(3)]), "file_no") == [1, 1, 2, 1]


def test_replayed_batch_is_counted_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveFrequencyModel)
    harness.deliver([row(1, pos_cd=7)])
    harness.forget_last_batch()
    counts_df = harness.deliver([row(2, pos_cd=7), row(3)]).filter("model = 'pos_freq'")
    assert dict(counts_df.select("key1", "freq").collect()) == {"7": 2, None: 1}


def test_encoded_and_rejected_rows_are_written_exactly_once(spark, tmp_path):
    train_df = attach_labels(
        make_events(spark, [row(1, pos_cd=7)]), make_labels(spark, [(1, 1, 1)])
    )
    freq_model = FrequencyModel.fit({"train": train_df}, {"pos_freq": ("pos_cd",)})
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        EncodedEvents,
        freq_model,
        TargetEncoder.fit(train_df, ["pos_cd"]),
    )
    harness.deliver([row(1, pos_cd=7), row(2, "junk")])
    harness.forget_last_batch()
    assert column(harness.deliver([row(3, pos_cd=8)]), "pos_freq") == [1, None]
    assert column(harness.open_job().rejected(), "event_id") == [2]


def test_session_profiles_include_late_rows_and_count_distinct_values(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SessionProfiles)
    harness.deliver(
        [
            make_event(1, "20 10:00:00", -5.0, event_type_nm="pay"),
            make_event(2, "20 10:00:09", -1.0),
        ]
    )
    harness.forget_last_batch()
    (profile,) = harness.deliver(
        [make_event(3, "10 10:00:00", -2.0, event_type_nm="pay")]
    ).collect()
    assert tuple(profile) == (1, None, 3, -8, -1, 10 * 86400 + 9, 2, 1, 1)


def test_labels_can_arrive_before_or_after_their_event(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveFraudRate, with_labels=True)

    def run_batch(event_ids, labels):
        result_df = harness.deliver(
            [row(event_id, event_type_nm="pay") for event_id in event_ids], labels
        )
        return [tuple(record) for record in result_df.collect()]

    assert run_batch([1], [(1, 2, 0), (9, 1, 1)]) == [("pay", 1, 0, None)]
    assert run_batch([2, 2], [(1, 1, 0), (1, 1, 0)]) == [("pay", 3, 3, 0)]
    harness.forget_last_batch()
    assert run_batch([2, 3], [(1, 2, 1), (1, 1, 0)]) == [("pay", 5, 4, 0.75)]


def test_late_event_updates_velocity_of_subsequent_events(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveVelocity)

    def run_batch(*rows):
        return {
            record.event_id: tuple(record)[2:]
            for record in harness.deliver(rows).collect()
        }

    initial_result = run_batch(
        make_event(1, "01 10:00:00", 1.0),
        make_event(2, "05 10:00:30", 2.0),
        make_event(3, "20 10:00:00"),
    )
    assert initial_result == {
        1: (0, 0, 0),
        2: (4 * 86400 + 30, 0, 0),
        3: (15 * 86400 - 30, 0, 0),
    }
    harness.forget_last_batch()
    late_event = make_event(4, "05 10:00:00", 8.0)
    assert run_batch(late_event, late_event, make_event(5, "10 10:00:00")) == {
        1: (0, 0, 0),
        4: (4 * 86400, 0, 0),
        2: (30, 2, 16),
        5: (5 * 86400 - 30, 0, 0),
        3: (10 * 86400, 0, 0),
    }


def test_velocity_handles_slightly_out_of_order_events(spark, odd_logs, tmp_path):
    rows = pq.read_table(f"{odd_logs}/txn_test.parquet").sort_by(EVENT_TIME).to_pylist()
    rows.insert(60, rows.pop(45))
    harness = StreamingJobHarness(spark, tmp_path, LiveVelocity)
    harness.deliver(rows[:50])
    crash_on_upsert = patch.object(UpsertTable, "add", side_effect=SimulatedCrash)
    with crash_on_upsert, pytest.raises(StreamingQueryException):
        harness.deliver(rows[50:70])
    harness.deliver([row(-1, "junk")])
    assert_matches_definition(
        harness.deliver(rows[70:]), "stream_velocity_features", odd_logs
    )


def test_late_event_reads_only_adjacent_days(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveVelocity)
    harness.deliver([make_event(day, f"{day:02} 10:00:00") for day in range(1, 30, 2)])
    with patch.object(
        AppendTable, "read", autospec=True, side_effect=AppendTable.read
    ) as read_spy:
        harness.deliver(
            [make_event(100, "10 10:00:00"), make_event(101, "30 10:00:00")]
        )
    last_day_of_2023 = 19_722
    days_read = read_spy.call_args_list[0].args[1]
    assert {day - last_day_of_2023 for day in days_read} == {9, 10, 11, 29, 30}


def test_session_profiles_use_partial_aggregation_before_every_shuffle(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SessionProfiles)
    harness.deliver([row(event_id) for event_id in range(20)])
    plan_nodes = harness.query._jsq.explainInternal(False).splitlines()
    shuffle_inputs = [
        child for node, child in pairwise(plan_nodes) if "Exchange" in node
    ]
    assert shuffle_inputs and all("partial_count" in node for node in shuffle_inputs)


def test_fraud_rate_keeps_one_state_row_per_event(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveFraudRate, with_labels=True)
    for _ in range(3):
        harness.deliver([row(1), row(2)], [(1, 1, 0)])
    assert [
        state.numRowsTotal for state in harness.query.lastProgress.stateOperators
    ] == [2]


def test_upsert_keeps_latest_row_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_parts=2)
    batches = [[(None, 1), (1, 1)], [(1, 2), (2, 2)], [(2, None)], [(None, 4)]]
    for batch_id, rows in enumerate(batches):
        table.add(create_local_df(spark, rows, "key int, value int"), batch_id)
    assert dict(table.read().collect()) == {None: 4, 1: 2, 2: None}
    assert len(table.store.names) == 2


def test_space_and_write_amplification_are_bounded(spark, tmp_path):
    n_batches, all_file_rows = 30, {}
    for batch_id in range(n_batches):
        table = SumTable(spark, str(tmp_path), ["n"], max_parts=2)
        batch_df = spark.range(batch_id * 10, batch_id * 10 + 10, numPartitions=1)
        table.add(batch_df.selectExpr("id", "1L AS n"), batch_id)
        file_rows = {
            file: pq.read_metadata(file).num_rows
            for file in tmp_path.rglob("*.parquet")
        }
        assert sum(file_rows.values()) <= 2 * 10 * (batch_id + 1)
        all_file_rows |= file_rows
    n_tiers = 4
    assert sum(all_file_rows.values()) <= n_tiers * 10 * n_batches
    assert sorted(map(tuple, table.read().collect())) == [
        (i, 1) for i in range(10 * n_batches)
    ]
