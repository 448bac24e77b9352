"""Tests for the time-gap table that feeds the file, session and customer aggregates."""

from unittest.mock import patch

from riskloom.features import assembly
from riskloom.schema import EVENT_TIME
from tests.logs import make_events, row
from tests.settings import count_shuffles_with_column


def test_gap_table_omits_event_id_and_does_not_shuffle_redundant_timestamp(spark):
    times = ["1969-12-31 23:59:50", "1970-01-01 00:00:20", "1970-01-01 00:02:50"]
    events = make_events(
        spark, [row(i, time, session_id=5) for i, time in enumerate(times)]
    )
    with patch.object(
        assembly, "materialize", wraps=assembly.materialize
    ) as materialize_spy:
        session = assembly.BehaviourAggregates.of(events).sessions.rows.first()
    gaps = materialize_spy.call_args_list[0].args[0]
    assert (
        "event_id" not in gaps.columns
        and count_shuffles_with_column(gaps, EVENT_TIME) == 0
    )
    assert (session.session_duration, session.session_avg_time_diff) == (180, 60)
