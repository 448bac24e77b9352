"""Tests for session summaries when one session is large enough to be sliced."""

from riskloom.features.sessions import summarize_sessions
from tests.logs import make_events, row
from tests.settings import count_shuffles_with_column


def test_only_amount_and_category_columns_are_shuffled_per_event(spark, at_scale):
    null_session = [
        row(i, session_id=None, operating_system_type=i // 10 or None)
        for i in range(60)
    ]
    small_session = [
        row(100 + i, session_id=7, operating_system_type=i % 2) for i in range(3)
    ]
    events = make_events(spark, null_session + small_session).selectExpr(
        "*", "5L AS time_diff"
    )
    summary = summarize_sessions(events)
    columns = ["event_id", "time_diff", "total", "operating_system_type"]
    assert [count_shuffles_with_column(summary, name) for name in columns] == [
        0,
        0,
        1,
        2,
    ]
    actual = summary.select(
        "session_id", "session_num_events", "session_unique_os_types"
    ).collect()
    assert set(map(tuple, actual)) == {(None, 60, 6), (7, 3, 2)}
