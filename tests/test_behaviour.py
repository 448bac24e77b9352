"""Tests for the intermediate tables and shuffles used to build behaviour features."""

from unittest.mock import patch

from riskloom.features import assembly
from riskloom.features.frequency import FrequencyModel
from riskloom.session import MAX_BROADCAST_BYTES
from tests.logs import make_events, make_labels, row
from tests.settings import count_shuffles_with_column, settings


def test_aggregates_materialize_only_required_columns(spark):
    with patch.object(
        assembly, "materialize", wraps=assembly.materialize
    ) as materialize_spy:
        assembly.BehaviourFeatures.of(make_events(spark, [row(i) for i in range(3)]))
    columns = {
        name for call in materialize_spy.call_args_list for name in call.args[0].columns
    }
    assert "time_diff" in columns and not columns & {"developer_tools", "sum_7d"}


def test_non_broadcast_label_join_reuses_window_shuffle(spark):
    events = make_events(spark, [row(i, f"2024-01-01 10:00:0{i}") for i in range(5)])
    labels = make_labels(spark, [(1, 1, 0), (1, 1, 1), (1, 4, 0), (2, 3, 1)])
    frequencies = FrequencyModel.fit({"train": events}, {"mcc_freq": ("mcc_code",)})
    with settings(spark, {MAX_BROADCAST_BYTES: 0}):
        features = (
            assembly.BehaviourFeatures.of(events)
            .of_labelled(labels)
            .features(frequencies)
        )
    assert [
        count_shuffles_with_column(features, name)
        for name in ("developer_tools", "sum_7d")
    ] == [1, 0]
    actual = features.select("event_id", "target", "time_diff", "num_events").collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 1, 5), (4, 0, 1, 5)]
