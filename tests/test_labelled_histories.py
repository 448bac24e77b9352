"""Tests for computing features for labelled events only."""

from riskloom.features.assembly import BEHAVIOUR_FEATURES, BehaviourFeatures
from riskloom.features.frequency import FrequencyModel
from riskloom.session import MAX_BROADCAST_BYTES, TASK_ROWS
from tests.logs import make_events, make_labels, row
from tests.settings import settings


def test_windows_include_unlabelled_events_with_unused_columns_nulled(spark):
    rows = [
        row(
            i,
            f"2024-01-01 10:{i:02}:00",
            customer_id=i % 6,
            session_id=i % 9,
            mcc_code="5411",
        )
        for i in range(60)
    ]
    events = make_events(spark, rows)
    labels = make_labels(spark, [(i % 6, i, i % 2) for i in range(20, 60, 7)])
    frequencies = FrequencyModel.fit({"train": events}, {"mcc_freq": ("mcc_code",)})
    columns = [*events.columns, "target", *BEHAVIOUR_FEATURES, "mcc_freq"]
    with settings(spark, {TASK_ROWS: 30, MAX_BROADCAST_BYTES: 0}):
        behaviour = BehaviourFeatures.of(events)
        labelled = behaviour.of_labelled(labels)
        actual = labelled.features(frequencies).select(*columns).collect()
        all_rows = (
            behaviour.features(frequencies, labels=labels).select(*columns).collect()
        )
    shuffled_counts = labelled.histories.numbered.selectExpr(
        "count(*)", "count(mcc_code)"
    ).first()
    assert shuffled_counts[0] == 60 and shuffled_counts[1] < 12
    assert len(actual) == 6 and set(actual) == {
        record for record in all_rows if record.target is not None
    }
