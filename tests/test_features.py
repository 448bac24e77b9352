"""Tests that check features against hand-calculated values."""

import pytest
from pytest import approx

from riskloom.features import timeline
from riskloom.features.assembly import FEATURES, LABEL_FREE_FEATURES, build_features
from riskloom.features.events import attach_labels, prepare
from riskloom.features.frequency import FrequencyModel
from riskloom.features.point_in_time import (
    add_customer_stats_to_date,
    build_history_features,
)
from riskloom.features.queries import velocity_flags
from riskloom.features.sampling import first_rows_per_file
from riskloom.features.target import (
    TargetEncoder,
    encode_by_other_customers,
    encode_expanding,
    encode_past_only,
)
from riskloom.schema import AMOUNT
from tests.logs import column, make_events, make_labels, make_raw_log, row
from tests.settings import (
    LARGE_SCALE_CONF,
    count_shuffles_with_column,
    physical_plan,
    settings,
)

MCC_KEY_SETS = {"mcc_freq": ("mcc_code",)}


def make_payment_row(event_id, time, amount, session=None, system=None, customer=1):
    values = {AMOUNT: amount, "session_id": session, "operating_system_type": system}
    return row(event_id, f"2024-01-{time}", customer_id=customer, **values)


@pytest.fixture(scope="module")
def history(spark):
    return make_events(
        spark,
        [
            make_payment_row(1, "01 10:00:00", 100.0, session=10, system=1),
            make_payment_row(2, "01 10:00:10", None, session=10),
            make_payment_row(3, "01 10:01:10", 300.0, session=10, system=1),
            make_payment_row(4, "02 10:00:00", 200.0, session=11, system=2),
            make_payment_row(5, "14 10:00:00", 400.0, system=2),
            make_payment_row(6, "14 12:00:00", 50.0, customer=2),
        ],
    )


def test_there_are_79_distinct_features():
    assert (len(LABEL_FREE_FEATURES), len(set(FEATURES))) == (75, 79)


def test_behaviour_features(history):
    events = history.withColumn("branch name", history.event_id * 2)
    features = build_features(events, FrequencyModel.fit({"train": events}))
    assert features.columns == [*events.columns, *LABEL_FREE_FEATURES]
    actual = features.toArrow().sort_by("event_id").to_pydict()
    expected = {
        "branch name": [2, 4, 6, 8, 10, 12],
        "time_diff": [0, 10, 60, 86330, 1036800, 0],
        "median_time_diff": [35] * 6,
        "td_lt_10s": [1, 0, 0, 0, 0, 1],
        "td_lt_1m": [1, 1, 0, 0, 0, 1],
        "fast_ops_ratio": [None, 2, 1, 0, 0.5, None],
        "cnt_1d": [None, 1, 2, 3, 3, None],
        "sum_1d": [None, 100, 100, 400, 500, None],
        "mean_1d": [None, 100, 100, 200, 250, None],
        "cnt_7d": [None, 1, 2, 3, 4, None],
        "mean_7d": [None, 100, 100, 200, 200, None],
        "amt_zscore": approx(
            [98.735089, -1.264911, 298.735089, 198.735089, 398.735089, None]
        ),
        "session_num_events": [3, 3, 3, 1, 2, 2],
        "session_median_amt": [100, 100, 100, 200, 225, 225],
        "session_duration": [70, 70, 70, 0, 7200, 7200],
        "session_unique_os_types": [2, 2, 2, 1, 2, 2],
        "cust_avg_num_events_per_session": [2.4] * 5 + [2],
    }
    assert {name: actual[name] for name in expected} == expected


def test_trailing_windows_with_custom_lengths(history):
    periods = {"1m": 60, "90s": 90}
    inclusive = timeline.add_trailing_features(history, "event", periods)
    assert column(inclusive, "cnt_1m") == [1, 2, 1, 1, 1, 1]
    assert column(inclusive, "cnt_90s") == [1, 2, 3, 1, 1, 1]
    assert column(
        timeline.add_trailing_features(history, "before_event"), "cnt_1d"
    ) == [0, 1, 2, 2, 0, 0]


def test_tied_timestamps_do_not_duplicate_rows(spark):
    rows = [
        make_payment_row(1, "01 10:00:00", 10.0),
        make_payment_row(2, "01 10:00:00", 30.0),
    ]
    events = make_events(spark, [*rows, make_payment_row(3, "01 11:00:00", 5.0)])
    actual = (
        timeline.add_timeline_features(events).toArrow().sort_by("event_id").to_pydict()
    )
    assert actual["time_diff"] == [0, 0, 3600]
    assert (actual["cnt_1d"], actual["sum_1d"]) == ([None, 2, 2], [None, 40, 40])


def test_large_amount_causes_no_precision_loss_in_later_windows(spark):
    events = make_events(
        spark,
        [
            make_payment_row(1, "01 10:00:00", 1e22),
            make_payment_row(2, "20 10:00:00", 3.0),
        ],
    )
    assert column(timeline.add_trailing_features(events, "event"), "sum_7d") == [
        1e22,
        3,
    ]


def test_history_spans_files_when_scope_is_empty(spark):
    events = make_events(spark, [row(1), row(2, "2024-01-01 10:00:07", file_no=2)])
    assert column(timeline.add_gaps(events), "time_diff") == [0, 0]
    features = build_features(events, FrequencyModel.fit({"train": events}), scope=())
    actual = (
        features.sort("event_id")
        .select("time_diff", "mean_time_diff", "num_events")
        .collect()
    )
    assert list(map(tuple, actual)) == [(0, 3.5, 2), (7, 3.5, 2)]


@pytest.mark.parametrize(
    ("values", "flagged"),
    [
        (list("abcdefghijkl"), {"a"}),
        (list("abcdefghij"), set()),
        ([None, *"bcdefghijkl"], set()),
    ],
    ids=["twelve values", "ten values", "rarest is null"],
)
def test_rare_flags(spark, values, flagged):
    train_rows = [
        row(0, mcc_code=value)
        for count, value in enumerate(values, 1)
        for _ in range(count)
    ]
    model = FrequencyModel.fit(
        {"train": prepare(make_raw_log(spark, train_rows))}, MCC_KEY_SETS
    )
    input_df = make_raw_log(
        spark, [row(0, mcc_code=value) for value in [None, "new", "a", "b"]]
    )
    actual = {record.mcc_code: record for record in model.encode(input_df).collect()}
    assert {
        value for value, record in actual.items() if record.mcc_code_is_rare != 0
    } == flagged
    assert [actual[value].mcc_freq for value in (None, "new", "b")] == [None, None, 2]


def test_encoders_fitted_on_empty_data_return_nulls(spark):
    events = attach_labels(
        make_events(spark, [row(1, mcc_code="a")]), make_labels(spark, [])
    )
    encoded = FrequencyModel.fit({"train": events.limit(0)}, MCC_KEY_SETS).encode(
        events
    )
    (actual,) = TargetEncoder.fit(events).encode(encoded).collect()
    assert (actual.mcc_freq, actual.mcc_code_is_rare, actual.mcc_code_te) == (
        None,
        0,
        None,
    )


def test_target_encodings(spark):
    values = ["A", "A", "B", None, "A", "unseen"]
    rows = [
        row(i, f"2024-01-01 10:00:0{i}", mcc_code=value)
        for i, value in enumerate(values)
    ]
    labels = make_labels(
        spark, [(1, i, target) for i, target in enumerate([1, 0, 1, 0, 1])]
    )
    events = attach_labels(make_events(spark, rows), labels)

    mean_encoded = TargetEncoder.fit(events, ["mcc_code"]).encode(events)
    assert column(mean_encoded, "mcc_code_te") == approx(
        [2 / 3, 2 / 3, 1, 0.6, 2 / 3, 0.6]
    )
    expanding = encode_expanding(events.filter("target IS NOT NULL"), ["mcc_code"])
    assert column(expanding, "mcc_code_te") == approx(
        [None, 31 / 51, None, None, 31 / 52]
    )
    leave_customer_out = encode_by_other_customers(events, ["mcc_code"])
    assert column(leave_customer_out, "mcc_code_te") == [None] * 6
    past_only = encode_past_only(events, ["mcc_code"])
    assert column(past_only, "mcc_code_te") == approx(
        [0.6, 31 / 51, 0.6, 0.6, 31 / 52, 0.6]
    )


@pytest.mark.parametrize("scale", [{}, LARGE_SCALE_CONF], ids=["whole", "sliced"])
def test_customer_labels_do_not_leak_into_own_encoding(spark, scale):
    customers = [1] * 40 + [2] * 3 + [3]
    rows = [
        row(i, customer_id=customer, mcc_code="AB"[i % 2])
        for i, customer in enumerate(customers)
    ]
    other_labels = [(2, 40, 1), (2, 41, 0), (2, 42, 0), (3, 43, 0)]
    for own_target in (0, 1):
        labels = make_labels(
            spark, [(1, i, own_target) for i in range(40)] + other_labels
        )
        with settings(spark, scale):
            events = attach_labels(make_events(spark, rows), labels)
            actual = column(
                encode_by_other_customers(events, ["mcc_code"]), "mcc_code_te"
            )
        assert actual[:40] == approx([13.5 / 52, 12.5 / 52] * 20)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_amounts_are_summed_without_affecting_later_windows(spark, ansi):
    amounts = {
        "01 10": 1e33,
        "01 11": -1e300,
        "10 10": 1e20,
        "20 10": 7.0,
        "20 11": 1.0,
    }
    rows = [
        make_payment_row(i, f"{day_hour}:00:00", amounts[day_hour])
        for i, day_hour in enumerate(amounts)
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        events = make_events(spark, rows)
        trailing_sums = column(
            timeline.add_trailing_features(events, "event"), "sum_1d"
        )
        history_sums = column(build_history_features(events, events.limit(0)), "sum_7d")
    assert trailing_sums == approx([1e33, -1e300, 1e20, 7, 8], rel=1e-15)
    assert history_sums == approx([0, 1e33, 0, 0, 7], rel=1e-15)


def test_running_stddev_is_zero_for_equal_large_amounts(spark):
    amount = 999_999_999_999_999.0
    events = make_events(
        spark, [make_payment_row(i, f"01 10:00:{i:02}", amount) for i in range(40)]
    )
    stats = add_customer_stats_to_date(events).filter("num_events > 1")
    assert set(map(tuple, stats.select("mean_amt", "std_amt").collect())) == {
        (amount, 0)
    }


def test_timeline_shuffles_once_when_carry_over_state_cannot_be_broadcast(
    spark, at_scale
):
    rows = [
        make_payment_row(i, f"{1 + i % 9:02} {i % 24:02}:{i // 2:02}:00", 1.0)
        for i in range(100)
    ]
    assert (
        count_shuffles_with_column(
            timeline.add_timeline_features(make_events(spark, rows)), "event_id"
        )
        == 1
    )


def test_sample_is_capped_per_file_in_event_order(spark):
    rows = [
        row(event_id, file_no=file_no)
        for file_no in (1, 2)
        for event_id in (9, 3, 3, 5 * file_no)
    ]
    sample = first_rows_per_file(
        make_raw_log(spark, rows), limit=3, file_keys=["file_no"]
    )
    actual = sorted(
        map(tuple, sample.select("file_no", "row_no", "event_id").collect())
    )
    assert actual == [(1, 1, 3), (1, 2, 3), (1, 3, 5), (2, 1, 3), (2, 2, 3), (2, 3, 9)]


def test_velocity_flags_prunes_columns_and_parses_and_shuffles_once(spark, small_logs):
    plan = physical_plan(velocity_flags(spark, small_logs))
    assert (
        "struct<customer_id:bigint,event_id:bigint,event_dttm:string,file_no:int>"
        in plan
    )
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (1, 1)
