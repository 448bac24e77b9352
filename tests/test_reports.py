"""Report tests for approximation error bounds and behaviour that unordered row comparisons miss."""

from collections import defaultdict

import pytest

from riskloom.definitions import load_sql_definition
from riskloom.features.events import filter_labelled
from riskloom.reports import estimates, queries
from riskloom.reports.screening import encoder_auc, target_correlations
from riskloom.schema import AMOUNT, LOG_SCHEMA
from riskloom.sources.literals import create_local_df
from tests.compare import run_sql
from tests.logs import make_events, make_labels, row
from tests.settings import physical_plan


def collect_values_by_key(data_dir, definition_name, key_cols, value_col):
    """Run a SQL definition and return the values of `value_col` grouped by `key_cols`."""
    groups = defaultdict(list)
    for record in (
        run_sql(load_sql_definition(definition_name), data_dir)
        .select([*key_cols, value_col])
        .to_pylist()
    ):
        groups[tuple(record[key] for key in key_cols)].append(record[value_col])
    return groups


def assert_approx_quantile(estimate, values, quantile):
    rank_tolerance = 0.001 * len(values)
    assert (
        sum(value < estimate for value in values)
        <= quantile * len(values) + rank_tolerance
    )
    assert (
        sum(value <= estimate for value in values)
        >= quantile * len(values) - rank_tolerance
    )


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


@pytest.mark.parametrize(
    "query", [queries.fraud_rate_by_mcc, queries.fraud_rate_by_hour]
)
def test_fraud_rates_are_sorted_descending_with_nulls_first(spark, small_logs, query):
    rates = [r.fraud_rate for r in query(spark, small_logs).collect()]
    assert None in rates
    assert rates == sorted(rates, key=lambda rate: -2 if rate is None else -rate)


def test_class_and_flag_reports_are_sorted(spark, small_logs):
    classes = queries.amount_by_class(spark, small_logs).collect()
    assert [r.target for r in classes] == [None, 0, 1]
    flags = queries.fraud_rate_by_flag(spark, small_logs).collect()
    assert flags == sorted(flags, key=lambda r: (r.flag, -r.fraud_rate))


def test_correlations_are_null_where_undefined(spark):
    rows = [
        (1, 0.1, None, 1.0, 2.0),
        (1, 0.1, None, 2.0, 2.0),
        (0, 0.1, None, None, 4.0),
    ]
    features = ["constant", "absent", "one_class", "opposed"]
    df = create_local_df(
        spark, rows, "target int, " + ", ".join(f"{n} double" for n in features)
    )
    actual = {r.feature: r for r in target_correlations(df, features).collect()}
    assert [actual[name].n_values for name in features] == [3, 0, 2, 3]
    assert [actual[name].correlation for name in features] == pytest.approx(
        [None, None, None, -1]
    )


def test_encoder_auc_is_null_without_training_events(spark):
    events = make_events(spark, [row(i, "2024-05-01 00:00:00") for i in (0, 1)])
    labelled_df = filter_labelled(events, make_labels(spark, [(1, 0, 0), (1, 1, 1)]))
    assert sorted(
        map(tuple, encoder_auc(labelled_df, categories=["pos_cd"]).collect())
    ) == [
        ("pos_cd", "fit", 0, 0, None),
        ("pos_cd", "holdout", 1, 1, None),
    ]


def test_approx_amount_quartiles(spark, medium_logs):
    groups = collect_values_by_key(
        medium_logs, "labelled_train_log", ["target"], AMOUNT
    )
    actual = queries.approx_amount_quantiles(spark, medium_logs).collect()
    assert len(actual) == 9
    for record in actual:
        amounts = [amount for amount in groups[record.target,] if amount is not None]
        assert record.n_amounts == len(amounts) and record.amount in amounts
        assert_approx_quantile(record.amount, amounts, record.percent / 100)


@pytest.mark.parametrize(
    ("query", "source", "value"),
    [
        (queries.approx_gap_median, "events", "time_diff"),
        (queries.approx_session_median, "train_events", "amount"),
    ],
)
def test_approx_medians(spark, mixed_logs, query, source, value):
    result_df = query(spark, mixed_logs)
    groups = collect_values_by_key(mixed_logs, source, result_df.columns[:2], value)
    actual = result_df.collect()
    assert len(actual) == len(groups)
    for *key, count, median in actual:
        assert count == len(groups[tuple(key)])
        assert_approx_quantile(median, groups[tuple(key)], 0.5)


def test_approx_distinct_profile(spark, mixed_logs):
    actual = queries.approx_distinct_profile(spark, mixed_logs).collect()
    logs = run_sql(load_sql_definition("raw_logs"), mixed_logs).to_pylist()
    assert len(actual) == 4 * len(LOG_SCHEMA)
    for split, name, n_non_null, n_distinct in actual:
        values = [r[name] for r in logs if r["split"] == split and r[name] is not None]
        assert (n_non_null, n_distinct) == (len(values), approx_count(len(set(values))))


def test_approx_customers_per_category(spark, mixed_logs):
    key_cols = ["column_name", "value", "split"]
    groups = collect_values_by_key(
        mixed_logs, "category_values", key_cols, "customer_id"
    )
    customers = defaultdict(list)
    for (name, value, split), ids in groups.items():
        if split != "test":
            customers[name, value] += ids
    actual = queries.approx_customers_per_category(spark, mixed_logs).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in actual} == {
        key: (len(ids), approx_count(len(set(ids)))) for key, ids in customers.items()
    }


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr("id", "double(id) AS amount")
    result_df = df.agg(
        estimates.approx_distinct("amount"), estimates.approx_median(df.id)
    )
    assert tuple(result_df.first()) == (
        approx_count(300_000),
        pytest.approx(150_000, abs=300),
    )


def test_hot_keys_match_exact_keys_with_at_least_one_percent_of_rows(spark, mixed_logs):
    expected_sql = f"""
        SELECT column_name, id, count(*) AS n_rows
        FROM ({load_sql_definition("raw_logs")})
        UNPIVOT INCLUDE NULLS (id FOR column_name IN (customer_id, session_id))
        GROUP BY column_name, id
        QUALIFY 100 * n_rows >= sum(n_rows) OVER (PARTITION BY column_name)
    """
    expected = {
        tuple(r.values()) for r in run_sql(expected_sql, mixed_logs).to_pylist()
    }
    assert (
        set(map(tuple, queries.approx_hot_keys(spark, mixed_logs).collect()))
        == expected
    )


def test_correlation_is_null_when_values_differ_only_by_rounding_error(spark):
    rows = [(0, 1.0, 1.0), (1, 1 + 1e-12, 1 + 1e-6)] * 2
    df = create_local_df(spark, rows, "target int, blurred double, apart double")
    actual = dict(
        target_correlations(df, df.columns[1:])["feature", "correlation"].collect()
    )
    assert actual == {"blurred": None, "apart": pytest.approx(1)}


def test_table_profile_plan_has_no_joins(spark, small_logs):
    assert "Join" not in physical_plan(queries.table_profile(spark, small_logs))
