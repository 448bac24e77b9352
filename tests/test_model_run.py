"""Tests for running models and feature screening on the output of a finished feature run."""

import shutil
from pathlib import Path

import pytest

from riskloom.catalog import QUERIES
from riskloom.models.model_run import REPORTS, read_report_metrics, run_models
from riskloom.plans.queries import full_feature_run
from riskloom.schema import EVENT_KEY
from riskloom.session import run_concurrently
from riskloom.sources.logs import read_log
from riskloom.sources.store import Store
from tests.compare import TABLES, assert_matches_definition, assert_same_rows
from tests.faults import get_file_mtimes
from tests.settings import settings


@pytest.fixture(scope="module")
def run_dir(spark, medium_logs, tmp_path_factory):
    """Return the directory of a finished feature run whose input tables have been deleted."""
    input_dir = tmp_path_factory.mktemp("inputs")
    output_dir = tmp_path_factory.mktemp("run")
    input_paths = [
        shutil.copy(f"{medium_logs}/{table}.parquet", input_dir) for table in TABLES
    ]
    full_feature_run(spark, str(input_dir), str(output_dir))
    for path in input_paths:
        Path(path).unlink()
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, run_dir):
    mtimes_before = get_file_mtimes(Path(run_dir))
    store = run_models(spark, run_dir)
    assert mtimes_before.items() <= get_file_mtimes(Path(run_dir)).items()
    return store


def test_rejects_unfinished_feature_run(spark, tmp_path):
    with pytest.raises(
        LookupError, match="prepared, frequency/mcc_freq, .*matrix/test"
    ):
        run_models(spark, str(tmp_path))


def test_every_report_row_has_one_metric(results):
    metrics = read_report_metrics(results).toPandas()
    assert results.names == sorted([*REPORTS, "model"])
    assert dict(metrics.report.value_counts()) == {
        n: results.read(n).count() for n in REPORTS
    }
    assert not metrics.duplicated(["report", "key1", "key2", "key3"]).any()


def test_selected_model_meets_auc_threshold(results):
    assert (
        results.read("tune_fraud_model").where("chosen").toPandas().auc.mean() >= 0.72
    )


def test_voip_or_rdp_events_score_higher_in_test_split(spark, medium_logs, results):
    is_risky = "phone_voip_call_state <=> 1 OR web_rdp_connection <=> 1 AS is_risky"
    signals = read_log(spark, medium_logs, "test").selectExpr(*EVENT_KEY, is_risky)
    scores = results.read("score_test_events").where("split = 'test'")
    means = dict(
        scores.join(signals, list(EVENT_KEY)).groupBy("is_risky").avg("score").collect()
    )
    assert means[True] > 1.2 * means[False]


def test_important_features_have_higher_target_correlation(results):
    correlations = results.read("feature_target_correlation")
    ranked = results.read("feature_importance").join(correlations, "feature").toPandas()
    abs_corr = ranked.correlation.abs().fillna(0)
    assert (
        abs_corr[ranked["rank"] <= 10].mean() > 2 * abs_corr[ranked["rank"] > 40].mean()
    )


def test_feature_with_target_leakage_ranks_first(spark, run_dir, tmp_path):
    shutil.copytree(run_dir, tmp_path / "run")
    matrix_store = Store(spark, f"{tmp_path}/run/matrix")
    train_df = matrix_store.read("train")
    matrix_store.save({"train": train_df.withColumn("weekday", train_df["target"])})
    assert QUERIES["feature_importance"](spark, f"{tmp_path}/run").first()[:2] == (
        1,
        "weekday",
    )


@pytest.mark.parametrize("name", ["feature_target_correlation", "feature_drift"])
def test_reports_from_run_dir_match_sql_definition(spark, medium_logs, run_dir, name):
    assert_matches_definition(QUERIES[name](spark, run_dir), name, medium_logs)


@pytest.mark.parametrize("name", ["fraud_holdout_scores", "feature_importance"])
def test_model_results_from_logs_and_run_dir_match(
    spark, medium_logs, run_dir, results, name
):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        for actual in run_concurrently(
            spark,
            lambda: QUERIES[name](spark, run_dir).toArrow(),
            lambda: QUERIES[name](spark, medium_logs).toArrow(),
        ):
            assert_same_rows(actual, results.read(name).toArrow())


def test_model_is_independent_of_test_split(spark, run_dir, results, tmp_path):
    shutil.copytree(run_dir, tmp_path / "run")
    matrix_store = Store(spark, f"{tmp_path}/run/matrix")
    matrix_store.save({"test": matrix_store.read("test").where("event_id % 7 = 0")})
    actual = QUERIES["score_test_events"](spark, f"{tmp_path}/run")
    expected = results.read("score_test_events").where(
        "split = 'train' OR event_id % 7 = 0"
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())
