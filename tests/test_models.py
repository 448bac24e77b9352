"""Model tests that check holdout performance or compare against a NumPy reference solution."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riskloom.definitions import load_sql_definition
from riskloom.features.assembly import FEATURES
from riskloom.features.events import HOLDOUT_START, is_before, filter_labelled, prepare
from riskloom.features.inputs import read_events
from riskloom.models import queries
from riskloom.models.anomalies import score_anomalies
from riskloom.models.classifier import ForestSettings, FraudClassifier
from riskloom.models.logistic import PENALTY, TERMS, fit_logistic
from riskloom.models.segments import segment_customers
from riskloom.models.validation import (
    cross_validate,
    score_holdout,
    compute_review_metrics,
)
from riskloom.plans.training_tables import read_labelled_features
from riskloom.schema import AMOUNT
from riskloom.sources.literals import create_local_df
from riskloom.sources.logs import read_labels
from riskloom.sources.store import Store
from tests.compare import run_sql
from tests.logs import make_raw_log, row


def auc(scores: pd.DataFrame) -> float:
    positives, negatives = (
        scores.score[scores.target == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture(scope="module")
def labelled(spark, medium_logs):
    return read_labelled_features(spark, medium_logs)


@pytest.fixture
def toy_matrix(spark):
    return spark.range(200).selectExpr(
        "id AS customer_id",
        "id AS event_id",
        "if(id < 60, NULL, 0) AS signal",
        "hash(id) AS noise",
        "int(id < 60) AS target",
    )


def test_holdout_scores_rank_fraud_without_label_leakage(labelled):
    scores = score_holdout(labelled).sort("event_id").toPandas()
    assert auc(scores) > 0.8
    assert scores.score.between(0, 1).all() and scores.event_id.is_unique

    target = col("target")
    flipped_target = when(is_before(HOLDOUT_START), target).otherwise(1 - target)
    rescored_df = score_holdout(
        labelled.withColumn("target", flipped_target).repartition(3)
    )
    assert rescored_df.sort("event_id").toPandas().score.equals(scores.score)


def test_review_metrics_are_computed_on_top_ranked_events(spark, at_scale):
    rows = [(1, i, int(i % 3 == 0), (i * 7 % 20) / 20) for i in range(101)]
    schema = "customer_id bigint, event_id bigint, target int, score double"
    actual = (
        compute_review_metrics(create_local_df(spark, rows, schema), [1, 50, 100])
        .sort("percent")
        .collect()
    )
    ranked_rows = sorted(rows, key=lambda r: (-r[3], r[1]))
    assert [r.n_reviewed for r in actual] == [2, 51, 101]
    for metrics in actual:
        top_k = ranked_rows[: metrics.n_reviewed]
        hits = sum(target for _, _, target, _ in top_k)
        assert metrics.threshold == top_k[-1][3]
        assert (metrics.precision, metrics.recall) == (hits / len(top_k), hits / 34)


def test_larger_alert_budget_lowers_threshold_and_increases_recall(spark, small_logs):
    budgets = (
        queries.alert_thresholds(spark, small_logs).toPandas().sort_values("percent")
    )
    assert len(budgets) == 6
    assert (
        budgets.threshold.is_monotonic_decreasing
        and budgets.recall.is_monotonic_increasing
    )


def test_cross_validation_selects_candidate_with_best_mean_auc(labelled):
    candidates = [
        ForestSettings(n_trees=1, max_depth=1),
        ForestSettings(n_trees=20, max_depth=5),
    ]
    folds = ["2023-06", "2024-04", "2024-09"]
    results = cross_validate(labelled, candidates, folds).toPandas()
    months = labelled.select("event_dttm").toPandas().event_dttm.dt.strftime("%Y-%m")
    for result in results.itertuples():
        expected_sizes = ((months < result.fold).sum(), (months == result.fold).sum())
        assert (result.n_train, result.n_valid) == expected_sizes
        assert np.isnan(result.auc) == (result.fold != "2024-04")
        assert result.chosen == (result.candidate == 2)
    assert len(results) == 6 and results.auc.max() > 0.75


def test_tuning_saves_hyperparameters_with_results(spark, small_logs, tmp_path):
    results = queries.tune_fraud_model(spark, small_logs, str(tmp_path)).toPandas()
    saved_results = Store(spark, str(tmp_path)).read("results").toPandas()
    assert len(results) == 9 and results.chosen.sum() == 3
    assert saved_results.groupby("candidate").max_depth.first().tolist() == [4, 6, 8]


def test_saved_model_scores_every_event(spark, mixed_logs, tmp_path):
    scores = queries.score_test_events(spark, mixed_logs, str(tmp_path)).toPandas()
    event_keys = run_sql(
        f"SELECT DISTINCT split, customer_id, event_id FROM ({load_sql_definition('matrices')})",
        mixed_logs,
    ).to_pandas()
    assert len(scores) == len(event_keys) == len(scores.merge(event_keys))
    assert scores.score.between(0, 1).all()
    assert (scores.target.isna() == (scores.split == "test")).all()
    assert auc(scores) > 0.8
    assert Store(spark, str(tmp_path)).names == ["model", "test_scores"]


def test_classifier_distinguishes_null_from_zero_after_save_and_load(
    toy_matrix, tmp_path
):
    features = ["noise", "signal"]
    classifier = FraudClassifier.fit(toy_matrix, ForestSettings(10, 3), features)
    assert list(classifier.importances()) == ["signal", "noise"]
    classifier.save(str(tmp_path / "model"))
    scores = (
        FraudClassifier.load(str(tmp_path / "model"), features)
        .score(toy_matrix)
        .toPandas()
    )
    assert auc(scores) == 1
    assert scores.score.tolist() == pytest.approx(
        classifier.score(toy_matrix).toPandas().score
    )


def test_fit_handles_single_class_and_rejects_empty_input(toy_matrix):
    negatives_df = toy_matrix.where("target = 0")
    classifier = FraudClassifier.fit(negatives_df, ForestSettings(2, 2), ["noise"])
    assert classifier.score(toy_matrix).agg(F.max("score")).first()[0] == 0
    assert fit_logistic(negatives_df, ["noise"]) == {"intercept": -20, "noise": 0}
    with pytest.raises(ValueError, match="no rows"):
        FraudClassifier.fit(toy_matrix.limit(0), features=["noise"])


def test_importances_cover_all_features(spark, small_logs):
    ranked = (
        queries.feature_importance(spark, small_logs).toPandas().sort_values("rank")
    )
    assert sorted(ranked.feature) == sorted(FEATURES)
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )


def test_logistic_coefficients_minimize_regularized_log_loss(spark, medium_logs):
    matrix = run_sql(load_sql_definition("train_matrix"), medium_logs).to_pandas()
    inputs = matrix[list(TERMS)].fillna(0).assign(intercept=1).astype(float)
    x, y = inputs.to_numpy(), matrix.target.to_numpy()
    penalties = np.array([PENALTY] * len(TERMS) + [0])

    def objective(weights):
        return (
            np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))
            + penalties @ weights**2
        )

    optimum = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ optimum))
        gradient = x.T @ (p - y) / len(y) + 2 * penalties * optimum
        optimum -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + np.diag(2 * penalties), gradient
        )

    fitted = dict(queries.fraud_logistic_model(spark, medium_logs).collect())
    assert (
        objective(np.array([fitted[name] for name in inputs])) - objective(optimum)
        < 1e-5
    )


def test_customer_segments_form_compact_clusters(spark, medium_logs):
    features_sql = f"""
        SELECT customer_id, count(*) AS num_events, ln(1 + count(*)) AS activity,
               ln(1 + avg(abs(coalesce({AMOUNT}, 0)))) AS amounts,
               count(session_id) / count(*) AS online
        FROM txn_train GROUP BY customer_id
    """
    expected = run_sql(features_sql, medium_logs).to_pandas()
    customers = expected.merge(queries.customer_segments(spark, medium_logs).toPandas())
    points = customers[["activity", "amounts", "online"]]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert len(customers) == len(expected) and list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.activity.is_monotonic_increasing
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.99
    assert (
        distances[customers.index, customers.segment].sum()
        < (points**2).sum().sum() / 2
    )


def test_identical_customers_share_a_segment(spark):
    log_df = make_raw_log(
        spark, [row(1, customer_id=customer_id) for customer_id in (1, 2, 3)]
    )
    assert [r.segment for r in segment_customers(log_df).collect()] == [0, 0, 0]


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_logs):
    events = read_events(spark, medium_logs)
    is_history = is_before(HOLDOUT_START)
    scores = score_anomalies(events.where(~is_history), events.where(is_history))
    assert (
        auc(filter_labelled(scores, read_labels(spark, medium_logs)).toPandas()) > 0.65
    )


def test_anomaly_scores_use_per_customer_history(spark, at_scale):
    def make_payment(event_id, customer_id, currency):
        return row(event_id, customer_id=customer_id, currency_iso_cd=currency)

    history = [make_payment(0, 1, 311), make_payment(0, 2, 840)] * 200
    events = [
        make_payment(1, 1, 311),
        make_payment(2, 1, 840),
        make_payment(2, 1, 840),
        make_payment(3, 1, 999),
    ]
    events.append(make_payment(4, 3, 840))
    ranked = score_anomalies(
        *(prepare(make_raw_log(spark, rows)) for rows in (events, history))
    )
    actual = ranked.sort("rank").collect()
    assert [(r.rank, r.event_id) for r in actual] == [(1, 3), (2, 2), (3, 4), (4, 1)]
    assert actual[0].main_reason == "currency"


def test_every_test_event_has_anomaly_rank(spark, odd_logs):
    ranked = (
        queries.event_anomaly_scores(spark, odd_logs).toPandas().sort_values("rank")
    )
    event_keys = run_sql(
        "SELECT DISTINCT customer_id, event_id FROM txn_test", odd_logs
    )
    assert ranked["rank"].tolist() == list(range(1, event_keys.num_rows + 1))
    assert ranked.score.is_monotonic_decreasing
