"""Tests that training sets are prepared once and large ones are not cached concurrently."""

import time
from unittest.mock import patch

from riskloom.features.assembly import LABEL_FREE_FEATURES
from riskloom.features.target import TARGET_ENCODED_COLUMNS
from riskloom.models import classifier, validation
from riskloom.models.classifier import ForestSettings
from riskloom.models.vectors import training_set, with_feature_vector
from riskloom.session import TASK_ROWS, map_concurrently
from riskloom.sources.scratch import materialize
from tests.settings import settings


def test_holdout_reuses_training_set_of_matching_fold(spark):
    events_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS customer_id",
        "id AS event_id",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(int(id % 90)) AS event_dttm",
        "int(id % 7 < 2) AS target",
        *(f"id % 5 AS {name}" for name in TARGET_ENCODED_COLUMNS),
        *(f"id % {i + 2} AS {name}" for i, name in enumerate(LABEL_FREE_FEATURES)),
    )
    labelled_df = materialize(events_df, "events").rows
    candidates = [ForestSettings(2, 1)]
    folds = ["2024-05"]
    final_settings = ForestSettings(3, 2)
    with patch.object(
        classifier, "training_set", wraps=training_set
    ) as training_set_spy:
        tuning_df, holdout_df = validation.tune_and_score_holdout(
            labelled_df, candidates, folds, final_settings
        )
    assert training_set_spy.call_count == 1
    assert (
        tuning_df.collect()
        == validation.cross_validate(labelled_df, candidates, folds).collect()
    )
    expected_df = validation.score_holdout(labelled_df, settings=final_settings)
    assert sorted(holdout_df.collect()) == sorted(expected_df.collect())


def test_large_training_sets_are_not_cached_concurrently(spark):
    cached_sizes = set()
    n_cores = spark.sparkContext.defaultParallelism

    def count_other_cached_sets(n_rows):
        with training_set(with_feature_vector(spark.range(n_rows), ["id"])):
            cached_sizes.add(n_rows)
            time.sleep(1)
            cached_sizes.remove(n_rows)
            return len(cached_sizes)

    with settings(spark, {TASK_ROWS: 1}):
        assert not any(
            map_concurrently(
                spark, count_other_cached_sets, [n_cores, n_cores + 1]
            ).values()
        )
