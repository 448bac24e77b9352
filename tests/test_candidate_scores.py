"""Tests for scoring one DataFrame with multiple classifiers."""

from riskloom.models.classifier import (
    ForestSettings,
    FraudClassifier,
    score_with_classifiers,
)
from tests.settings import physical_plan


def test_multi_model_scoring_uses_one_scan_and_matches_individual_scores(spark):
    df = spark.range(200).selectExpr(
        "id AS customer_id",
        "id AS event_id",
        "nullif(id % 9, 0) AS x",
        "int(id % 3 = 0) AS target",
    )
    forests = FraudClassifier.fit_each(
        df, [ForestSettings(1, 1), ForestSettings(3, 3)], ["x"]
    )
    scored = score_with_classifiers(forests, df).select("place", "event_id", "score")
    assert physical_plan(scored).count("Range (") == 1
    assert sorted(map(tuple, scored.collect())) == [
        (model_index, row.event_id, row.score)
        for model_index, forest in enumerate(forests)
        for row in forest.score(df).collect()
    ]
