"""A random forest that predicts fraud from the columns of a feature table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from riskloom.features.assembly import FEATURES
from riskloom.models.vectors import SEED, WEIGHT_COL, training_set, with_feature_vector
from riskloom.schema import EVENT_KEY

# Sentinel for null features. It is below every real value, so trees can split nulls from the rest.
_MISSING = -1e30

# Declaring both classes avoids a pass over the data and keeps the model binary if one is absent.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    All trees are trained together, one level per pass over the data, so depth drives the cost.
    """

    n_trees: int = 50
    max_depth: int = 8
    min_leaf_rows: int = 5

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=SEED,
            weightCol=WEIGHT_COL,
        )


@dataclass(frozen=True)
class FraudClassifier:
    forest: RandomForestClassificationModel
    features: Sequence[str] = FEATURES

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        settings: ForestSettings = ForestSettings(),
        features: Sequence[str] = FEATURES,
    ) -> FraudClassifier:
        """Train a model to predict ``target`` from ``features``. Id columns only identify rows."""
        return cls.fit_each(labelled_df, [settings], features)[0]

    @classmethod
    def fit_each(
        cls,
        labelled_df: DataFrame,
        param_grid: Sequence[ForestSettings],
        features: Sequence[str] = FEATURES,
    ) -> list[FraudClassifier]:
        """Train one classifier per entry in ``param_grid``, reusing the same training set."""
        label = col("target").cast("double").alias("label", metadata=_BINARY_LABEL)
        vectors = with_feature_vector(labelled_df, features, _MISSING).select(
            *EVENT_KEY, "features", label
        )
        with training_set(vectors) as train_df:
            return [
                cls(settings.estimator().fit(train_df), features)
                for settings in param_grid
            ]

    @classmethod
    def load(cls, path: str, features: Sequence[str] = FEATURES) -> FraudClassifier:
        return cls(RandomForestClassificationModel.load(path), features)

    def save(self, path: str) -> None:
        self.forest.save(path)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of fraud. It is never null."""
        predictions = self.forest.transform(
            with_feature_vector(rows, self.features, _MISSING)
        )
        scored_df = predictions.withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
        return scored_df.drop("features", "rawPrediction", "probability", "prediction")

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances in descending order."""
        feature_importances = zip(
            self.features, self.forest.featureImportances.toArray().tolist()
        )
        return dict(sorted(feature_importances, key=lambda entry: -entry[1]))


def score_with_classifiers(
    classifiers: Sequence[FraudClassifier], rows: DataFrame
) -> DataFrame:
    """Return each row once per classifier, with ``place`` (0-based classifier index) and ``score``.

    All classifiers must use the same features. The input is read and vectorized only once.
    """
    scored_df = with_feature_vector(rows, classifiers[0].features, _MISSING)
    score_cols = []
    for index, classifier in enumerate(classifiers):
        predictions = classifier.forest.transform(scored_df).drop(
            "rawPrediction", "prediction"
        )
        scored_df = predictions.withColumnRenamed(
            "probability", f"_probability_{index}"
        )
        score_cols.append(vector_to_array(col(f"_probability_{index}"))[1])
    return scored_df.select(
        *rows.columns, posexplode(array(*score_cols)).alias("place", "score")
    )


def max_score_per_event(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Return the maximum score per ``keys`` and event, as duplicates may have different scores."""
    return scored_df.groupBy(*keys, *EVENT_KEY, "target").agg(
        F.max("score").alias("score")
    )
