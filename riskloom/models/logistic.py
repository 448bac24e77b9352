"""A small logistic regression fraud model with interpretable coefficients."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from riskloom.features.events import filter_labelled
from riskloom.features.rowwise import DEVICE_FLAGS, add_row_features
from riskloom.features.target import TARGET_ENCODED_COLUMNS, encoding_names
from riskloom.features.timeline import SPEED_FLAGS, add_gaps, add_speed_flags
from riskloom.models.vectors import WEIGHT_COL, training_set, with_feature_vector
from riskloom.plans.training_tables import add_in_sample_encodings
from riskloom.schema import EVENT_KEY
from riskloom.sources.scratch import materialize

_EVENT_TERMS = ("log_amt", *SPEED_FLAGS, *DEVICE_FLAGS)
TERMS = (*_EVENT_TERMS, *encoding_names())

# L2 regularization strength: loss = mean log loss + PENALTY * sum of squared coefficients.
PENALTY = 0.0005

# With only one class the optimal intercept is infinite; this cap is within 1e-8 of the best loss.
_MAX_LOG_ODDS = 20.0


def build_logistic_inputs(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled events with only the training table features listed in ``TERMS``."""
    labelled_df = filter_labelled(
        add_row_features(add_speed_flags(add_gaps(events))), labels
    )
    projected_df = labelled_df.select(
        *EVENT_KEY, "target", *_EVENT_TERMS, *TARGET_ENCODED_COLUMNS
    )
    return add_in_sample_encodings(materialize(projected_df, "labelled").rows)


def fit_logistic(
    labelled_df: DataFrame, terms: Sequence[str] = TERMS, penalty: float = PENALTY
) -> dict[str, float]:
    """Fit a logistic regression and return the ``intercept`` and each term's coefficient.

    Nulls are treated as 0, and features are not standardized.
    """
    # MLlib scales its L2 term by 1/2, so double the penalty to compensate.
    estimator = LogisticRegression(
        labelCol="target",
        weightCol=WEIGHT_COL,
        regParam=2 * penalty,
        standardization=False,
    )
    vectors = with_feature_vector(labelled_df, terms).select(
        *EVENT_KEY, "features", "target"
    )
    with training_set(vectors) as train_df:
        model = estimator.fit(train_df)
    intercept = model.intercept
    if math.isinf(intercept):
        intercept = math.copysign(_MAX_LOG_ODDS, intercept)
    return {
        "intercept": intercept,
        **dict(zip(terms, model.coefficients.toArray().tolist())),
    }
