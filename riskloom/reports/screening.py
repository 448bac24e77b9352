"""Univariate feature screening, run before training a classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from riskloom.features.events import HOLDOUT_START, is_before
from riskloom.features.target import (
    TARGET_ENCODED_COLUMNS,
    TargetEncoder,
    encoding_names,
)
from riskloom.operators.lookup import fill_missing_keys
from riskloom.operators.ranking import roc_auc

# Floating-point tolerance: values closer than this are treated as equal.
MIN_DIFFERENCE = 1e-9


def target_correlations(
    labelled_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each feature's class means and Pearson correlation with ``target``, ignoring nulls.

    The correlation is null if the feature or the target is constant.
    """
    numeric_df = labelled_df.selectExpr(
        "target", *(f"double({name}) AS {name}" for name in feature_cols)
    )
    unpivoted_df = numeric_df.unpivot("target", feature_cols, "feature", "value")
    non_constant_expr = f"max(value) - min(value) >= {MIN_DIFFERENCE}"
    pearson_expr = (
        "try_divide(regr_sxy(target, value),"
        " sqrt(regr_sxx(target, value)) * sqrt(regr_syy(target, value)))"
    )
    summary_df = unpivoted_df.groupBy("feature").agg(
        count("value").alias("n_values"),
        expr("avg(value) FILTER (WHERE target = 1) AS mean_fraud"),
        expr("avg(value) FILTER (WHERE target = 0) AS mean_honest"),
        expr(f"if({non_constant_expr}, {pearson_expr}, NULL) AS correlation"),
    )
    has_both_classes = col("mean_fraud").isNotNull() & col("mean_honest").isNotNull()
    summary_df = summary_df.withColumn(
        "correlation", when(has_both_classes, col("correlation"))
    )
    return fill_missing_keys(summary_df, {"feature": feature_cols}).fillna(
        0, ["n_values"]
    )


def encoder_auc(
    labelled_df: DataFrame,
    holdout_start: str = HOLDOUT_START,
    categories: Sequence[str] = TARGET_ENCODED_COLUMNS,
) -> DataFrame:
    """Return the ROC AUC of each target encoding on the fit and holdout periods.

    A large drop from ``fit`` to ``holdout`` indicates that the encoding is overfitting.
    """
    is_fit_period = is_before(holdout_start)
    encoded_df = TargetEncoder.fit(
        labelled_df.filter(is_fit_period), categories
    ).encode(labelled_df)
    period = when(is_fit_period, "fit").otherwise("holdout")
    scores_df = encoded_df.select(period, "target", *encoding_names(categories))
    unpivoted_df = scores_df.toDF("period", "target", *categories).unpivot(
        ["period", "target"], categories, "feature", "score"
    )
    expected_keys = {"feature": categories, "period": ("fit", "holdout")}
    auc_df = fill_missing_keys(
        roc_auc(unpivoted_df, list(expected_keys)), expected_keys
    )
    return auc_df.fillna(0, ["n_fraud", "n_honest"])
