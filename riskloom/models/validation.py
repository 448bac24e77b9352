"""Out-of-time validation: train on earlier events and evaluate on later ones, as in production.

The inputs are labelled events with the 75 label-independent features. Target encodings are fitted
here on the training period only, so validation labels cannot leak into the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, struct, when

from riskloom.features.events import HOLDOUT_START, is_before
from riskloom.features.target import SMOOTHING, TargetEncoder
from riskloom.models.classifier import (
    ForestSettings,
    FraudClassifier,
    max_score_per_event,
    score_with_classifiers,
)
from riskloom.operators.ranking import roc_auc
from riskloom.operators.running import (
    ROWS_THROUGH_CURRENT,
    UNBOUNDED_FRAME,
    SlicedWindow,
    Sum,
)
from riskloom.schema import EVENT_KEY, EVENT_TIME
from riskloom.session import map_concurrently, run_once
from riskloom.sources.literals import create_local_df
from riskloom.sources.scratch import materialize

REVIEW_PERCENTS = (1, 2, 5, 10, 20, 50)

FOLDS = ("2024-03", "2024-04", "2024-05")
CANDIDATES = (
    ForestSettings(n_trees=30, max_depth=4, min_leaf_rows=20),
    ForestSettings(n_trees=30, max_depth=6, min_leaf_rows=10),
    ForestSettings(n_trees=30, max_depth=8, min_leaf_rows=5),
)

_CV_RESULTS_SCHEMA = (
    "candidate int, fold string, n_train bigint, n_valid bigint, auc double, chosen boolean,"
    " n_trees int, max_depth int, min_leaf_rows int"
)


class FittedFold(NamedTuple):
    """All labelled events, with encodings and classifiers fitted on those before a cutoff date."""

    encoded: DataFrame
    classifiers: dict[ForestSettings, FraudClassifier]

    @classmethod
    def before(
        cls, labelled: DataFrame, cutoff: str, settings: Sequence[ForestSettings]
    ) -> FittedFold:
        encoded = TargetEncoder.fit(labelled.filter(is_before(cutoff))).encode(
            labelled, SMOOTHING
        )
        classifiers = FraudClassifier.fit_each(
            encoded.filter(is_before(cutoff)), settings
        )
        return cls(encoded, dict(zip(settings, classifiers)))

    def scores_from(self, cutoff: str, settings: ForestSettings) -> DataFrame:
        return max_score_per_event(
            self.classifiers[settings].score(self.encoded.filter(~is_before(cutoff)))
        )


def score_holdout(
    labelled: DataFrame,
    cutoff: str = HOLDOUT_START,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on events before ``cutoff`` and score each event on or after that date."""
    return FittedFold.before(labelled, cutoff, [settings]).scores_from(cutoff, settings)


def tune_and_score_holdout(
    labelled: DataFrame,
    candidates: Sequence[ForestSettings] = CANDIDATES,
    folds: Sequence[str] = FOLDS,
    settings: ForestSettings = ForestSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`cross_validate` and :func:`score_holdout`.

    A fold with the same cutoff as the holdout shares its training data, which is prepared once.
    """
    get_holdout_fold = run_once(
        lambda: FittedFold.before(labelled, HOLDOUT_START, [*candidates, settings])
    )

    def fit_fold(cutoff: str) -> FittedFold:
        return (
            get_holdout_fold()
            if cutoff == HOLDOUT_START
            else FittedFold.before(labelled, cutoff, candidates)
        )

    cv_results = _cross_validate(labelled, candidates, folds, fit_fold)
    return cv_results, get_holdout_fold().scores_from(HOLDOUT_START, settings)


def compute_review_metrics(
    scored: DataFrame, percents: Sequence[int] = REVIEW_PERCENTS
) -> DataFrame:
    """Compute precision and recall when reviewing the top ``percent`` of events by score.

    The review count is rounded up. ``threshold`` is the lowest reviewed score, and ties are broken
    by event key.
    """
    scores = materialize(scored.select(*EVENT_KEY, "target", "score"), "scores").rows
    ranked = SlicedWindow.over(scores, (), -col("score"), EVENT_KEY).with_running(
        {
            "n_reviewed": Sum(lit(1), ROWS_THROUGH_CURRENT),
            "n_found": Sum(col("target"), ROWS_THROUGH_CURRENT),
            "n_all": Sum(lit(1), UNBOUNDED_FRAME),
            "n_fraud": Sum(col("target"), UNBOUNDED_FRAME),
        }
    )
    budgets = ranked.rows.withColumn("percent", explode(lit(list(percents))))
    return budgets.filter("n_reviewed = (n_all * percent + 99) div 100").selectExpr(
        "percent",
        "score AS threshold",
        "n_reviewed",
        "n_found",
        "n_found / n_reviewed AS precision",
        "try_divide(n_found, n_fraud) AS recall",
    )


def cross_validate(
    labelled: DataFrame,
    candidates: Sequence[ForestSettings] = CANDIDATES,
    folds: Sequence[str] = FOLDS,
) -> DataFrame:
    """Evaluate each candidate on each monthly fold, training on all earlier events.

    Returns one row per candidate (numbered from 1) and fold, with the candidate's settings.
    ``auc`` is null if the training or validation set is missing a class. ``chosen`` flags the
    candidate with the highest mean ``auc``.
    """
    fit_fold = partial(FittedFold.before, labelled, settings=candidates)
    return _cross_validate(labelled, candidates, folds, fit_fold)


def _cross_validate(
    labelled: DataFrame,
    candidates: Sequence[ForestSettings],
    folds: Sequence[str],
    fit_fold: Callable[[str], FittedFold],
) -> DataFrame:
    spark = labelled.sparkSession
    candidates_by_id = dict(enumerate(candidates, start=1))
    stats = labelled.agg(*map(_fold_stats, folds)).first()
    trainable_folds = [fold for fold in folds if stats[fold].has_both_classes]

    def score_fold(fold: str) -> DataFrame:
        encoded, classifiers_by_settings = fit_fold(f"{fold}-01")
        classifiers = [classifiers_by_settings[candidate] for candidate in candidates]
        scored = score_with_classifiers(classifiers, encoded.filter(_in_month(fold)))
        return scored.selectExpr(
            "place + 1 AS candidate", f"'{fold}' AS fold", "target", "score"
        )

    aucs = {}
    if fold_scores := map_concurrently(spark, score_fold, trainable_folds):
        results = roc_auc(
            reduce(DataFrame.union, fold_scores.values()), ["candidate", "fold"]
        )
        aucs = {
            (row.candidate, row.fold): row.auc for row in results.dropna().collect()
        }

    # All candidates have an AUC for the same folds, so the highest sum is also the highest mean.
    best_id = max(
        candidates_by_id,
        key=lambda candidate_id: sum(
            aucs.get((candidate_id, fold), 0) for fold in folds
        ),
    )
    rows = [
        (
            candidate_id,
            fold,
            stats[fold].n_train,
            stats[fold].n_valid,
            aucs.get((candidate_id, fold)),
        )
        + (candidate_id == best_id, *astuple(candidates_by_id[candidate_id]))
        for candidate_id, fold in product(candidates_by_id, folds)
    ]
    return create_local_df(spark, rows, _CV_RESULTS_SCHEMA)


def _in_month(month: str) -> Column:
    return col(EVENT_TIME).cast("string").startswith(month)


def _fold_stats(fold: str) -> Column:
    train_target = when(is_before(f"{fold}-01"), col("target"))
    return struct(
        count(train_target).alias("n_train"),
        count_if(_in_month(fold)).alias("n_valid"),
        (F.min(train_target) < F.max(train_target)).alias("has_both_classes"),
    ).alias(fold)
