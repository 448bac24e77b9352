"""Text quality classifier: a linear SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is
scaled by its log-count ratio between the two classes, and a linear model with hinge loss is fitted
to the L2-normalised vectors by dual coordinate descent (Hsieh et al., 2008). Training uses a
bounded sample of labelled rows; scoring reads the full text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    sizes_to_parent_indices,
    sorted_distinct,
    window_hashes,
)
from riskloom.llm.corpus import DOCUMENT_KEY, doc_id, document_key, text_or_empty
from riskloom.llm.words import PUNCTUATION, tokenize
from riskloom.llm.workers import map_texts
from riskloom.operators.lookup import left_join
from riskloom.sources.literals import create_local_df
from riskloom.sources.scratch import materialize, scratch_scope

DEFAULT_QUALITY_THRESHOLD = 0.3

_FEATURE_BITS = 20
_N_FEATURES = 1 << _FEATURE_BITS
_WORD_WIDTHS = (1, 2)
_SHAPE_WIDTHS = (1, 2, 3)
_CALIBRATION_FOLDS = 3


class QualityModel(NamedTuple):
    """Per-feature log-count ratios and SVM weights, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        text_indices = sizes_to_parent_indices(sizes)
        scaled = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, scaled * scaled, len(sizes)))
        dot_products = np.bincount(
            text_indices, scaled * self.weights[features], len(sizes)
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(*ngram_features(texts)) + self.shift)


def ngram_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, concatenated, and the feature count per text.

    A token's shape encodes its kind, its case and whether it repeats the previous token. Each
    distinct punctuation token has its own shape.
    """
    tokens = tokenize(texts, punctuation=True)
    text_indices = sizes_to_parent_indices(tokens.sizes)
    shapes = (tokens.kinds * 8 + tokens.cases * 2).astype(np.uint64)
    shapes[1:] += (tokens.hashes[1:] == tokens.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    shapes = np.where(
        tokens.kinds == PUNCTUATION, ~tokens.hashes, shapes * GOLDEN_GAMMA
    )
    n_remaining = np.cumsum(tokens.sizes)[text_indices] - np.arange(len(text_indices))
    packed_pairs = []
    for values, widths in ((tokens.hashes, _WORD_WIDTHS), (shapes, _SHAPE_WIDTHS)):
        for width in widths:
            features = (window_hashes(values, width) >> 64 - _FEATURE_BITS).view(
                np.int64
            )
            packed_pairs.append(
                (text_indices << _FEATURE_BITS | features)[n_remaining >= width]
            )
    distinct_pairs = sorted_distinct(np.concatenate(packed_pairs))
    sizes = np.bincount(distinct_pairs >> _FEATURE_BITS, minlength=len(texts))
    return (distinct_pairs & _N_FEATURES - 1).astype(np.int32), sizes


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 10_000,
    max_bytes: int = 32 * 1024 * 1024,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier on the 0/1 column ``label_col`` of ``labels``, joined on ``doc_id``.

    The training sample is the first ``max_rows`` labelled documents in hash order, or fewer if
    their text exceeds ``max_bytes``. ``cost`` is the SVM's C: the weight of the hinge loss relative
    to the regularisation term.

    Null ids and null labels are ignored, duplicate documents count once, and conflicting labels are
    resolved by majority vote, with ties going to 1. Unless both classes are present, every text
    gets the same score: the smoothed positive rate, which is 0.5 if there are no labels.
    """
    with scratch_scope(documents.sparkSession):
        sample = _collect_labelled_sample(
            documents, labels, label_col, max_rows, max_bytes
        )
    order = np.lexsort([sample[key].to_numpy() for key in DOCUMENT_KEY])
    examples = [sample["features"][row].values.to_numpy() for row in order]
    signs = np.where(sample["is_good"].to_numpy()[order], 1.0, -1.0)
    folds = np.arange(len(signs)) % _CALIBRATION_FOLDS
    out_of_fold_margins = np.zeros(len(signs))
    if len(set(signs)) == 2:
        for fold in set(folds):
            train_rows, test_rows = np.flatnonzero(folds != fold), np.flatnonzero(
                folds == fold
            )
            model = fit_linear_svm(
                [examples[row] for row in train_rows], signs[train_rows], cost
            )
            test_examples = [examples[row] for row in test_rows]
            sizes = np.array([len(features) for features in test_examples])
            out_of_fold_margins[test_rows] = model.margins(
                np.concatenate(test_examples), sizes
            )
    slope, shift = _fit_sigmoid(out_of_fold_margins, signs)
    return fit_linear_svm(examples, signs, cost)._replace(slope=slope, shift=shift)


def fit_linear_svm(
    examples: Sequence[np.ndarray],
    signs: np.ndarray,
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_passes: int = 30,
) -> QualityModel:
    """Fit an uncalibrated linear SVM to feature sets, with class labels 1 and -1 in ``signs``.

    Each coordinate descent step optimises one example's dual variable between 0 and ``cost``.
    """
    ratios = _log_count_ratios(examples, signs)
    vectors = [ratios[features] for features in examples]
    vectors = [vector / (np.linalg.norm(vector) or 1) for vector in vectors]
    weights = np.zeros(_N_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_step = 0.0
        for row in rng.permutation(len(signs)).tolist():
            features, vector, sign = examples[row], vectors[row], float(signs[row])
            gradient = sign * (float(weights.take(features) @ vector) + bias) - 1
            # The bias is treated as the weight of an extra feature with constant value 1.
            curvature = 2.0 if len(features) else 1.0
            step = min(max(duals[row] - gradient / curvature, 0.0), cost) - duals[row]
            if step:
                duals[row] += step
                weights[features] += step * sign * vector
                bias += step * sign
                max_step = max(max_step, abs(step) * curvature)
        if max_step < tolerance:
            break
    return QualityModel(ratios, weights, bias)


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return the probability of label 1 for the full ``text``. Null counts as empty (no n-grams)."""
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_batch(texts: list[str]) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return map_texts(spark, text_or_empty(), score_batch, "double")


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Add the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, so identical texts score the same, as do all null and empty
    ones. Existing columns with these names are replaced, other columns are preserved, and empty
    input produces empty output.
    """
    scored = documents.withColumn("score", quality_score(documents.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows for which :func:`score_quality` predicts 1, without adding columns."""
    return documents.filter(quality_score(documents.sparkSession, model) >= threshold)


def _collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> pa.Table:
    """Collect ``features`` and ``is_good`` for a sample. Only the sampled texts are shuffled."""
    spark = documents.sparkSession
    texts = documents.select(*document_key(), text_or_empty())
    is_good = avg(col(label_col).cast("int")) >= 0.5
    majority_labels = labels.groupBy(doc_id()).agg(is_good.alias("is_good"))
    labelled = materialize(
        texts.select(*DOCUMENT_KEY, octet_length("text").alias("n_bytes"))
        .filter(col("n_bytes") <= max_bytes)
        .distinct()
        .join(majority_labels.dropna(), "doc_id")
        .withColumn("draw", xxhash64(*DOCUMENT_KEY) / 2.0**64 + 0.5),
        "labelled",
    )
    # Pre-filter so that each partition does not send its own top max_rows rows.
    candidates = labelled.rows.filter(
        col("draw") * labelled.n_rows <= 2 * max_rows + 100
    )
    sampled_rows = candidates.orderBy("draw", *DOCUMENT_KEY).drop("draw").take(max_rows)
    cumulative_bytes = accumulate(row.n_bytes for row in sampled_rows)
    rows_in_budget = [
        row for row, total in zip(sampled_rows, cumulative_bytes) if total <= max_bytes
    ]
    schema = "doc_id long, text_hash long, n_bytes int, is_good boolean"
    sample_keys = create_local_df(spark, rows_in_budget, schema)
    features = map_texts(
        spark,
        col("text"),
        lambda batch: to_list_array(*ngram_features(batch)),
        "array<int>",
    )
    sample = (
        left_join(texts, broadcast(sample_keys), DOCUMENT_KEY)
        .filter("is_good IS NOT NULL")
        .dropDuplicates(list(DOCUMENT_KEY))
        .select(*DOCUMENT_KEY, "is_good", features.alias("features"))
    )
    return materialize(sample, "quality-sample").rows.toArrow()


def _log_count_ratios(examples: Sequence[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive versus negative examples.

    Smoothing splits one pseudocount per feature between the classes in proportion to their sizes,
    so an unseen feature has a log ratio of 0 regardless of class imbalance.
    """
    counts = np.zeros((2, _N_FEATURES), np.float32)
    for features, sign in zip(examples, signs):
        counts[int(sign > 0)][features] += 1
    class_sizes = np.array([[np.sum(signs < 0) + 1], [np.sum(signs > 0) + 1]])
    log_negative, log_positive = np.log(counts / class_sizes + 1 / class_sizes.sum())
    return (log_positive - log_negative).astype(np.float32)


def _fit_sigmoid(margins: np.ndarray, signs: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that calibrate margins into probabilities."""
    n_positive = np.sum(signs > 0)
    n_negative = np.sum(signs < 0)
    targets = np.where(
        signs > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)

    def log_loss(parameters: np.ndarray) -> float:
        logits = design @ parameters
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    for _ in range(50):
        probs = _sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
