import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskloom.llm.corpus import read_table
from riskloom.llm.quality import (
    fit_quality_model,
    fit_linear_svm,
    filter_by_quality,
    ngram_features,
    score_quality,
)
from riskloom.llm.queries import quality_scores
from riskloom.sources.literals import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    make_edge_case_corpus,
    prose,
    read_sample_column,
)

QUALITY_LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed):
    """Generate low-quality text in upper case with excessive punctuation."""
    return prose(seed).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def sample_scores(spark, samples):
    return quality_scores(spark, samples).collect()


def test_held_out_accuracy(samples, sample_scores):
    labels = read_sample_column(samples, "labels", "quality")
    assert len(sample_scores) == len(read_sample_column(samples, "documents", "text"))
    for row in sample_scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in sample_scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, samples, sample_scores, tmp_path
):
    flipped = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = read_table(spark, samples, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents = (
        read_table(spark, samples, "documents").select("doc_id", "text").repartition(3)
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(
        sample_scores
    )


def test_small_perturbations_do_not_improve_hinge_objective():
    rng = np.random.default_rng(1)
    examples = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(80)]
    labels = np.array(
        [
            1.0 if (0 in features) != (rng.random() < 0.1) else -1.0
            for features in examples
        ]
    )
    model = fit_linear_svm(examples, labels, tolerance=1e-5, max_passes=2000)

    def objective(weights, bias):
        candidate = model._replace(weights=weights, bias=bias)
        margins = candidate.margins(
            np.concatenate(examples), np.array(list(map(len, examples)))
        )
        return (weights @ weights + bias**2) / 2 + np.maximum(
            1 - labels * margins, 0
        ).sum()

    fitted_loss = objective(model.weights[:12], model.bias)
    for step in rng.normal(0, 0.02, (200, 13)):
        assert (
            objective(model.weights[:12] + step[:12], model.bias + step[12])
            > fitted_loss - 1e-3
        )


def test_features_are_independent_of_batching():
    texts = ["one two two", "two", "", "two, one"]
    expected = np.concatenate([ngram_features([text])[0] for text in texts])
    assert np.array_equal(ngram_features(texts)[0], expected)


def test_handles_edge_case_rows_and_labels(spark):
    training_rows = [
        (n, prose(n) if n % 2 else make_corrupted_text(n)) for n in range(100, 160)
    ]
    label_rows = [(n, n % 2) for n, _ in training_rows] + [
        (None, 0),
        (5, None),
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    labels = create_local_df(spark, label_rows, QUALITY_LABEL_SCHEMA)
    model = fit_quality_model(
        make_corpus(spark, training_rows + EDGE_CASE_ROWS), labels
    )
    good_score, bad_score, bad_suffix_score = model.scores(
        [prose(1), make_corrupted_text(1), f"{prose(1)} {make_corrupted_text(2) * 3}"]
    )
    assert bad_score < 0.3 < good_score and bad_suffix_score < good_score

    scored = score_quality(make_edge_case_corpus(spark), model).collect()
    assert [row.score for row in scored] == list(
        model.scores([t or "" for _, t in EDGE_CASE_ROWS])
    )
    filtered_df = filter_by_quality(make_edge_case_corpus(spark), model).select(
        "doc_id", "text", "score"
    )
    assert to_multiset(filtered_df) == to_multiset(
        (row.doc_id, row.text, "own score") for row in scored if row.predicted
    )


@pytest.mark.parametrize(
    ("n_rows", "max_rows", "score"), [(0, 9, 0.5), (8, 9, 0.9), (8, 2, 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, n_rows, max_rows, score):
    documents = make_corpus(spark, [(n, prose(n)) for n in range(n_rows)])
    labels = create_local_df(
        spark, [(n, 1) for n in range(n_rows)], QUALITY_LABEL_SCHEMA
    )
    model = fit_quality_model(documents, labels, max_rows=max_rows)
    assert model.scores(["", prose(1), make_corrupted_text(1)]) == pytest.approx(
        [score] * 3
    )
    assert score_quality(documents, model).filter("predicted = 1").count() == n_rows
