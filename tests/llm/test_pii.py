"""PII detection and masking tests. All names, addresses and numbers are synthetic."""

import hashlib
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.pii import (
    detect_pii,
    fit_without_annotations,
    predict_spans,
    mask_pii,
)
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from riskloom.llm.queries import personal_data_spans
from riskloom.llm.semi_crf import SemiCrf
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    prose,
    read_sample_column,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    "_",
    "+",
    " ",
    "(",
    "0",
    "25",
    "256",
    "4111",
    "1.2.",
    "b.c",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_without_annotations(make_corpus(spark, EDGE_CASE_ROWS))


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text)) == sorted(brute_force.pattern_spans(text))


def test_patterns_stay_fast_on_adversarial_input():
    text = f"{'9' * 300_000} {'a' * 300_000} {'a@' * 100_000} {'0' * 9000}.1.1.1 a@b.c_d@e.f"
    assert [span.kind for span in find_pattern_spans(text)] == ["email", "email", "ip"]


@pytest.mark.parametrize("seed", range(10))
def test_semi_crf_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts, ends = np.array(
        [(a, b) for a in range(5) for b in range(a + 1, min(a + 3, 5) + 1)]
    ).T
    scores = rng.normal(0, 2, (len(starts), 2))
    crf = SemiCrf(None, rng.normal(0, 2, (2, 2)))

    def iter_labellings(position):
        yield []
        for i in np.flatnonzero(starts >= position):
            yield from (
                [(i, kind), *rest]
                for kind in (0, 1)
                for rest in iter_labellings(ends[i])
            )

    def get_transitions(labelling):
        return [
            (kind, next_kind)
            for (a, kind), (b, next_kind) in pairwise(labelling)
            if ends[a] == starts[b]
        ]

    def score_labelling(labelling):
        emission_score = sum(scores[segment] for segment in labelling)
        return emission_score + sum(
            crf.transitions[pair] for pair in get_transitions(labelling)
        )

    assert crf.best_labelling(starts, ends, scores) == max(
        iter_labellings(0), key=score_labelling
    )
    marginals = np.zeros(scores.shape)
    transition_counts = np.zeros((2, 2))
    normaliser = sum(
        np.exp(score_labelling(labelling)) for labelling in iter_labellings(0)
    )
    for labelling in iter_labellings(0):
        for segment in labelling:
            marginals[segment] += np.exp(score_labelling(labelling)) / normaliser
        for pair in get_transitions(labelling):
            transition_counts[pair] += np.exp(score_labelling(labelling)) / normaliser
    actual = crf.expectations(np.zeros(len(starts), int), starts, ends, scores)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_held_out_precision_and_recall(model):
    n_true = n_predicted = n_correct = 0
    for text, spans in generate_synthetic_examples([prose(99, 300)], 600, seed=1):
        predicted = set(predict_spans(text, model))
        n_true += len(spans)
        n_predicted += len(predicted)
        n_correct += len(predicted & set(spans))
    assert n_correct / n_true > 0.95 and n_correct / n_predicted > 0.95


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Mrs. Ida Quill, who knows.", [("name", "Ida Quill")]),
        ("Ring (415) 555-0134 after 18:30.", [("phone", "(415) 555-0134")]),
        (
            "Send it to ida at mailhost dot org today",
            [("email", "ida at mailhost dot org")],
        ),
        ("We moved to 42 Linden Street in 1998.", [("address", "42 Linden Street")]),
        ("She was born on 1984-03-12 in town.", [("birth_date", "1984-03-12")]),
        ("Release 2.4.1 of 2021-03-12 cost $1,299.00, up 12.5%.", []),
    ],
)
def test_predicts_spans_in_handwritten_sentences(model, text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in predict_spans(text, model)
    ] == expected


def test_hashes_are_not_misclassified_as_account_numbers(model):
    hashes = [hashlib.sha1(bytes([number])).hexdigest() for number in range(200)]
    assert not [
        digest
        for digest in hashes
        if any(predict_spans(f'the token = "{digest}" ends', model))
    ]


def test_edge_case_rows_are_fully_scanned_and_masked(spark, model):
    prefix = f"😀 {prose(3, 60_000)} "
    trailing_pii_row = (8, f"{prefix}ida@mail.example.org, or call 415-555-0134")
    documents = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, trailing_pii_row, trailing_pii_row])
    )
    actual = detect_pii(documents, model).collect()
    offset = len(prefix)
    spans = [
        ("email", offset, offset + 20, False),
        ("phone", offset + 30, offset + 42, True),
    ]
    assert [row.spans for row in actual] == [[]] * len(EDGE_CASE_ROWS) + [spans] * 2
    masked = [row.text for row in mask_pii(documents, model).collect()]
    assert (
        masked
        == [text for _, text in EDGE_CASE_ROWS]
        + [f"{prefix}[email], or call [phone]"] * 2
    )


def test_handles_empty_corpus(spark):
    empty_df = make_corpus(spark, [])
    assert detect_pii(empty_df, fit_without_annotations(empty_df, 40)).collect() == []


def test_sample_pattern_spans_match_brute_force(spark, samples):
    texts = read_sample_column(samples, "documents", "text")
    rows = personal_data_spans(spark, samples).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.pattern_spans(texts[row.doc_id])
        entries = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert set(entries) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, texts[row.doc_id]))
