"""Benchmark decontamination tests. All questions are synthetic."""

import pytest

from riskloom.llm.decontamination import drop_contaminated, detect_contamination
from riskloom.llm.queries import benchmark_leaks
from riskloom.sources.literals import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    make_edge_case_corpus,
    prose,
    read_sample_column,
)
from tests.settings import LARGE_SCALE_CONF, settings

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market while {} waits at home. "
    "How much longer does {} need if {} joins her after {} {} of the way?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 12, "miles", "Tom", "Mara", "Tom", 3, "miles"
)
BENCHMARK_ITEMS = [
    (10, ORIGINAL_QUESTION),
    (11, ORIGINAL_QUESTION),
    (12, prose(12, 40)),
    (13, "which river flows through the capital"),
    (14, "yes or no"),
    (15, "17 + 4 * 9 - 31 / 2 + 8 * 66 - 5 = 3"),
    (16, None),
    (17, ""),
]
# Each case is (passage, expected item_id, expected reparameterised flag).
CASES = [
    (ORIGINAL_QUESTION, 10, False),
    (ORIGINAL_QUESTION.upper().replace(" ", "!\n"), 10, False),
    (
        QUESTION_TEMPLATE.format(
            "Ines", "7.5", "km", "Paul", "Ines", "Paul", "two", "km"
        ),
        10,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Ines", 7, "km", "Paul", "Olga", "Ravi", 2, "yards"),
        None,
        False,
    ),
    (
        QUESTION_TEMPLATE.format("Ines", 7, "km", "Paul", "Paul", "Ines", 2, "km"),
        None,
        False,
    ),
    (" ".join(prose(12, 40).split()[20:34]), 12, False),
    (" ".join(prose(12, 40).split()[20:29]), None, False),
    ("Which river flows through the capital?", 13, False),
    ("yes or no", None, False),
    ("17 + 4 * 9 - 31 / 2 + 8 * 66 - 5 = 3", 15, False),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14", None, False),
]


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("scale", [{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"])
def test_detects_injected_benchmark_passages(spark, scale):
    rows = [
        (n, f"{prose(n)} {case[0]} {prose(n + 50)}") for n, case in enumerate(CASES)
    ]
    with settings(spark, scale):
        actual = sorted(
            detect_contamination(
                make_corpus(spark, rows), make_benchmark(spark, BENCHMARK_ITEMS)
            ).collect()
        )
    assert [(row.item_id, row.reparameterised) for row in actual] == [
        case[1:] for case in CASES
    ]
    assert [row.contaminated for row in actual] == [
        case[1] is not None for case in CASES
    ]
    assert (actual[0].coverage, actual[5].n_matched) == (1, 14)


def test_detects_and_drops_contaminated_edge_case_rows(spark):
    last_words = " ".join(prose(8, 60_000).split()[-20:])
    leaked = [prose(1), prose(6), prose(7), last_words]
    benchmark_df = make_benchmark(spark, [(None, text) for text in [*leaked, None, ""]])
    is_leak = [
        any(item in (text or "") for item in leaked) for _, text in EDGE_CASE_ROWS
    ]
    actual_df = detect_contamination(make_edge_case_corpus(spark), benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(actual_df) == to_multiset(
        (row[0], leak) for row, leak in zip(EDGE_CASE_ROWS, is_leak)
    )
    clean_rows = [
        row
        for row, leak in zip(make_edge_case_corpus(spark).collect(), is_leak)
        if not leak
    ]
    assert to_multiset(
        drop_contaminated(make_edge_case_corpus(spark), benchmark_df)
    ) == to_multiset(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        detect_contamination(
            make_corpus(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, ORIGINAL_QUESTION)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_sample_contamination_matches_substring_search(spark, samples):
    texts = read_sample_column(samples, "documents", "text")
    items = read_sample_column(samples, "benchmark", "text").values()
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual_df = benchmark_leaks(spark, samples).select("doc_id", "contaminated")
    assert dict(actual_df.collect()) == expected and any(expected.values())
