from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from riskloom.llm.mixing import SourceMixer, allocate_capped_shares, allocate_words
from riskloom.llm.queries import source_mix
from riskloom.sources.literals import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    make_edge_case_corpus,
    prose,
    read_sample_column,
)
from tests.settings import physical_plan


def test_redistributes_excess_from_capped_sources():
    weights = {"a": 5, "b": 2, "c": 1}
    limits = {"a": 10, "b": 40, "c": 90, "d": 9}
    assert allocate_capped_shares(100, weights, limits) == {
        "a": 10,
        "b": 40,
        "c": 50,
        "d": 0,
    }
    assert allocate_capped_shares(8, weights, limits) == {
        "a": 5,
        "b": 2,
        "c": 1,
        "d": 0,
    }


def test_allocates_shared_documents_to_minimise_repetition():
    sizes = {("a",): 100, ("a", "b"): 50, ("b",): 10}
    assert allocate_words(sizes, {"a": 100, "b": 60}, max_copies=3) == {
        (("a",), "a"): 100,
        (("a", "b"), "a"): 0,
        (("a", "b"), "b"): 50,
        (("b",), "b"): 10,
    }
    assert allocate_words(sizes, {"a": 0, "b": 120}, max_copies=3)[("b",), "b"] == 20
    assert (
        sum(allocate_words(sizes, {"a": 450, "b": 180}, max_copies=3).values()) == 480
    )


def test_overlapping_sources_meet_quotas_deterministically(spark):
    source_tags = [
        ["web"],
        ["web"],
        ["web"],
        ["news", "web", "web"],
        ["web", "news"],
        [],
        None,
    ]
    rows = [(n, prose(n, 1 + n % 9), source_tags[n % 7]) for n in range(20_000)]
    documents = create_local_df(
        spark, rows, "doc_id long, text string, tags array<string>"
    )

    def run_mixer(df, seed):
        mixer = SourceMixer(df, "tags", seed=seed)
        assert list(mixer.source_sizes) == ["news", "web", None]
        mix = mixer.plan({"news": 5, "web": 2, None: 1})
        return mix, to_multiset(mixer.copies(mix).select("doc_id", "size", "copies"))

    mix, sampled = run_mixer(documents, seed=0)
    word_counts = Counter()
    for doc_id, size, copies in sampled:
        word_counts[min(source_tags[doc_id % 7] or [None])] += size * copies
    assert word_counts == pytest.approx(
        mix.targets, abs=5
    ) and word_counts == pytest.approx(mix.routed, abs=5)
    assert (
        run_mixer(documents.repartition(3), seed=0)[1]
        == sampled
        != run_mixer(documents, seed=1)[1]
    )


def test_upsamples_edge_case_rows_unchanged_without_shuffle(spark):
    source = expr("CASE WHEN doc_id = 6 THEN 'é' WHEN doc_id > 1 THEN 'Z\"' END")
    documents = make_edge_case_corpus(spark).withColumn("source", source)
    mixer = SourceMixer(documents)
    assert list(mixer.source_sizes) == ['Z"', "é", None]
    mix = mixer.plan(dict.fromkeys(mixer.source_sizes, 1))
    sizes = [(doc_id, len(brute_force.words(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(mixer.copies(mix).select("doc_id", "size")) == to_multiset(sizes)
    expected = [
        row for row in documents.collect() for _ in range(1 if row.doc_id == 6 else 3)
    ]
    assert to_multiset(mixer.apply(mix)) == to_multiset(expected)
    assert "Exchange hash" not in physical_plan(mixer.apply(mix))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mixer = SourceMixer(make_corpus(spark, rows).withColumn("source", lit("a")))
    assert mixer.apply(mixer.plan({"a": 1})).collect() == []


def test_sample_mix_meets_source_targets(spark, samples):
    texts = read_sample_column(samples, "documents", "text")
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, samples).collect():
        assert row.size == len(brute_force.words(texts.pop(row.doc_id)))
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        rows_by_source[row.source].append(row)
    assert not texts
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        tolerance = min(max(row.size for row in rows) / 2, 0.02 * rows[0].target)
        assert sum(row.taken for row in rows) == pytest.approx(
            rows[0].target, abs=tolerance
        )
    first_rows = [rows_by_source[name][0] for name in sorted(rows_by_source)]
    assert sum(row.target - row.source_size for row in first_rows) == pytest.approx(
        0, abs=1e-6
    )
    assert first_rows[0].target / 5 == pytest.approx(first_rows[2].target)
