import random

import numpy as np
import pytest

from riskloom.llm import near_duplicates
from riskloom.llm.arrays import mix64
from riskloom.llm.linking import SimilarityRule
from riskloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskloom.llm.queries import near_duplicate_components
from riskloom.llm.set_sketch import (
    SketchComparison,
    band_width,
    merge,
    compute_set_sketches,
)
from riskloom.sources.literals import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    prose,
    read_sample_column,
    with_conflicting_columns,
)


def elements(start, end):
    return mix64(np.arange(start, end, dtype=np.uint64))


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["new", "other"])
    return " ".join(words)


def assert_matches_brute_force(actual_df, texts, shingle_size, threshold_percent):
    component_ids = brute_force.components(texts, shingle_size, threshold_percent)
    assert to_multiset(actual_df) == to_multiset(
        (
            doc_id,
            len(brute_force.shingles(text, shingle_size)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    )


def test_merged_sketches_equal_sketch_of_union():
    sketches = compute_set_sketches(
        [elements(0, 700), elements(500, 503), elements(0, 0), elements(600, 900)], 64
    )
    assert np.array_equal(
        merge(sketches), compute_set_sketches([elements(0, 900)], 64)[0]
    )


def test_joint_estimate_approximates_jaccard_similarity():
    candidates = [
        elements(0, 1000),
        elements(100, 1000),
        elements(500, 2000),
        elements(1000, 2000),
    ]
    query_sketch, *candidate_sketches = compute_set_sketches(
        [elements(0, 1000), *candidates], 1024
    )
    comparison = SketchComparison.of(
        query_sketch,
        1000,
        np.array(candidate_sketches),
        np.array(list(map(len, candidates))),
    )
    assert comparison.estimate() == pytest.approx([1, 0.9, 0.25, 0], abs=0.04)
    assert comparison.may_reach(0.85, 1e-6).tolist() == [True, True, False, False]


def test_pairs_at_threshold_pass_lsh_and_sketch_filters():
    width = band_width(192, 0.85, 1e-6)
    for start in range(0, 100_000, 100):
        left, right = compute_set_sketches(
            [elements(start, start + 37), elements(start + 3, start + 40)], 192
        )
        assert (left == right).reshape(-1, width).all(axis=1).any()
        assert SketchComparison.of(left, 37, right[None], np.array([37])).may_reach(
            0.85, 1e-6
        )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = [f"w{number}" for number in range(400)]
    texts = {
        start: " ".join(words[start : start + 39])
        for start in (0, 3, 6, 9, 13, 100, 104)
    }
    texts |= {200: "Two  WORDS", 201: "two\nwords ", 202: "two", 203: "É", 204: "é"}
    assert_matches_brute_force(
        find_near_duplicate_groups(
            make_corpus(spark, texts.items()), SimilarityRule(3, 85)
        ),
        texts,
        3,
        85,
    )
    retained_ids = set(brute_force.components(texts, 3, 85).values())
    assert retained_ids == {0, 13, 100, 104, 200, 202, 203, 204}


def test_oversized_buckets_and_clusters_match_brute_force(spark, at_scale):
    variants = [
        apply_random_edits(prose(1, 100), 1 + seed % 4, seed) for seed in range(120)
    ]
    edited_variants = [
        apply_random_edits(text, 1, seed)
        for seed, text in enumerate(variants[:40], start=500)
    ]
    shared_prefix_texts = [
        f"{prose(2, 100)} {prose(seed, 25)}" for seed in range(100, 130)
    ]
    texts = dict(
        enumerate(
            [*variants, *edited_variants, *shared_prefix_texts, *[variants[3]] * 100]
        )
    )
    rule = SimilarityRule(3, 85, block_sets=16, block_edges=150)
    assert_matches_brute_force(
        find_near_duplicate_groups(make_corpus(spark, texts.items()), rule),
        texts,
        3,
        85,
    )


def test_groups_sharing_boilerplate_skip_blockwise_comparison(spark, monkeypatch):
    originals = [f"{prose(2, 100)} {prose(seed, 40)}" for seed in range(100, 250)]
    variants = [
        apply_random_edits(text, 1 + seed % 5, seed)
        for seed, text in enumerate(originals)
    ]
    texts = dict(enumerate([*originals, *variants]))
    original_block_pairs = near_duplicates._block_pairs
    row_counts = []

    def spy_block_pairs(members_df):
        block_pairs_df = original_block_pairs(members_df)
        row_counts.append(block_pairs_df.count())
        return block_pairs_df

    monkeypatch.setattr(near_duplicates, "_block_pairs", spy_block_pairs)
    rule = SimilarityRule(3, 85, block_sets=16)
    assert_matches_brute_force(
        find_near_duplicate_groups(make_corpus(spark, texts.items()), rule),
        texts,
        3,
        85,
    )
    assert row_counts == [0]


def test_prefix_filter_retains_pair_at_threshold(spark):
    words = [f"w{number}" for number in range(22)]
    rows = [
        (b"", b"whole", 20, " ".join(words)),
        (b"", b"part", 17, " ".join(words[:19])),
    ]
    schema = "cluster binary, node binary, n_shingles long, text string"
    members_df = create_local_df(spark, rows, schema)
    bucket_rows = near_duplicates._prefix_filter_buckets(
        members_df, SimilarityRule(3, 85)
    ).collect()
    whole_buckets, part_buckets = (
        {row.bucket for row in bucket_rows if row.node == member[1]} for member in rows
    )
    # "whole" selects ranks 17 to 20, the last three being unique to it; "part" selects 15 to 17.
    assert (
        len(whole_buckets),
        len(part_buckets),
        len(whole_buckets & part_buckets),
    ) == (1, 3, 1)


def test_deduplicates_edge_case_rows(spark):
    duplicates = [
        (9, prose(7)),
        (5, f"{prose(5)} more"),
        (10, f"{prose(8, 60_000)} more"),
        (3, ""),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS + duplicates)
    )
    groups = find_near_duplicate_groups(documents).collect()
    assert len(groups) == len(EDGE_CASE_ROWS + duplicates)
    assert {row.doc_id: row.component_id for row in groups if not row.kept} == {
        None: 9,
        10: 6,
    }

    deduplicated_df = drop_near_duplicates(documents)
    dropped = to_multiset(documents) - to_multiset(deduplicated_df)
    assert deduplicated_df.columns == documents.columns
    assert to_multiset(row[:1] for row in dropped.elements()) == to_multiset(
        [(1,), (None,), (5,), (10,)]
    )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_sample_components_match_brute_force(spark, samples):
    texts = read_sample_column(samples, "documents", "text")
    assert_matches_brute_force(near_duplicate_components(spark, samples), texts, 3, 85)
