import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.llm.arrays import window_hashes
from riskloom.llm.fingerprints import (
    OrderMinHash,
    add_fingerprint,
    fingerprint_similarity,
)
from riskloom.llm.minima import compute_slot_minima
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_edge_case_corpus, prose
from tests.settings import physical_plan

HIGH_PRECISION_MINHASH = OrderMinHash(n_tuples=1024)


def compare_fingerprints(left, right, minhash=HIGH_PRECISION_MINHASH):
    left_signature, right_signature = minhash.signatures([left, right])
    return left_signature == right_signature


def brute_force_tuples(text, minhash):
    """Return each hash function's lowest-hashing k-mers in text order, treating repeats as distinct."""
    code_points = np.array(
        [ord(character) + 1 for character in text + "\0" * minhash.k], np.uint64
    )
    kmers = (window_hashes(code_points, minhash.k)[: len(text)] >> 32).tolist()
    keys = [kmer << 32 | kmers[:pos].count(kmer) for pos, kmer in enumerate(kmers)]
    singleton_sizes = np.ones(len(keys), int)
    values = compute_slot_minima(
        np.array(keys, np.uint64), singleton_sizes, minhash.n_tuples
    ).values[0]
    min_positions = np.sort(np.argsort(values, axis=0)[: minhash.tuple_size], axis=0)
    return [
        [text[pos : pos + minhash.k] for pos in positions]
        for positions in min_positions.T
    ]


@pytest.mark.parametrize("scheme", [OrderMinHash(3, 2, 200), OrderMinHash(2, 3, 200)])
def test_tuple_collisions_match_brute_force(scheme):
    left = "abcabcabxyzabéabab"
    right = "xyzabcabcababéabb"
    expected = [
        a == b
        for a, b in zip(
            brute_force_tuples(left, scheme), brute_force_tuples(right, scheme)
        )
    ]
    assert (
        compare_fingerprints(left, right, scheme).tolist() == expected
        and 0 < sum(expected) < 200
    )


def test_similarity_decreases_with_more_edits():
    text = prose(1, 400)
    edited = [
        text[: len(text) - n] + prose(2, 400)[:n]
        for n in (0, 100, 500, 1400, len(text))
    ]
    similarities = [compare_fingerprints(text, variant).mean() for variant in edited]
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.05
    )


def test_similarity_is_sensitive_to_order_and_repetition():
    first, second = prose(1, 200), prose(2, 200)
    unordered = OrderMinHash(tuple_size=1, n_tuples=1024)
    assert compare_fingerprints(first + second, second + first, unordered).mean() > 0.95
    assert 0.35 < compare_fingerprints(first + second, second + first).mean() < 0.6
    assert compare_fingerprints(first, first * 4, unordered).mean() < 0.3


def test_fingerprints_edge_case_rows_without_shuffle(spark):
    fingerprinted_df = add_fingerprint(make_edge_case_corpus(spark))
    rows = fingerprinted_df.withColumn(
        "same", fingerprint_similarity(col("fingerprint"), col("fingerprint"))
    ).collect()
    expected = [
        OrderMinHash().signatures([text or ""]).tobytes() for _, text in EDGE_CASE_ROWS
    ]
    assert [row.fingerprint for row in rows] == expected
    assert len(set(expected)) == len({text or "" for _, text in EDGE_CASE_ROWS})
    assert {(row.same, row.score) for row in rows} == {(1, "own score")}
    assert "Exchange" not in physical_plan(fingerprinted_df)
    assert add_fingerprint(make_corpus(spark, [])).collect() == []


def test_similarity_counts_all_tuples_when_alias_shadows_input_column(spark):
    pair = {"one": lit(b"aaaabbbbccccdddd"), "other": lit(b"aaaabbbbccccdddx")}
    columns = [F.hex(name).alias(name) for name in pair] + [
        fingerprint_similarity(*map(col, pair))
    ]
    assert spark.range(1).withColumns(pair).select(*columns).first()[-1] == 0.75
