"""Test word hashing, slot minima and min-cost flow against reference implementations."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import mix64, span_hashes
from riskloom.llm.corpus import add_row_position
from riskloom.llm.flow import SINK, SOURCE, Arc, min_cost_flow
from riskloom.llm.minima import compute_slot_minima
from riskloom.llm.words import (
    DIGITS,
    IDEOGRAPH,
    LETTERS,
    PUNCTUATION,
    shingle_sets,
    tokenize,
)
from riskloom.llm.workers import text_batches
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, make_corpus

quick_settings = settings(deadline=None, database=None, max_examples=150)


@quick_settings
@given(
    st.lists(st.text("aAbéÉ😀 \t\n\x0b\x1c \x00", max_size=30), min_size=2, max_size=5)
)
def test_hashed_shingle_overlap_matches_brute_force(texts):
    hashed = [set(shingles.tolist()) for shingles in shingle_sets(texts, 3)]
    expected = [brute_force.shingles(text, 3) for text in texts]
    for i, j in product(range(len(texts)), repeat=2):
        assert len(hashed[i] & hashed[j]) == len(expected[i] & expected[j])


def test_span_hash_depends_on_every_byte_and_its_position():
    spans = [
        b"a",
        b"a\0",
        b"12345678abcdefgh",
        b"abcdefgh12345678",
        b"12345678abcdefghi",
        b"a",
    ]
    ends = np.cumsum([len(span) for span in spans])
    hashes = span_hashes(
        np.frombuffer(b"".join(spans), np.uint8), np.append(0, ends[:-1]), ends
    )
    assert len(set(hashes)) == 5 and hashes[0] == hashes[-1]


def test_tokenize_keeps_numbers_intact_and_ignores_case():
    tokens = tokenize(["Straße 1,000.5km!? 日本", "", "STRASSE"], punctuation=True)
    kinds = [LETTERS, DIGITS, LETTERS, PUNCTUATION, IDEOGRAPH, IDEOGRAPH, LETTERS]
    assert (tokens.kinds.tolist(), tokens.sizes.tolist()) == (kinds, [6, 0, 1])
    assert tokens.hashes[0] == tokens.hashes[-1]


def test_slot_minima_match_smallest_per_element_values():
    keys = mix64(np.arange(1, 301, dtype=np.uint64))
    element_values = compute_slot_minima(keys, np.ones(300, int), n_slots=32).values[0]
    assert 0.95 < element_values.mean() < 1.05
    minima = compute_slot_minima(keys, np.array([0, 299, 1]), n_slots=32, depth=2)
    assert np.array_equal(
        minima.places[:, 1], np.argsort(element_values[:299], axis=0)[:2]
    )
    assert np.array_equal(
        minima.values[:, 1], np.sort(element_values[:299], axis=0)[:2]
    )
    assert (minima.places[:, 0] == -1).all() and (minima.places[1, 2] == -1).all()


@quick_settings
@given(st.lists(st.integers(0, 2), min_size=5, max_size=5), st.permutations(range(6)))
def test_min_cost_flow_finds_cheapest_maximum_flow(capacities, costs):
    routes = list(product((0, 1), (2, 3, 4)))
    arcs = [Arc(*route, 2, cost**2) for route, cost in zip(routes, costs)]
    arcs += [Arc(SOURCE, node, capacities[node]) for node in (0, 1)]
    arcs += [Arc(node, SINK, capacities[node]) for node in (2, 3, 4)]

    def is_feasible(flows):
        loads = [
            sum(flow for flow, route in zip(flows, routes) if n in route)
            for n in range(5)
        ]
        return all(load <= capacity for load, capacity in zip(loads, capacities))

    def objective(flows):
        return sum(flows), -sum(flow * arc.cost for flow, arc in zip(flows, arcs))

    actual = min_cost_flow(arcs)[:6]
    assert is_feasible(actual)
    assert objective(actual) == max(
        map(objective, filter(is_feasible, product(range(3), repeat=6)))
    )


def test_text_batches_preserve_content_and_order():
    texts = ["", "a" * 5000, "b", "c" * 700, "", "d"]
    batches = list(text_batches(pa.array(texts), 1000))
    assert len(batches) > 1 and sum(batches, []) == texts


def test_row_positions_are_independent_of_input_order(spark):
    def collect_row_positions(rows):
        positioned_df = add_row_position(make_corpus(spark, rows).coalesce(1), "doc_id")
        return to_multiset(
            positioned_df.repartitionByRange(2, "doc_id", "place").sortWithinPartitions(
                "doc_id"
            )
        )

    rows = [(2, "b"), (1, "a"), (2, "b"), (3, "c")]
    assert (
        collect_row_positions(rows) == collect_row_positions(rows[::-1])
        and len(collect_row_positions(rows)) == 4
    )
