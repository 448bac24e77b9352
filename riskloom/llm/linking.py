"""Which members of one bounded group of shingle sets are connected. This runs inside a task.

A group yields one edge per connected member, to the first member of its component, so the output
is linear however many pairs are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, ranges
from riskloom.llm.set_sketch import REGISTER_DTYPE, SketchComparison
from riskloom.llm.words import shingle_sets

EDGE_SCHEMA = "node binary, other binary"
Edge = tuple[bytes, bytes]


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are linked if their shingle sets have a Jaccard similarity of ``percent`` or more.

    ``miss_chance`` is what each sketch test may lose of the links right at the threshold; closer
    pairs are far safer. A task compares about ``block_sets`` sets, or fewer if they are long,
    and merges ``block_edges`` edges at a time. Neither number changes the result.
    """

    shingle_words: int = 5
    percent: int = 80
    n_registers: int = 192
    miss_chance: float = 1e-6
    block_sets: int = 1024
    block_edges: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100"
            )

    def sizes_allow(self, size: int, sizes: np.ndarray) -> np.ndarray:
        return 100 * np.minimum(size, sizes) >= self.percent * np.maximum(size, sizes)


def likely_edges(members: list[dict], rule: SimilarityRule) -> Iterator[Edge]:
    """Connect the members whose ``registers`` do not rule a link out."""
    content = b"".join(member["registers"] for member in members)
    registers = np.frombuffer(content, REGISTER_DTYPE).reshape(len(members), -1)
    sizes = np.array([member["n_shingles"] for member in members])
    similarity = rule.percent / 100
    # Hoeffding's bound spares the likelihood for pairs that are far apart.
    slack = np.sqrt(-np.log(rule.miss_chance) / (2 * rule.n_registers))
    least_equal = (similarity - slack) * rule.n_registers

    def partners(one: int, others: np.ndarray) -> np.ndarray:
        others = others[rule.sizes_allow(sizes[one], sizes[others])]
        others = others[
            (registers[others] == registers[one]).sum(axis=1) >= least_equal
        ]
        if not len(others):
            return others
        compared = SketchComparison.of(
            registers[one], sizes[one], registers[others], sizes[others]
        )
        return others[compared.may_reach(similarity, rule.miss_chance)]

    return _find_spanning_edges(members, np.arange(len(members)), partners)


def verified_edges(members: list[dict], rule: SimilarityRule) -> Iterator[Edge]:
    """Connect the members whose ``text`` has a full shingle set that meets the rule."""
    sets = shingle_sets([member["text"] for member in members], rule.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    _, codes, n_holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = n_holders[codes] > 1
    shared = codes[is_shared]
    n_shared = np.bincount(
        sizes_to_parent_indices(sizes)[is_shared], minlength=len(sets)
    )
    starts = sizes_to_offsets(n_shared)
    held_by = np.full(len(n_holders), -1, np.int32)

    def partners(one: int, others: np.ndarray) -> np.ndarray:
        def enough(n_common: np.ndarray) -> np.ndarray:
            return 100 * n_common >= rule.percent * (
                sizes[one] + sizes[others] - n_common
            )

        others = others[enough(np.minimum(n_shared[one], n_shared[others]))]
        held_by[shared[starts[one] : starts[one + 1]]] = one
        hits = held_by[shared[ranges(starts[others], n_shared[others])]] == one
        first_hits = sizes_to_offsets(n_shared[others])[:-1]
        return others[enough(np.add.reduceat(hits, first_hits, dtype=np.int64))]

    return _find_spanning_edges(
        members, np.flatnonzero(100 * n_shared >= rule.percent * sizes), partners
    )


def to_star_edges(edges: Iterable[Edge]) -> list[Edge]:
    """The same components with one edge per node, to its component's root, by union-find."""
    parents: dict[bytes, bytes] = {}

    def root(node: bytes) -> bytes:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for node, other in edges:
        parents[root(node)] = root(other)
    return [(node, root(node)) for node in parents]


def _find_spanning_edges(
    members: list[dict],
    waiting: np.ndarray,
    partners: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[Edge]:
    """Search breadth first, so that members known to be connected are never compared.

    Members that come with the same ``component`` are connected from the start.
    """
    numbers: dict[bytes, int] = {}
    known = [member.get("component", member["node"]) for member in members]
    labels = np.array(
        [numbers.setdefault(component, len(numbers)) for component in known]
    )
    is_reached = np.zeros(len(numbers), bool)

    def reach(found: np.ndarray) -> list[int]:
        nonlocal waiting
        is_reached[labels[found]] = True
        joins = is_reached[labels[waiting]]
        joined, waiting = waiting[joins], waiting[~joins]
        return joined.tolist()

    while len(waiting) > 1:
        component = reach(waiting[:1])
        for one in component:
            if len(waiting):
                component.extend(reach(partners(one, waiting)))
        if len(component) > 1:
            yield from (
                (members[one]["node"], members[component[0]]["node"])
                for one in component
            )
