"""Minimum-cost flow solver for graphs of aggregates, such as one node per shard or per source."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from math import inf
from typing import NamedTuple

SOURCE, SINK = "source", "sink"


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc]) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow from ``SOURCE`` to ``SINK``.

    Costs must be non-negative integers. Each phase saturates all shortest paths in the residual
    graph, so the running time does not depend on the magnitude of the capacities.
    """
    graph = _ResidualGraph(arcs)
    while SINK in (distances := graph.distances()):
        graph.saturate(distances)
    return graph.room[1::2]


class _ResidualGraph:
    """Residual graph where arc ``i`` has forward edge ``2 * i`` and reverse edge ``2 * i + 1``."""

    def __init__(self, arcs: Sequence[Arc]):
        self.leaving: dict[Hashable, list[int]] = defaultdict(list)
        self.heads, self.room, self.lengths = [], [], []
        # Break cost ties by edge count, so that shortest paths are acyclic.
        cost_scale = 2 * len(arcs) + 1
        for arc_index, arc in enumerate(arcs):
            self.leaving[arc.tail].append(2 * arc_index)
            self.leaving[arc.head].append(2 * arc_index + 1)
            self.heads += [arc.head, arc.tail]
            self.room += [arc.capacity, 0]
            self.lengths += [1 + arc.cost * cost_scale, 1 - arc.cost * cost_scale]

    def distances(self) -> dict[Hashable, int]:
        distances = {SOURCE: 0}
        queue = deque([(SOURCE, 0)])
        while queue:
            node, distance = queue.popleft()
            if distance > distances[node]:
                continue
            for edge in self.leaving[node]:
                head = self.heads[edge]
                new_distance = distance + self.lengths[edge]
                if self.room[edge] and new_distance < distances.get(head, inf):
                    distances[head] = new_distance
                    queue.append((head, new_distance))
        return distances

    def saturate(self, distances: dict[Hashable, int]) -> None:
        admissible_edges = {
            node: [
                edge
                for edge in reversed(self.leaving[node])
                if distance + self.lengths[edge] == distances.get(self.heads[edge])
            ]
            for node, distance in distances.items()
        }
        path: list[int] = []
        while admissible_edges[SOURCE]:
            node = self.heads[path[-1]] if path else SOURCE
            if node == SINK:
                bottleneck = min(self.room[edge] for edge in path)
                for edge in path:
                    self.room[edge] -= bottleneck
                    self.room[edge ^ 1] += bottleneck
                path.clear()
            elif not admissible_edges[node]:
                admissible_edges[self.heads[path.pop() ^ 1]].pop()
            elif self.room[admissible_edges[node][-1]]:
                path.append(admissible_edges[node][-1])
            else:
                admissible_edges[node].pop()
