"""Shortest paths through a layered lattice, using the auction algorithm (Bertsekas, 1991).

Each node has a price that never exceeds an outgoing arc's cost plus the price of that arc's target.
An arc is *tight* when the two are equal, and the path is extended along tight arcs. If its last
node has none, that node's price is raised until one is tight, and the path is contracted. Once the
path reaches the goal, the prices along it are the true distances, and every shortest path consists
of tight arcs.

Each layer lists its arcs in priority order, which breaks ties between equal-cost paths. Consecutive
layers can be merged into a single layer, so a long lattice is solved by tree reduction.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

# Prices are settled backwards in stages of this many layers to keep each auction short.
STAGE_LAYERS = 12


class Arc(NamedTuple):
    """A weighted transition between states across one layer. States are zero-indexed."""

    entry: int
    exit: int
    cost: int


Layer = Sequence[Arc]


class Auction:
    """Maintains node prices for shortest paths that end in ``goal`` after the last layer."""

    def __init__(self, layers: Sequence[Layer], n_states: int, goal: int) -> None:
        self._arcs = [_group_arcs_by_source(layer, n_states) for layer in layers]
        self._prices = [[0] * n_states for _ in layers]
        self._prices.append(
            [0 if state == goal else math.inf for state in range(n_states)]
        )
        self._settled = {(len(layers), goal)}
        for depth in reversed(range(STAGE_LAYERS, len(layers), STAGE_LAYERS)):
            for state in range(n_states):
                self._bid(depth, state)
            # Every path from the preceding stage passes through one of these nodes.
            for prev_depth in range(depth - STAGE_LAYERS, depth):
                self._prices[prev_depth] = [min(self._prices[depth])] * n_states

    def trace(self, state: int) -> list[int] | None:
        """Return the shortest path as one arc index per layer, or None if there is no path.

        Ties are broken by arc order. Any higher-priority arc that only appeared tight has already
        been explored by the auction and ruled out by a price increase.
        """
        self._bid(0, state)
        if self._prices[0][state] == math.inf:
            return None
        arc_indices = []
        for arcs, current, nxt in zip(self._arcs, self._prices, self._prices[1:]):
            tight = [
                (i, dst)
                for i, dst, cost in arcs[state]
                if cost + nxt[dst] == current[state]
            ]
            arc_index, state = tight[0]
            arc_indices.append(arc_index)
        return arc_indices

    def _bid(self, depth: int, state: int) -> None:
        """Extend and contract a path until it reaches a settled node or none is reachable."""
        path = [(depth, state)]
        while path[-1] not in self._settled:
            depth, state = path[-1]
            next_prices = self._prices[depth + 1]
            min_cost = math.inf
            best_dst = None
            for _, dst, cost in self._arcs[depth][state]:
                if cost + next_prices[dst] < min_cost:
                    min_cost, best_dst = cost + next_prices[dst], dst
            if self._prices[depth][state] < min_cost:
                self._prices[depth][state] = min_cost
                if len(path) > 1:
                    path.pop()
            elif best_dst is None:
                return
            else:
                path.append((depth + 1, best_dst))
        self._settled.update(path)


def merge(layers: Sequence[Layer], n_states: int) -> list[Arc]:
    """Merge layers into one shortest-path arc per connected state pair, in path priority order."""
    paths = {}
    for goal in range(n_states):
        auction = Auction(layers, n_states, goal)
        for src in range(n_states):
            if (arc_indices := auction.trace(src)) is not None:
                cost = sum(layer[i].cost for layer, i in zip(layers, arc_indices))
                paths[Arc(src, goal, cost)] = arc_indices
    return sorted(paths, key=paths.get)


def _group_arcs_by_source(
    layer: Layer, n_states: int
) -> list[list[tuple[int, int, int]]]:
    """Build ``(index, dst, cost)`` adjacency lists, subtracting the layer's minimum cost."""
    min_cost = min(arc.cost for arc in layer)
    arcs = [[] for _ in range(n_states)]
    for arc_index, (src, dst, cost) in enumerate(layer):
        arcs[src].append((arc_index, dst, cost - min_cost))
    return arcs
