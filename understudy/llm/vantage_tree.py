"""A per-shard vantage-point tree (Yianilos, 1993) with batched search.

The inner product is not a metric, so vectors are scaled into the unit ball and augmented with an
extra coordinate that puts them on the unit sphere (Bachrach et al., 2014). A larger inner product
with a query then corresponds to a smaller distance from the normalized query.

The tree is stored implicitly in the row order. Each node is a contiguous range: its vantage point,
then the outer half of the remaining rows (at or beyond its radius), then the inner half.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

LEAF_SIZE = 64

# Floating-point tolerances for distances on the sphere and the cosines they are derived from.
DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12


class Hits(NamedTuple):
    """(query, tree row) pairs with their inner products.

    ``gaps`` holds lower bounds on the query-to-row distances, from the triangle inequality.
    """

    queries: np.ndarray
    rows: np.ndarray
    gaps: np.ndarray
    scores: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        return self._make(column[indexer] for column in self)


def build_tree_layout(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's row order and each vantage point's radius. Vectors must be non-zero."""
    scaled = vectors / norms(vectors).max()
    extra_coords = np.sqrt(np.maximum(1 - np.square(scaled).sum(1), 0))
    points = np.column_stack([scaled, extra_coords])
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > LEAF_SIZE:
            descendants = order[start + 1 : end]
            distances = cosine_to_euclidean(points[descendants] @ points[order[start]])
            # Sort descending so each half starts with its farthest point, a good vantage point.
            descending_order = np.argsort(-distances, kind="stable")
            descendants[:] = descendants[descending_order]
            middle = _split_index(start, end)
            radii[start] = distances[descending_order[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero vectors, rescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class VantageTree:
    """Vectors in tree order, with their radii.

    Score ties go to the row with the smaller ``precedence``. ``copy_no`` is the number of rows
    with an identical vector and a smaller precedence.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        precedence: np.ndarray,
        copy_no: np.ndarray,
    ) -> None:
        self.vectors = vectors
        self.radii = radii
        self.precedence = precedence
        self.copy_no = copy_no
        self.scale = norms(vectors).max()


class KnnSearch:
    """A single batched tree search for each query's ``k`` largest inner products.

    Each query excludes its own row, given in ``self_rows``, and scores below its ``min_scores``
    entry. A node is pruned if its distance lower bound times ``pruning_factor`` exceeds the
    distance to the query's current k-th best row.
    """

    def __init__(
        self,
        tree: VantageTree,
        queries: np.ndarray,
        self_rows: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        pruning_factor: float,
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._own_rows = self_rows
        self._floors = min_scores.copy()
        self._k = k
        self._factor = pruning_factor
        # Only the first k + 1 copies of a vector can reach the top k (one may be a self-match).
        self._may_win = tree.copy_no <= k
        self._best = Hits(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
        )
        self.scales = norms(queries) * tree.scale
        self.comparisons = 0

    def run(self) -> Hits:
        """Return the top hits per query, nearest first. Nodes containing a query are searched first."""
        for is_first_pass in (True, False):
            pending, pending_count = [], 0
            for hits in self._descend(is_first_pass):
                pending.append(hits)
                pending_count += len(hits.rows)
                if 2 * pending_count > self._k * len(self._queries):
                    self._keep_best(pending)
                    pending, pending_count = [], 0
            self._keep_best(pending)
        return self._best

    def _descend(self, is_first_pass: bool) -> Iterator[Hits]:
        """Yield hits from nodes whose distance lower bound is zero (first pass) or positive (second)."""
        vectors = self._tree.vectors
        query_ids = np.arange(len(self._queries))
        stack = [(0, len(vectors), query_ids, np.zeros(len(query_ids)))]
        while stack:
            start, end, active_ids, lower_bounds = stack.pop()
            search_radii = (
                cosine_to_euclidean(self._floors[active_ids] / self.scales[active_ids])
                + DISTANCE_TOLERANCE
            )
            should_visit = (
                lower_bounds == 0
                if is_first_pass
                else lower_bounds * self._factor <= search_radii
            )
            active_ids = active_ids[should_visit]
            lower_bounds = lower_bounds[should_visit]
            if not len(active_ids) or not self._may_win[start:end].any():
                continue
            is_leaf = end - start <= LEAF_SIZE
            products = (
                self._queries[active_ids]
                @ vectors[start : end if is_leaf else start + 1].T
            )
            self.comparisons += products.size
            yield self._hits(
                active_ids,
                lower_bounds,
                start,
                products,
                is_due=(lower_bounds == 0) == is_first_pass,
            )
            if not is_leaf:
                margins = (
                    cosine_to_euclidean(products[:, 0] / self.scales[active_ids])
                    - self._tree.radii[start]
                )
                middle = _split_index(start, end)
                stack.append(
                    (start + 1, middle, active_ids, np.maximum(lower_bounds, -margins))
                )
                stack.append(
                    (middle, end, active_ids, np.maximum(lower_bounds, margins))
                )

    def _hits(
        self,
        active_ids: np.ndarray,
        lower_bounds: np.ndarray,
        start: int,
        products: np.ndarray,
        is_due: np.ndarray,
    ) -> Hits:
        """Return the hits that meet their query's minimum score, rescored by sequential summation.

        Matrix multiplication may round identical vectors differently, so they would no longer tie.
        """
        thresholds = (
            self._floors[active_ids] - _COSINE_TOLERANCE * self.scales[active_ids]
        )
        query_positions, rows = np.nonzero(
            products >= np.where(is_due, thresholds, np.inf)[:, None]
        )
        rows += start
        is_eligible = self._may_win[rows] & (
            rows != self._own_rows[active_ids[query_positions]]
        )
        query_positions = query_positions[is_eligible]
        rows = rows[is_eligible]
        query_ids = active_ids[query_positions]
        scores = np.cumsum(self._queries[query_ids] * self._tree.vectors[rows], axis=1)[
            :, -1
        ]
        return Hits(query_ids, rows, lower_bounds[query_positions], scores).take(
            scores >= self._floors[query_ids]
        )

    def _keep_best(self, pending: list[Hits]) -> None:
        hits = Hits._make(map(np.concatenate, zip(self._best, *pending)))
        hits = hits.take(
            np.lexsort((self._tree.precedence[hits.rows], -hits.scores, hits.queries))
        )
        ranks = np.arange(len(hits.rows)) - np.searchsorted(hits.queries, hits.queries)
        kth_hits = hits.take(ranks == self._k - 1)
        self._floors[kth_hits.queries] = kth_hits.scores
        self._best = hits.take(ranks < self._k)


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2
