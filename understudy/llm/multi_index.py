"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector is quantized with its own codebook, and a cell is a pair of codewords. Two
codebooks of ``k`` codewords give ``k * k`` cells but need only ``2 * k`` distance computations.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from understudy.llm.arrays import Ragged, ranges

LLOYD_STEPS = 12

_BLOCK_ROWS = 2_048


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_codewords: int) -> Self:
        """Train both codebooks with k-means. The sample must already be in random order."""
        subvectors = np.hsplit(sample, [sample.shape[1] // 2])
        return cls(
            *(_k_means(half, min(num_codewords, len(sample))) for half in subvectors)
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells for each vector, nearest first."""
        return np.vstack(
            [self._traverse(block, num_probes) for block in _blocks(vectors)]
        )

    def _traverse(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm on a batch of vectors.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        Each step compares the first unvisited cell of every row and picks the nearest.
        """
        subvectors = np.hsplit(vectors, [self.first.shape[1]])
        distances = [
            _partial_squared_distances(*pair)
            for pair in zip(subvectors, (self.first, self.second))
        ]
        row_codes, column_codes = (
            np.argsort(dist, kind="stable") for dist in distances
        )
        row_costs, column_costs = map(np.sort, distances)
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)

        vector_idx = np.arange(len(vectors))
        visited_counts = np.zeros(row_costs.shape, np.int64)
        cells = np.empty((len(vectors), num_probes), np.int64)
        for step in range(num_probes):
            frontier = np.take_along_axis(
                column_costs, visited_counts[:, : step + 1], 1
            )
            row = (row_costs[:, : step + 1] + frontier).argmin(1)
            column = visited_counts[vector_idx, row]
            cells[:, step] = (
                row_codes[vector_idx, row] * len(self.second)
                + column_codes[vector_idx, column]
            )
            visited_counts[vector_idx, row] += 1
        return cells


def unit_vectors(vectors: Ragged, dimensions: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then zero-pad or truncate them to ``dimensions``."""
    values = vectors.values.astype(np.float64)
    row_indices = vectors.owners
    starts = vectors.offsets[:-1]
    # Scaling by a power of two is exact and keeps the squares within floating-point range.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1][row_indices]
    )
    values /= np.sqrt(vectors.sums(values * values))[row_indices]
    sizes = np.minimum(vectors.sizes, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < sizes[:, None]] = values[ranges(starts, sizes)]
    return matrix


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(LLOYD_STEPS):
        labels = np.hstack(
            [
                _partial_squared_distances(block, centroids).argmin(1)
                for block in _blocks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=num_clusters)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids * centroids).sum(1) - 2 * points @ centroids.T


def _blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, len(matrix) // _BLOCK_ROWS + 1)
