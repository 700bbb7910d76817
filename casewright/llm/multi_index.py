"""Product quantiser for an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector has its own codebook of K centroids, giving K x K cells. The distance between a query subvector
and a centroid is their negative inner product, so summing over both halves ranks the cells by the expected inner
product of their entries with the query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK_ROWS = 2048
_KMEANS_PASSES = 12


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.einsum("ij,ij->i", centroids, centroids) / 2
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [np.argmax(block @ centroids.T - half_sq_norms, axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[
        np.random.RandomState(0).permutation(len(unique_points))[:num_centroids]
    ]
    for _ in range(_KMEANS_PASSES):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the ``first`` and ``second`` vector halves. Cell ``i * len(second) + j`` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Codebooks:
        return cls(
            *(
                _fit_kmeans(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell ids by ascending total distance. The heap holds only the frontier, so stopping early saves work."""
        halves = np.array_split(query, 2)
        first_dists = -(self.first @ halves[0])
        second_dists = -(self.second @ halves[1])
        rows = np.argsort(first_dists, kind="stable")
        columns = np.argsort(second_dists, kind="stable")
        row_offsets = (rows * len(columns)).tolist()
        column_offsets = columns.tolist()
        first_dists = first_dists[rows].tolist()
        second_dists = second_dists[columns].tolist()
        frontier = [(first_dists[0] + second_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield row_offsets[row] + column_offsets[column]
            if column + 1 < len(second_dists):
                heapq.heappush(
                    frontier,
                    (first_dists[row] + second_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(first_dists):
                heapq.heappush(
                    frontier, (first_dists[row + 1] + second_dists[0], row + 1, 0)
                )
