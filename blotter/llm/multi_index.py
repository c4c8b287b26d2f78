"""Inverted multi-index (Babenko and Lempitsky, 2012) for maximum inner product search.

Each half of a vector is quantised with a separate codebook, and the pair of nearest centroids is
the vector's *cell*, so two small codebooks define a large number of cells. An inner product is the
sum of the inner products of the two halves. With the negative inner product as the distance, a
query's distance to a cell is therefore the sum of two centroid distances. This lets a heap yield
cells nearest first without evaluating distant ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import concat_ranges

_KMEANS_ITERATIONS = 12
_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second vector halves, with the same number for each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int = 0) -> "Codebooks":
        rng = np.random.default_rng(seed)
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_kmeans(half, num_centroids, rng) for half in halves))

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in ascending order of summed centroid distance to the query."""
        num_centroids, (first, second) = len(self.first), np.array_split(query, 2)
        distances = [-self.first @ first, -self.second @ second]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heap[0]
            yield rows[row] * num_centroids + columns[column]
            if column + 1 < num_centroids:
                heapreplace(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            else:
                heappop(heap)
            if column == 0 and row + 1 < num_centroids:
                heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix, zero-padding short vectors."""
    matrix = np.zeros(len(vectors) * dimensions)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[concat_ranges(np.arange(len(vectors)) * dimensions, lengths)] = (
        pc.list_flatten(vectors)
    )
    return matrix.reshape(len(vectors), dimensions)


def select_top_k_pairs(
    queries: np.ndarray,
    entries: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, entry index and exact score for each query's top ``k`` finite ``scores``.

    Matrix multiplication may round the same sum differently at different positions. Scores near or
    above the cutoff are recomputed in a fixed summation order so that equal vectors tie exactly.
    """
    cutoff_idx = max(0, scores.shape[1] - k)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(entries).max()
    cutoff = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance
    query_idx, entry_idx = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))
    exact_scores = np.zeros(len(query_idx))
    for query_values, entry_values in zip(queries.T, entries.T):
        exact_scores += query_values[query_idx] * entry_values[entry_idx]
    order = np.lexsort((ids[entry_idx], -exact_scores, query_idx))
    order = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[order], entry_idx[order], exact_scores[order]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, 1 + len(points) // _ROW_BATCH_SIZE)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    if not len(points):
        return np.zeros((num_centroids, points.shape[1]))
    centroids = points[
        rng.choice(len(points), num_centroids, replace=len(points) < num_centroids)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=num_centroids)
        for coord, values in zip(centroids.T, points.T):
            np.divide(
                np.bincount(labels, values, num_centroids),
                sizes,
                out=coord,
                where=sizes > 0,
            )
    return centroids
