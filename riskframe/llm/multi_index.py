"""Inverted multi-index quantiser (Babenko and Lempitsky, 2012) and exact cosine reranking.

Each half of a unit vector has its own codebook, and a cell is a pair of centroids. The squared distance to a cell is
the sum over both halves, so a heap can enumerate cells by increasing distance without scanning all of them.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 2048
_KMEANS_STEPS = 12
# Well above the rounding error of a matrix product, whose low-order bits depend on the row's position.
_SHORTLIST_MARGIN = 1e-9


@dataclass(frozen=True)
class Quantiser:
    halves: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Quantiser":
        """Normalise `sample` and run k-means on each deduplicated half. The result is independent of row order."""
        return cls(
            tuple(
                _kmeans(np.unique(half, axis=0), n_centroids)
                for half in _normalize_and_split(sample)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.halves[0]) * len(self.halves[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = map(
            _nearest_centroids, _normalize_and_split(vectors), self.halves
        )
        return first_codes * len(self.halves[1]) + second_codes

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells in order of increasing distance from `vector`."""
        distances = [
            row[0]
            for row in map(
                _centroid_distances, _normalize_and_split(vector[None]), self.halves
            )
        ]
        first_codes, second_codes = (
            np.argsort(half_dists, kind="stable").tolist() for half_dists in distances
        )
        first_dists, second_dists = (
            np.sort(half_dists).tolist() for half_dists in distances
        )
        # Push each pair when its left neighbour is popped or, in the first column, when the pair above is popped.
        heap = [(first_dists[0] + second_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield first_codes[row] * len(second_codes) + second_codes[column]
            if column + 1 < len(second_codes):
                heapq.heappush(
                    heap, (first_dists[row] + second_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(first_codes):
                heapq.heappush(
                    heap, (first_dists[row + 1] + second_dists[0], row + 1, 0)
                )


class Reranker:
    """Rerank candidates by exact cosine similarity. Equal vectors get equal scores, regardless of row or shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, _rescale(vectors)
        self.norms = _norms(self.vectors)

    def best(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and scores of the top `k` candidates, excluding `query_id`. Ties go to the smaller id."""
        query = _rescale(query[None])
        candidates = candidates[self.ids[candidates] != query_id]
        query_norm = _norms(query)
        if len(candidates) > k:
            approx_scores = (
                self.vectors[candidates]
                @ query[0]
                / (self.norms[candidates] * query_norm)
            )
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - _SHORTLIST_MARGIN
            ]
        scores = (self.vectors[candidates] * query).sum(axis=1) / (
            self.norms[candidates] * query_norm
        )
        order = np.lexsort((self.ids[candidates], -scores))[:k]
        return candidates[order], scores[order]


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, keeping squares in range without changing cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    vectors = np.pad(_rescale(vectors), ((0, 0), (0, vectors.shape[1] % 2)))
    return np.hsplit(vectors / _norms(vectors)[:, None], 2)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting each point's squared norm, which is constant across centroids."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(_KMEANS_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
