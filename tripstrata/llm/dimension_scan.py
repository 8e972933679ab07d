"""Numerical routines for vector search: an inverted file (IVF) index and an adaptive list scan.

Vectors are L2-normalized and randomly rotated. The first m of D dimensions then account for a
Beta(m/2, (D-m)/2) fraction of any squared distance. A scan reads the dimensions in blocks, and
after each block it tests the hypothesis that a candidate is within the distance threshold. Most
are pruned long before the last block (Gao and Long 2023, "High-Dimensional Approximate Nearest
Neighbor Search with Reliable and Efficient Distance Comparison Operations").
"""

from typing import NamedTuple

import numpy as np

_BLOCK_DIMENSIONS = 16
_CLUSTERING_STEPS = 10
_CALIBRATION_QUERIES = 256
_NULL_DRAWS = 100_000
# Tolerance for float32 rounding error in distances, so that ties are never pruned.
_SLACK = 1e-4


class IVFIndex(NamedTuple):
    """A rotation matrix, the list centroids in rotated space, and the number of lists to probe."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int


def fit_index(
    sample: np.ndarray, num_lists: int, k: int, recall: float, seed: int
) -> IVFIndex:
    """Cluster a sample with spherical k-means and tune the probe count for the target recall."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))
    unit_vectors, _ = rotate_and_normalize(sample, rotation)
    distinct = np.unique(unit_vectors, axis=0)
    centroids = distinct[rng.permutation(len(distinct))[:num_lists]]
    for _ in range(_CLUSTERING_STEPS):
        sums = centroids * np.float32(1e-3)
        np.add.at(
            sums, find_nearest_lists(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return IVFIndex(
        rotation,
        centroids,
        _estimate_nprobe(sample, unit_vectors, centroids, k, recall),
    )


def rotate_and_normalize(
    vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotated unit vectors and the original norms. Vectors must be non-zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return ((scaled / norms) @ rotation).astype(np.float32), (max_abs * norms)[:, 0]


def find_nearest_lists(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the `count` nearest inverted lists for each unit vector, nearest first."""
    list_ids = []
    for batch in np.array_split(unit_vectors, len(unit_vectors) // 1024 + 1):
        dists = -batch @ centroids.T
        list_ids.append(
            dists.argmin(axis=1)[:, None]
            if count == 1
            else dists.argsort(axis=1)[:, :count]
        )
    return np.concatenate(list_ids)


def estimate_distance_ratio_thresholds(
    dimensions: int, significance: float
) -> np.ndarray:
    """Estimate each block's `1 - significance` quantile of partial over full squared distance."""
    prefix_dims = np.arange(_BLOCK_DIMENSIONS, dimensions, _BLOCK_DIMENSIONS)
    if not significance:
        return np.ones(len(prefix_dims) + 1)
    rng = np.random.default_rng(0)
    samples = (rng.beta(m / 2, (dimensions - m) / 2, _NULL_DRAWS) for m in prefix_dims)
    return np.array(
        [*(np.quantile(ratios, 1 - significance) for ratios in samples), 1.0]
    )


class InvertedListScanner:
    """Search one inverted list, whose vectors are rotated and stored in column blocks."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        thresholds: np.ndarray,
    ):
        self._ids, self._columns = ids, vectors.T.copy()
        self._rotation = rotation
        self._shares = thresholds
        unit_vectors, self._lengths = rotate_and_normalize(vectors, rotation)
        self._blocks = _split_column_blocks(unit_vectors)

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> dict:
        """Return each query's top `k` vectors with inner product >= its minimum, except itself."""
        rows, candidates = self._survivors(queries, min_scores)
        scores = np.zeros(len(rows))
        for query_column, column in zip(queries.T, self._columns):
            scores += query_column[rows] * column[candidates]
        valid = np.flatnonzero(
            (scores >= min_scores[rows]) & (ids[rows] != self._ids[candidates])
        )
        order = valid[
            np.lexsort((self._ids[candidates[valid]], -scores[valid], rows[valid]))
        ]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        return {
            "query_id": ids[rows[top_k]],
            "vec_id": self._ids[candidates[top_k]],
            "score": scores[top_k],
        }

    def _survivors(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices that remain after partial-distance pruning."""
        unit_vectors, norms = rotate_and_normalize(queries, self._rotation)
        blocks = _split_column_blocks(unit_vectors)
        # A pair reaches the minimum score iff its unit vectors are within this squared distance.
        radii = 2 - 2 * (min_scores / norms)[:, None] / self._lengths + _SLACK
        partial_dists = _squared_norms(blocks[0])[:, None] + _squared_norms(
            self._blocks[0]
        )
        partial_dists -= 2 * blocks[0] @ self._blocks[0].T
        rows, candidates = np.nonzero(partial_dists <= radii * self._shares[0])
        partial_dists = partial_dists[rows, candidates]
        radii = radii[rows, candidates]
        for query_block, list_block, ratio in zip(
            blocks[1:], self._blocks[1:], self._shares[1:]
        ):
            partial_dists += _squared_norms(
                query_block.take(rows, axis=0) - list_block.take(candidates, axis=0)
            )
            active = np.flatnonzero(partial_dists <= radii * ratio)
            rows = rows[active]
            candidates = candidates[active]
            partial_dists = partial_dists[active]
            radii = radii[active]
        return rows, candidates


def _split_column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    starts = range(0, vectors.shape[1], _BLOCK_DIMENSIONS)
    return [vectors[:, start : start + _BLOCK_DIMENSIONS].copy() for start in starts]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _estimate_nprobe(
    sample: np.ndarray,
    unit_vectors: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate the probe count needed for `recall`, using brute-force search within the sample."""
    assignments = find_nearest_lists(unit_vectors, centroids, 1)[:, 0]
    probe_orders = find_nearest_lists(
        unit_vectors[:_CALIBRATION_QUERIES], centroids, len(centroids)
    )
    probe_ranks = [0]
    for query, order in enumerate(probe_orders):
        neighbors = np.argsort(-(sample @ sample[query]))[: k + 1]
        probe_ranks.extend(
            np.argsort(order)[assignments[neighbors[neighbors != query][:k]]]
        )
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1
