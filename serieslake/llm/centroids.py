"""The in-memory part of a vector index: balanced centroids and a nearest-neighbour search graph.

All vectors are L2-normalized, and distances are cosine distances (1 - cosine similarity).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEAREST_EDGES = 16
_ENTRY_NODES = 16
# With a narrower beam, the search often stops before reaching the nearest nodes.
_MIN_BEAM_WIDTH = 16
_SPLIT_STEPS = 6
_KMEANS_ITERATIONS = 6
# Cosine similarity penalty added per iteration to a cluster of twice the average size.
_SIZE_PENALTY = 0.03
_BATCH_SIZE = 1024


def fit_balanced_centroids(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of `k` similarly sized clusters, given at least `k` distinct vectors.

    Initializes by balanced bisection, then refines with k-means, penalizing large clusters.
    """
    clusters = _bisect(vectors, k, rng)
    centroids = np.array(
        [_normalize(cluster.sum(axis=0), cluster[0]) for cluster in clusters]
    )
    penalties = np.zeros(k, vectors.dtype)
    for _ in range(_KMEANS_ITERATIONS):
        batch_scores = (
            batch @ centroids.T - penalties for batch in _split_into_batches(vectors)
        )
        labels = np.concatenate([scores.argmax(axis=1) for scores in batch_scores])
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, labels, vectors)
        centroids = np.array(
            [_normalize(*pair) for pair in zip(cluster_sums, centroids)]
        )
        penalties += _SIZE_PENALTY * (
            np.bincount(labels, minlength=k) * k / len(labels) - 1
        )
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids, with a few long-range `edges` for connectivity."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph for the given centroids."""
        nodes = np.arange(len(centroids))
        strides = 4 ** np.arange((len(nodes).bit_length() + 1) // 2)
        edges = []
        for batch in _split_into_batches(nodes):
            scores = centroids[batch] @ centroids.T
            rows = np.arange(len(batch))[:, None]
            scores[rows, (batch[:, None] + strides) % len(nodes)] = np.inf
            scores[rows, batch[:, None]] = -np.inf
            edges.append(
                np.argsort(-scores, axis=1)[:, : _NEAREST_EDGES + len(strides)].copy()
            )
        return cls(centroids, np.concatenate(edges))

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's `beam` nearest centroids and distances, as found by beam search."""
        beam_width = min(max(beam, _MIN_BEAM_WIDTH), len(self.centroids))
        results = [
            self._walk(batch, beam_width) for batch in _split_into_batches(vectors)
        ]
        nodes, distances = map(np.concatenate, zip(*results))
        return nodes[:, :beam], distances[:, :beam]

    def _walk(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        vectors = vectors.astype(np.float32)
        num_nodes = len(self.centroids)
        nodes = np.zeros((len(vectors), beam), int)
        distances = np.full(nodes.shape, np.inf)
        is_open = np.zeros(nodes.shape, bool)
        is_visited = np.zeros((len(vectors), num_nodes), bool)
        rows = np.arange(len(vectors))
        candidates = np.tile(
            np.arange(0, num_nodes, -(-num_nodes // _ENTRY_NODES)), (len(rows), 1)
        )
        while len(rows):
            is_new = ~is_visited[rows[:, None], candidates]
            is_visited[rows[:, None], candidates] = True
            similarities = np.einsum(
                "rvd,rd->rv", self.centroids[candidates], vectors[rows]
            )
            candidate_distances = np.maximum(1 - similarities, 1e-6)
            merged = np.hstack(
                [distances[rows], np.where(is_new, candidate_distances, np.inf)]
            )
            top_k = np.argsort(merged, axis=1, kind="stable")[:, :beam]
            distances[rows] = np.take_along_axis(merged, top_k, axis=1)
            nodes[rows] = np.take_along_axis(
                np.hstack([nodes[rows], candidates]), top_k, axis=1
            )
            is_open[rows] = np.take_along_axis(
                np.hstack([is_open[rows], is_new]), top_k, axis=1
            )
            rows = rows[is_open[rows].any(axis=1)]
            next_idx = is_open[rows].argmax(axis=1)
            is_open[rows, next_idx] = False
            candidates = self.edges[nodes[rows, next_idx]]
        return nodes, distances

    def homes(
        self, vectors: np.ndarray, max_replicas: int, max_ratio: float
    ) -> np.ndarray:
        """Return each vector's cluster assignments, nearest first and padded with -1.

        A boundary vector is replicated to clusters within `max_ratio` times its nearest distance.
        A cluster is skipped if it is closer to an already selected cluster than to the vector,
        since a query that probes one would usually probe the other too.
        """
        nodes, distances = self.search(vectors, 3 * max_replicas)
        is_assigned = distances <= max_ratio * distances[:, :1]
        for rank in range(1, nodes.shape[1]):
            previous = self.centroids[nodes[:, :rank]]
            current = self.centroids[nodes[:, rank]]
            is_closer = (
                1 - np.einsum("red,rd->re", previous, current)
                < distances[:, rank, None]
            )
            is_assigned[:, rank] &= ~(is_closer & is_assigned[:, :rank]).any(axis=1)
        selected = np.argsort(~is_assigned, axis=1, kind="stable")[:, :max_replicas]
        return np.take_along_axis(np.where(is_assigned, nodes, -1), selected, axis=1)


def _bisect(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    if k == 1:
        return [vectors]
    split_idx = len(vectors) * (k // 2) // k
    order = rng.permutation(len(vectors))
    for _ in range(_SPLIT_STEPS):
        axis = vectors[order[split_idx:]].mean(axis=0) - vectors[
            order[:split_idx]
        ].mean(axis=0)
        order = np.argsort(vectors @ axis, kind="stable")
    left_clusters = _bisect(vectors[order[:split_idx]], k // 2, rng)
    return left_clusters + _bisect(vectors[order[split_idx:]], k - k // 2, rng)


def _normalize(vector: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vector)
    return vector / norm if norm > 0 else fallback


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_SIZE, len(rows), _BATCH_SIZE))
