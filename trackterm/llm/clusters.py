"""Lightweight clustering models, fitted on a bounded sample, that assign vectors to index partitions."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from trackterm.llm.vectors import chunk_slices, random_isometry

MAX_CENTROIDS = 4_096
_KMEANS_ITERATIONS = 6
_ROW_BATCH_SIZE = 256


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return -0.5 times the squared distance to each centroid, up to an additive constant per point."""
    return points @ centroids.T - 0.5 * np.square(centroids).sum(axis=1)


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = np.empty(len(points), np.int32)
    for chunk in chunk_slices(len(points), _ROW_BATCH_SIZE):
        labels[chunk] = _centroid_scores(points[chunk], centroids).argmax(axis=1)
    return labels


def k_means(sample: np.ndarray, num_clusters: int, seed: int) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids. K-means++ seeding places few of them in any large near-duplicate group."""
    rng = np.random.default_rng(seed)
    candidates = sample[: 8 * num_clusters + 1024]
    chosen = [0]
    sq_distances = np.full(len(candidates), np.inf)
    sq_norms = np.square(candidates).sum(axis=1)
    while len(chosen) < min(num_clusters, len(candidates), MAX_CENTROIDS):
        sq_distances = np.clip(
            sq_norms + sq_norms[chosen[-1]] - 2 * candidates @ candidates[chosen[-1]],
            0,
            sq_distances,
        )
        if not sq_distances.any():
            break
        chosen.append(rng.choice(len(candidates), p=sq_distances / sq_distances.sum()))
    centroids = candidates[chosen]
    for _ in range(_KMEANS_ITERATIONS):
        labels = nearest_centroid(sample, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in sample.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class ProductClusters:
    """Product quantizer with one centroid per half of a rotated vector, so a small model has millions of clusters."""

    rotation: np.ndarray
    centroids: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: float, seed: int) -> ProductClusters:
        rotation = random_isometry(
            sample.shape[1], 2 * math.ceil(sample.shape[1] / 2), seed
        )
        num_centroids = max(2, round(math.sqrt(num_clusters)))
        return cls(
            rotation,
            [
                k_means(half, num_centroids, seed)
                for half in np.hsplit(sample @ rotation, 2)
            ],
        )

    def _borders(self, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per subspace, each point's nearest centroid and distance to the boundary with each other centroid."""
        subspaces = []
        for half, centroids in zip(
            np.hsplit(points @ self.rotation, 2), self.centroids
        ):
            scores = _centroid_scores(half, centroids)
            labels = scores.argmax(axis=1)
            centroid_scores = _centroid_scores(centroids[labels], centroids)
            centroid_distances = np.sqrt(
                2 * (centroid_scores.max(axis=1, keepdims=True) - centroid_scores)
            )
            subspaces.append(
                (
                    labels,
                    (scores.max(axis=1, keepdims=True) - scores)
                    / (centroid_distances + 1e-7),
                )
            )
        return subspaces

    def route(
        self, points: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's assigned cluster, and the (point, cluster) pairs with boundaries within ``margin``."""
        assignments, rows, probed = [], [], []
        for chunk in chunk_slices(len(points), _ROW_BATCH_SIZE):
            (left_labels, left_dists), (right_labels, right_dists) = self._borders(
                points[chunk]
            )
            row, left_probe = np.nonzero(left_dists <= margin)
            pair, right_probe = np.nonzero(
                np.hypot(left_dists[row, left_probe, None], right_dists[row]) <= margin
            )
            assignments.append(left_labels * MAX_CENTROIDS + right_labels)
            rows.append(chunk.start + row[pair])
            probed.append(left_probe[pair] * MAX_CENTROIDS + right_probe)
        return np.concatenate(assignments), np.concatenate(rows), np.concatenate(probed)

    def margin_to_meet(self, points: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the minimum margin at which either point in each pair probes the other's assigned cluster."""
        rows = np.arange(len(points))
        boundaries = (self._borders(points), self._borders(neighbours))
        margins = (
            np.hypot(
                *(
                    distances[rows, labels]
                    for (_, distances), (labels, _) in zip(source, target)
                )
            )
            for source, target in (boundaries, boundaries[::-1])
        )
        return np.minimum(*margins)
