"""IVF-PQ: inverted lists with product-quantized residuals (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from rxcadence.llm.arrays import resize_columns

CODES_PER_SUBSPACE = 256

_KMEANS_ROUNDS = 6
_ROWS_PER_PRODUCT = 1024
_TRIAL_PAIRS = 2000

# A neighbor in a random direction is offset by about radius / sqrt(dimensions) along any one axis.
_MIN_MARGIN_IN_OFFSETS = 3.0


@dataclass(frozen=True)
class ProductQuantizer:
    """An IVF-PQ index of unit vectors. Each vector is assigned to its nearest centroid and encoded
    as one code per codebook. It probes every list whose boundary with its own is within `margin`.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        subspace_dimensions: int,
        radius: float,
        recall: float,
    ) -> ProductQuantizer:
        """Train on randomly ordered unit vectors, targeting `recall` for pairs `radius` apart."""
        n_subspaces = math.ceil(sample.shape[1] / subspace_dimensions)
        sample = resize_columns(sample, n_subspaces * subspace_dimensions).astype(
            np.float32
        )
        centroids = np.unique(_kmeans(sample, n_lists), axis=0)
        residuals = np.hsplit(
            sample - centroids[_nearest_centroids(sample, centroids)], n_subspaces
        )
        codebooks = [_kmeans(residual, CODES_PER_SUBSPACE) for residual in residuals]
        margin = _estimate_probe_margin(sample, centroids, radius, recall)
        return cls(centroids, np.stack(codebooks), margin)

    def fitted_width(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Truncate or pad vectors to the index dimension. Truncation never increases distances."""
        return resize_columns(unit_vectors, self.centroids.shape[1]).astype(np.float32)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ codes and reconstruction error."""
        list_ids = _nearest_centroids(vectors, self.centroids)
        residuals = np.hsplit(vectors - self.centroids[list_ids], len(self.codebooks))
        codes = [
            _nearest_centroids(residual, codebook)
            for residual, codebook in zip(residuals, self.codebooks)
        ]
        errors = np.hstack(
            [
                r - codebook[code]
                for r, codebook, code in zip(residuals, self.codebooks, codes)
            ]
        )
        return (
            list_ids,
            np.column_stack(codes).astype(np.uint8),
            np.linalg.norm(errors, axis=1),
        )

    def probes(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the inverted lists each vector probes, including its own."""
        return _boundary_distances(vectors, list_ids, self.centroids) <= self.margin

    def squared_distances(
        self, vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric squared distances to a list's codes, using one lookup per subspace."""
        distances = np.zeros((len(codes), len(vectors)), np.float32)
        residuals = np.hsplit(vectors - self.centroids[list_id], len(self.codebooks))
        for residual, codebook, code in zip(residuals, self.codebooks, codes.T):
            distances += _squared_distances(codebook, residual)[code]
        return distances.T


def _estimate_probe_margin(
    sample: np.ndarray, centroids: np.ndarray, radius: float, recall: float
) -> float:
    """Estimate the margin needed to find neighbors across list boundaries at the target `recall`.

    Each trial moves a vector by `radius` toward or away from its nearest neighbor, because the data
    vary in that direction. A margin equal to `radius` guarantees that no pair is missed.
    """
    queries = sample[: _TRIAL_PAIRS // 2]
    cosines = queries @ sample.T
    cosines[cosines > 1 - 1e-5] = -1
    neighbors = sample[cosines.argmax(axis=1)]
    tangents = neighbors - queries * np.einsum("ij,ij->i", queries, neighbors)[:, None]
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    cosine = 1 - radius**2 / 2
    distances = _boundary_distances(
        queries, _nearest_centroids(queries, centroids), centroids
    )
    required_margins = [
        distances[
            np.arange(len(queries)),
            _nearest_centroids(cosine * queries + sine * tangents, centroids),
        ]
        for sine in (math.sqrt(1 - cosine**2), -math.sqrt(1 - cosine**2))
    ]
    min_margin = _MIN_MARGIN_IN_OFFSETS * radius / math.sqrt(sample.shape[1])
    return (
        radius
        if recall >= 1
        else min(radius, max(min_margin, float(np.quantile(required_margins, recall))))
    )


def _boundary_distances(
    vectors: np.ndarray, list_ids: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return each vector's distance to the bisecting planes between its centroid and the others."""
    centroids = centroids.astype(np.float64)
    sq_distances = _squared_distances(vectors.astype(np.float64), centroids)
    deltas = sq_distances - sq_distances[np.arange(len(vectors)), list_ids][:, None]
    return deltas / np.sqrt(
        4 * _squared_distances(centroids[list_ids], centroids).clip(min=1e-12)
    )


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ROUNDS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    blocks = np.split(points, range(_ROWS_PER_PRODUCT, len(points), _ROWS_PER_PRODUCT))
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.add.outer(
        np.square(left).sum(axis=1), np.square(right).sum(axis=1)
    )
    return sq_norm_sums - (2 * left) @ right.T
