"""Inverted file with product-quantised residuals (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, TPAMI 2011)."""

from __future__ import annotations

import math

import numpy as np

_CODEBOOK_SIZE = 256
_ROWS_PER_BATCH = 2048


class ProductQuantiser:
    """IVF-PQ quantiser with one coarse centroid per inverted list and one codebook per residual subspace.

    A vector probes every list whose centroid is within `slack` of its nearest centroid's squared distance. `slack` is
    the smallest value at which a `recall` fraction of pairs with cosine similarity exactly `threshold` is found,
    meaning that one vector probes the other's list. Recall is higher for closer pairs. It is calibrated on synthetic
    pairs, built by rotating each sample vector towards another by the threshold angle.
    """

    def __init__(
        self,
        sample: np.ndarray,
        lists: int,
        subspaces: int,
        threshold: float,
        recall: float,
    ) -> None:
        rng = np.random.default_rng(0)
        sample = rng.permutation(sample)
        self.centres = _fit_k_means(sample, lists)
        residuals = (
            sample[: 32 * _CODEBOOK_SIZE]
            - self.centres[
                _find_nearest_centroids(sample[: 32 * _CODEBOOK_SIZE], self.centres)
            ]
        )
        self.codebooks = np.stack(
            [
                _fit_k_means(subvectors, _CODEBOOK_SIZE)
                for subvectors in np.split(residuals, subspaces, axis=1)
            ]
        )

        required_slacks = []
        for batch in np.array_split(sample, math.ceil(len(sample) / _ROWS_PER_BATCH)):
            orthogonal = np.roll(batch, 1, axis=0) + rng.normal(0, 1e-3, batch.shape)
            orthogonal -= batch * (batch * orthogonal).sum(axis=1, keepdims=True)
            orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-30
            batch_gaps = self._gaps(batch)
            rotated_gaps = self._gaps(
                threshold * batch + math.sqrt(1 - threshold**2) * orthogonal
            )
            rows = np.arange(len(batch))
            required_slacks.append(
                np.minimum(
                    batch_gaps[rows, rotated_gaps.argmin(axis=1)],
                    rotated_gaps[rows, batch_gaps.argmin(axis=1)],
                )
            )
        self.slack = (
            float(np.quantile(np.concatenate(required_slacks), recall, method="higher"))
            + 1e-5
        )

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]

    def encode(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, mask of lists to probe, PQ code and L2 reconstruction error."""
        gaps = self._gaps(vectors)
        list_ids = gaps.argmin(axis=1)
        subvectors = np.split(
            vectors - self.centres[list_ids], len(self.codebooks), axis=1
        )
        codes = [
            _find_nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks, strict=True)
        ]
        errors = np.hstack(
            [
                subvector - codebook[code]
                for subvector, codebook, code in zip(
                    subvectors, self.codebooks, codes, strict=True
                )
            ]
        )
        return (
            list_ids,
            gaps <= self.slack,
            np.stack(codes, axis=1).astype(np.uint8),
            np.linalg.norm(errors, axis=1),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from a list's codes (rows) to queries (columns) using lookup tables."""
        residuals = queries - self.centres[list_id]
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        for subvector, codebook, code in zip(
            subvectors, self.codebooks, codes.T, strict=True
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subvector.T
            distances += lookup_table[code]
        return distances

    def _gaps(self, vectors: np.ndarray) -> np.ndarray:
        distances = _shifted_distances(vectors, self.centres)
        return distances - distances.min(axis=1, keepdims=True)


def _shifted_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
    return np.concatenate(
        [_shifted_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_k_means(
    points: np.ndarray, n_clusters: int, n_iterations: int = 8
) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first `n_clusters` points. `points` must already be shuffled."""
    centroids = points[:n_clusters].copy()
    for _ in range(n_iterations):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
