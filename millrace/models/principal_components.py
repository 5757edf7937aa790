"""Principal component analysis (PCA) from precomputed moments."""

from dataclasses import dataclass

import numpy as np

from millrace.models.moments import Moments


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model with one row of ``loadings`` per component, ordered by descending sample variance."""

    mean: np.ndarray
    scale: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(
        cls, moments: Moments, num_components: int, standardise: bool = False
    ) -> "PrincipalComponents":
        scale = moments.inverse_deviation if standardise else np.ones(len(moments.mean))
        covariance = (
            moments.scatter * np.outer(scale, scale) / max(moments.count - 1, 1)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        loadings = eigenvectors.T[::-1][:num_components]
        # An eigenvector's sign is arbitrary; making its largest-magnitude entry positive keeps runs comparable.
        signs = np.sign(
            loadings[np.arange(len(loadings)), np.abs(loadings).argmax(axis=1)]
        )
        explained_variance = np.maximum(eigenvalues[::-1][:num_components], 0)
        return cls(
            moments.mean,
            scale,
            loadings * signs[:, None],
            explained_variance,
            float(np.trace(covariance)),
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.mean) * self.scale) @ self.loadings.T
