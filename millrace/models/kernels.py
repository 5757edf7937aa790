"""Nystroem approximation: fit kernel machines as linear models on landmark features (Williams and Seeger, 2001).

An exact kernel machine compares all pairs of rows. Here each row is compared only with a few landmark rows, but
all rows are still used for training.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Kernel = Callable[[np.ndarray, np.ndarray], np.ndarray]


def radial_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the radial basis function (RBF) kernel. Assumes standardised features."""
    squared_distances = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.exp(-squared_distances / a.shape[1])


def cubic_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the degree-3 polynomial kernel. Assumes standardised features."""
    return (1 + a @ b.T / a.shape[1]) ** 3


@dataclass(frozen=True)
class LandmarkFeatures:
    """A feature map whose dot products approximate a kernel and are exact between landmarks."""

    kernel: Kernel
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, kernel: Kernel, landmarks: np.ndarray) -> "LandmarkFeatures":
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
        nonzero = eigenvalues > 1e-10 * max(eigenvalues[-1], 1)
        return cls(
            kernel, landmarks, eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self.kernel(features, self.landmarks) @ self.whitening
