"""K-means clustering (Lloyd's algorithm) from given initial centres."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from millrace.operators.batches import Blocks


@dataclass(frozen=True)
class KMeansResult:
    """The centres used for the last assignment and the updated centres. They are equal if the fit converged."""

    assigning: np.ndarray
    centres: np.ndarray
    iterations: int

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cluster and its distance to that cluster's final centre."""
        clusters = _find_nearest_centres(vectors, self.assigning)
        return clusters, np.linalg.norm(vectors - self.centres[clusters], axis=1)


def kmeans(
    vectors: DataFrame, initial_centres: np.ndarray, max_iterations: int
) -> KMeansResult:
    """Cluster a single array column. Ties go to the lowest cluster index, and empty clusters keep their centre."""
    result = KMeansResult(initial_centres, initial_centres.astype(float), 0)
    with Blocks(vectors) as blocks:
        for iteration in range(1, max_iterations + 1):
            centres = result.centres
            sums, counts = blocks.total(
                lambda block: _cluster_sums(block.astype(float), centres)
            )
            result = KMeansResult(
                centres,
                np.where(counts > 0, sums / np.maximum(counts, 1), centres),
                iteration,
            )
            if np.array_equal(result.centres, centres):
                break
    return result


def _find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * (vectors @ centres.T)).argmin(axis=1)


def _cluster_sums(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    membership = (
        _find_nearest_centres(vectors, centres) == np.arange(len(centres))[:, None]
    ).astype(float)
    return membership @ vectors, membership.sum(axis=1, keepdims=True)
