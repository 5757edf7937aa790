"""Numerically stable means and co-moments that can be merged across tasks (Chan, Golub and LeVeque, 1983)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from millrace.operators.batches import total


@dataclass(frozen=True)
class Moments:
    """The row count, column means and scatter matrix (summed products of deviations from the mean).

    For a constant column, the mean is exactly its value and its scatter entries are exactly 0.
    """

    count: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray | None = None) -> "Moments":
        if weights is not None:
            values = values[weights > 0]
            weights = weights[weights > 0]
        if not len(values):
            return cls(0, np.zeros(values.shape[1]), np.zeros((values.shape[1],) * 2))
        origin = values[0].astype(float)
        centred = values - origin
        offset = np.average(centred, axis=0, weights=weights)
        centred -= offset
        if weights is None:
            return cls(len(values), origin + offset, centred.T @ centred)
        return cls(weights.sum(), origin + offset, (centred.T * weights) @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        other_fraction = other.count / count
        between_scatter = np.outer(delta, delta) * (self.count * other_fraction)
        return Moments(
            count,
            self.mean + delta * other_fraction,
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, columns: Sequence[int]) -> "Moments":
        return Moments(
            self.count, self.mean[list(columns)], self.scatter[np.ix_(columns, columns)]
        )

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diag(self.scatter) / max(self.count, 1))

    @property
    def inverse_deviation(self) -> np.ndarray:
        """The scale factors that standardise the centred columns; 0 for constant columns."""
        std = self.deviation
        return np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 for entries involving a constant column."""
        return (
            self.scatter
            / max(self.count, 1)
            * np.outer(self.inverse_deviation, self.inverse_deviation)
        )

    @property
    def products(self) -> np.ndarray:
        """The Gram matrix of the uncentred columns, with an intercept column of ones prepended."""
        mean = np.concatenate([[1.0], self.mean])
        return np.pad(self.scatter, (1, 0)) + self.count * np.outer(mean, mean)


def moments(df: DataFrame, *columns: Column | str) -> Moments | None:
    """Compute the moments of concatenated numeric and array columns in one pass. Return None for empty input."""
    return total(
        df.select(*columns), lambda *values: Moments.of(np.column_stack(values))
    )
