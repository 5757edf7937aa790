"""Linear regression from moments.

The moments are sufficient statistics for squared error. One pass over the data is therefore enough
for any number of feature subsets, penalties and solver iterations.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from millrace.functions.numbers import column
from millrace.models import ConvergenceError
from millrace.models.moments import Moments

# Correlation matrix eigenvalues at or below this threshold are treated as 0.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one output per entry of ``intercept`` and column of ``weights``."""

    intercept: np.ndarray
    weights: np.ndarray

    @property
    def coefficients(self) -> np.ndarray:
        """The first output's intercept, followed by its weights."""
        return np.append(self.intercept[0], self.weights[:, 0])

    def output(self, index: int) -> "LinearModel":
        return LinearModel(self.intercept[[index]], self.weights[:, [index]])

    def predict(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def prediction(self, *features: Column | str) -> Column:
        """Return the first output's prediction as a Column expression."""
        terms = (
            column(feature) * float(weight)
            for feature, weight in zip(features, self.weights[:, 0], strict=True)
        )
        return sum(terms, lit(float(self.intercept[0])))

    @classmethod
    def from_document(cls, document: dict) -> "LinearModel":
        return cls(np.array(document["intercept"]), np.array(document["weights"]))


def rank(correlation: np.ndarray) -> int:
    return int((np.linalg.eigvalsh(correlation) > RANK_TOLERANCE).sum())


def least_squares(
    moments: Moments, num_targets: int = 1, shrinkage: float = 0.0
) -> LinearModel:
    """Regress the last ``num_targets`` columns on the others, choosing the minimum-norm standardised solution.

    ``shrinkage`` is a ridge penalty on the standardised weights, relative to the mean squared error.
    """
    scale = moments.inverse_deviation[:-num_targets, None]
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.correlation[:-num_targets, :-num_targets]
    )
    nonzero = eigenvalues > RANK_TOLERANCE
    inverse = (
        eigenvectors[:, nonzero] / (eigenvalues[nonzero] + shrinkage)
    ) @ eigenvectors[:, nonzero].T
    covariances = moments.scatter[:-num_targets, -num_targets:] / max(moments.count, 1)
    weights = scale * (inverse @ (scale * covariances))
    return LinearModel(
        moments.mean[-num_targets:] - moments.mean[:-num_targets] @ weights, weights
    )


def has_unique_fit(moments: Moments) -> bool:
    """Return whether least squares for the last column has a unique solution."""
    return rank(moments.correlation[:-1, :-1]) == len(moments.mean) - 1


def mean_squared_errors(moments: Moments, model: LinearModel) -> np.ndarray:
    """Return the mean squared error of each model output on the data summarised by ``moments``.

    The data must have either one target per output or a single target shared by all outputs.
    """
    num_targets = len(moments.mean) - len(model.weights)
    residual_weights = np.vstack(
        [
            model.weights,
            -np.broadcast_to(np.eye(num_targets), (num_targets, len(model.intercept))),
        ]
    )
    variance = (
        np.einsum("it,ij,jt->t", residual_weights, moments.scatter, residual_weights)
        / moments.count
    )
    return (
        np.maximum(variance, 0)
        + (moments.mean @ residual_weights + model.intercept) ** 2
    )


def r_squared(moments: Moments, model: LinearModel) -> float | None:
    """Return the fraction of the last column's variance explained by the model, or None if the column is constant."""
    variance = moments.deviation[-1] ** 2
    return 1 - mean_squared_errors(moments, model)[0] / variance if variance else None


def variance_inflation(moments: Moments, feature: int) -> float | None:
    """Return a column's variance inflation factor, 1 / (1 - R2), or None if perfectly collinear with the others."""
    reordered = moments.select(
        [*(index for index in range(len(moments.mean)) if index != feature), feature]
    )
    unexplained = (
        mean_squared_errors(reordered, least_squares(reordered))[0]
        / reordered.deviation[-1] ** 2
    )
    return 1 / unexplained if unexplained > RANK_TOLERANCE else None


def ridge_path(moments: Moments, alphas: np.ndarray) -> LinearModel:
    """For each alpha, minimise the last column's sum of squared errors plus alpha * sum(w^2)."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter[:-1, :-1])
    rotated = eigenvectors.T @ moments.scatter[:-1, -1:]
    return _with_intercepts(
        moments,
        eigenvectors @ (rotated / (np.maximum(eigenvalues, 0)[:, None] + alphas)),
    )


def elastic_net_path(
    moments: Moments,
    alphas: np.ndarray,
    l1_ratios: np.ndarray,
    tolerance: float = 1e-10,
    fallback_tolerance: float = 1e-6,
    max_steps: int = 20_000,
) -> LinearModel:
    """For each pair of alpha and L1 ratio r, minimise MSE / 2 + alpha * (r * sum|w| + (1 - r) * sum(w^2) / 2).

    All pairs are solved together by accelerated proximal gradient with restarts (O'Donoghue and Candes, 2015),
    in standardised coordinates, where it converges fastest. Tolerances are relative to the target's standard
    deviation. Iteration stops once updates fall within ``tolerance``, which can be very slow with fewer rows than
    features. Raises ``ConvergenceError`` if the final update exceeds ``fallback_tolerance``.
    """
    scale = moments.inverse_deviation[:-1, None]
    correlation = moments.correlation[:-1, :-1]
    covariances = scale * moments.scatter[:-1, -1:] / moments.count
    step_size = 1 / max(np.linalg.eigvalsh(correlation)[-1], 1.0)
    threshold = step_size * alphas * l1_ratios * scale
    decay = 1 + step_size * alphas * (1 - l1_ratios) * scale**2

    weights = lookahead = np.zeros((len(scale), len(alphas)))
    momentum_steps = np.zeros(len(alphas))
    for _ in range(max_steps):
        prox_input = lookahead - step_size * (correlation @ lookahead - covariances)
        updated = (
            np.sign(prox_input) * np.maximum(np.abs(prox_input) - threshold, 0) / decay
        )
        change = np.abs(updated - lookahead).max()
        momentum_steps = np.where(
            ((lookahead - updated) * (updated - weights)).sum(axis=0) > 0,
            0,
            momentum_steps + 1,
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
        if change <= tolerance * moments.deviation[-1]:
            break
    if change > fallback_tolerance * moments.deviation[-1]:
        raise ConvergenceError(
            f"the elastic net still moved by {change:.3g} after {max_steps} steps"
        )
    return _with_intercepts(moments, scale * weights)


def coordinate_descent(moments: Moments, sweeps: int) -> tuple[np.ndarray, float]:
    """Regress the last column on a constant and the other columns by cyclic coordinate descent.

    All predictors are scaled to unit norm. Returns the weights of the scaled columns and the mean squared error.
    """
    products = moments.products
    norms = np.sqrt(np.diag(products)[:-1])
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    gram = products[:-1, :-1] * np.outer(scale, scale)
    target = products[:-1, -1] * scale
    weights = np.zeros(len(scale))
    for _ in range(sweeps):
        for index in range(len(weights)):
            weights[index] += target[index] - gram[index] @ weights
    unscaled = weights * scale
    return (
        weights,
        mean_squared_errors(moments, LinearModel(unscaled[:1], unscaled[1:, None]))[0],
    )


def _with_intercepts(moments: Moments, weights: np.ndarray) -> LinearModel:
    return LinearModel(moments.mean[-1] - moments.mean[:-1] @ weights, weights)
