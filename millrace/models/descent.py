"""Gradient descent with a fixed step size, designed to minimise passes over the data."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from millrace.models.moments import Moments
from millrace.models.quadrature import quadrature
from millrace.operators.batches import Blocks, total
from millrace.operators.ordering import with_row_number

PENALTY_GRADIENTS = {
    "none": np.zeros_like,
    "l1": np.sign,
    "l2": lambda weights: 2 * weights,
}

# Sums are accurate to about ten digits as long as the margin varies by at most this much across a quadrature cell.
_MAX_MARGIN_PER_CELL = 3.0


@dataclass(frozen=True)
class DescentResult:
    """Final weights and the loss history, keyed by step number."""

    weights: np.ndarray
    losses: dict[int, float]


@dataclass(frozen=True)
class ClippedGradientDescent:
    """Full-batch gradient descent with weights initialised to 1 and the gradient norm clipped to ``max_gradient``."""

    steps: int
    step_size: float
    penalty_strength: float
    max_gradient: float

    def fit(self, df: DataFrame) -> dict[tuple[str, str], DescentResult]:
        """Regress the last column on the others, all standardised, for each loss ('mse', 'mae') and each penalty.

        Squared loss needs only the moments. Absolute loss needs every residual's sign, so it takes one pass per
        step, shared across penalties. Returns an empty dict for empty input.
        """
        with Blocks(df, lambda *columns: (np.column_stack(columns),)) as blocks:
            moments = blocks.total(Moments.of)
            if moments is None:
                return {}
            loss_fns = {
                "mse": partial(_squared_loss, moments),
                "mae": partial(_absolute_loss, blocks, moments),
            }
            fits = {
                name: self._descend(loss_fn, len(df.columns))
                for name, loss_fn in loss_fns.items()
            }
        return {
            (name, penalty): fit for name in fits for penalty, fit in fits[name].items()
        }

    def _descend(
        self, loss_fn: Callable[[np.ndarray], tuple], num_columns: int
    ) -> dict[str, DescentResult]:
        # One column per penalty. The target's fixed weight of -1 turns a weighted sum into the residual.
        coefficients = np.ones((num_columns, len(PENALTY_GRADIENTS)))
        coefficients[-1] = -1
        weights = coefficients[:-1]
        for _ in range(self.steps):
            penalty_grads = np.column_stack(
                [
                    grad_fn(w)
                    for grad_fn, w in zip(PENALTY_GRADIENTS.values(), weights.T)
                ]
            )
            gradient = (
                loss_fn(coefficients)[1][:-1] + self.penalty_strength * penalty_grads
            )
            clip_factor = np.maximum(
                np.linalg.norm(gradient, axis=0) / self.max_gradient, 1
            )
            weights -= self.step_size * gradient / clip_factor
        results = zip(PENALTY_GRADIENTS, weights.T, loss_fn(coefficients)[0])
        return {
            penalty: DescentResult(w, {self.steps: max(loss, 0.0)})
            for penalty, w, loss in results
        }


def minibatch_descent(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    batch_key: Column,
    *,
    step_size: float,
    tolerance: float,
    max_steps: int,
    seed: int,
    record_every: int = 1000,
) -> DescentResult:
    """Minimise squared error using one random mini-batch per step. The first weight is the intercept.

    A batch's gradient depends only on its Gram matrix, so a single aggregation covers all steps.
    ``df`` must be non-empty and ``batch_key`` must have bounded cardinality.
    """
    terms = [lit(1.0), *features, target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.groupBy(batch_key.alias("batch")).agg(
        array(*(F.sum(terms[i] * terms[j]) for i, j in pairs))
    )
    upper_triangles = np.array([row[1] for row in sorted(sums.collect())])
    batch_grams = np.zeros((len(upper_triangles), len(terms), len(terms)))
    row_indices, col_indices = np.transpose(pairs)
    batch_grams[:, row_indices, col_indices] = batch_grams[
        :, col_indices, row_indices
    ] = upper_triangles
    mean_gram = batch_grams.sum(axis=0) / batch_grams[:, 0, 0].sum()
    update_matrices = -2 * step_size * batch_grams[:, :-1] / batch_grams[:, :1, :1]

    coefficients = np.append(np.zeros(len(terms) - 1), -1.0)
    losses = {0: coefficients @ mean_gram @ coefficients}
    for step, batch_index in enumerate(
        np.random.default_rng(seed).integers(len(update_matrices), size=max_steps),
        start=1,
    ):
        update = update_matrices[batch_index] @ coefficients
        coefficients[:-1] += update
        converged = update @ update <= tolerance**2
        if converged or step == max_steps or step % record_every == 0:
            losses[step] = max(coefficients @ mean_gram @ coefficients, 0.0)
        if converged:
            break
    return DescentResult(coefficients[:-1], losses)


def squared_error_path(
    moments: Moments, step_size: float, steps: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the weights and mean squared error after each gradient descent step, without scanning the data.

    Regresses the last column on the other columns, which are standardised. Weights start at 0, intercept first.
    """
    correlation = moments.correlation[:-1, :-1]
    covariances = (
        moments.inverse_deviation[:-1] * moments.scatter[:-1, -1] / moments.count
    )
    intercept = 0.0
    slopes = np.zeros(len(covariances))
    for _ in range(steps):
        intercept -= 2 * step_size * (intercept - moments.mean[-1])
        slopes = slopes - 2 * step_size * (correlation @ slopes - covariances)
        variance = moments.deviation[-1] ** 2 + slopes @ (
            correlation @ slopes - 2 * covariances
        )
        yield np.append(intercept, slopes), (intercept - moments.mean[-1]) ** 2 + max(
            variance, 0.0
        )


def stochastic_logistic_descent(
    df: DataFrame,
    key: str,
    *,
    step_size: float,
    tolerance: float,
    max_steps: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression by SGD, sampling one (``point``, ``label``) row per step with replacement.

    ``key`` must be unique. Returns the weights (intercept first) at the start and after each step, and their mean
    log loss over all rows. Sampling doesn't depend on the weights, so one pass collects the sampled rows and
    another scores the whole path.
    """
    numbered = with_row_number(df, "place", [key])
    sample_indices = (
        np.random.default_rng(seed).integers(df.count(), size=max_steps).tolist()
    )
    sampled_rows = (
        numbered.where(col("place").isin(sample_indices))
        .select("place", "point", "label")
        .collect()
    )
    examples = {
        index: (np.append(1.0, point), label) for index, point, label in sampled_rows
    }
    path = [np.zeros(len(sampled_rows[0].point) + 1)]
    for point, label in map(examples.get, sample_indices):
        update = step_size * (_sigmoid(point @ path[-1]) - label) * point
        path.append(path[-1] - update)
        if np.linalg.norm(update) < tolerance:
            break

    def sum_losses(points: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, int]:
        signed_points = (
            np.column_stack([np.ones(len(points)), points])
            * np.where(labels, 1, -1)[:, None]
        )
        losses = [
            -np.log(_sigmoid(signed_points @ weights).clip(1e-15, 1 - 1e-15)).sum()
            for weights in path
        ]
        return np.array(losses), len(labels)

    return np.array(path), np.divide(*total(df.select("point", "label"), sum_losses))


def logistic_descent(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    *,
    method: Literal["quadrature", "passes"],
    step_size: float,
    tolerance: float,
    max_steps: int,
) -> DescentResult:
    """Minimise mean log loss on non-empty input by full-batch gradient descent. Weights start at 0, intercept first.

    'passes' scans the data at every step. 'quadrature' is for one or two standardised features: it pre-aggregates
    the rows into weighted nodes and gives the same weights to about ten digits.
    """
    train_df = df.select(
        array(*features).alias("point"),
        array(lit(1.0), label.cast("double")).alias("masses"),
    )

    def run_descent(
        sum_over_rows: Callable[[Callable], tuple],
    ) -> tuple[DescentResult, float]:
        weights, losses, max_l1_norm, converged = (
            np.zeros(len(features) + 1),
            {},
            0.0,
            False,
        )
        for step in range(max_steps + 1):
            count, loss, gradient = sum_over_rows(
                lambda points, masses: _log_loss_sums(weights, points, masses)
            )
            losses[step] = loss / count
            if converged or step == max_steps:
                break
            weights = weights - step_size * gradient / count
            converged = step_size * np.linalg.norm(gradient) / count < tolerance
            max_l1_norm = max(max_l1_norm, np.abs(weights[1:]).sum())
        return DescentResult(weights, losses), max_l1_norm

    if method == "passes":
        with Blocks(train_df) as blocks:
            return run_descent(blocks.total)[0]
    cell_width = 1.0
    while True:
        weighted_nodes = quadrature(train_df, len(features), cell_width)
        result, max_l1_norm = run_descent(
            lambda aggregate_fn: aggregate_fn(*weighted_nodes)
        )
        if max_l1_norm * cell_width <= _MAX_MARGIN_PER_CELL:
            return result
        cell_width = 0.9 * _MAX_MARGIN_PER_CELL / max_l1_norm


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _squared_loss(
    moments: Moments, combination: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean square and its gradient for each linear combination of the standardised columns."""
    half_gradient = moments.correlation @ combination
    return (combination * half_gradient).sum(axis=0), 2 * half_gradient


def _absolute_loss(
    blocks: Blocks, moments: Moments, combination: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean absolute value and its gradient for each linear combination of the standardised columns."""

    def evaluate_block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        standardised = (values - moments.mean) * moments.inverse_deviation
        errors = standardised @ combination
        return (
            np.abs(errors).sum(axis=0) / moments.count,
            standardised.T @ np.sign(errors) / moments.count,
        )

    return blocks.total(evaluate_block)


def _log_loss_sums(
    weights: np.ndarray, points: np.ndarray, masses: np.ndarray
) -> tuple[float, float, np.ndarray]:
    """Return the total count, log loss and gradient. ``masses`` holds (row count, positive count) per point."""
    counts, positives = masses.T
    margins = weights[0] + points @ weights[1:]
    softplus = np.logaddexp(0, margins)
    errors = counts * np.exp(margins - softplus) - positives
    return (
        counts.sum(),
        (counts * softplus - positives * margins).sum(),
        np.append(errors.sum(), errors @ points),
    )
