"""Joint training of many linear classifiers on low-dimensional features.

A cross-validated hyperparameter search requires dozens of fits. All fits share each pass over the data, and Newton's
method converges in few passes, so a whole search scans the data fewer times than a single first-order fit.

Weight matrices have one row per feature and a final, unregularised row for the intercept.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame

from millrace.models import ConvergenceError
from millrace.operators.batches import Blocks

MAX_STEPS = 1000

Expansion = Callable[[np.ndarray], np.ndarray]
Derivatives = tuple[float, np.ndarray, np.ndarray]


class Loss(ABC):
    """A loss over ``outputs`` margins per row. Fitting stops at an expected relative decrease below ``tolerance``."""

    outputs = 1
    tolerance = 1e-9

    @abstractmethod
    def derivatives(
        self, design: np.ndarray, margins: np.ndarray, labels: np.ndarray
    ) -> Derivatives:
        """Return the total loss, its gradient w.r.t. each row's margins and its Hessian w.r.t. flattened weights."""

    def at_step(self, step: int) -> "Loss":
        """Return the loss to use at ``step``, which may be a smoother surrogate in early iterations."""
        return self


@dataclass(frozen=True)
class Logistic(Loss):
    """One-vs-rest log loss."""

    positive: int = 1

    def derivatives(
        self, design: np.ndarray, margins: np.ndarray, labels: np.ndarray
    ) -> Derivatives:
        targets = (labels == self.positive)[:, None]
        softplus = np.logaddexp(0, margins)
        probs = np.exp(margins - softplus)
        return (
            (softplus - targets * margins).sum(),
            probs - targets,
            _gram(design, probs * (1 - probs)),
        )


@dataclass(frozen=True)
class Softmax(Loss):
    """Multinomial log loss for labels 0 to ``outputs - 1``."""

    outputs: int

    def derivatives(
        self, design: np.ndarray, margins: np.ndarray, labels: np.ndarray
    ) -> Derivatives:
        targets = labels[:, None] == np.arange(self.outputs)
        log_probs = margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)
        probs = np.exp(log_probs)
        weighted_design = (design[:, :, None] * probs[:, None, :]).reshape(
            len(design), -1
        )
        hessian = -weighted_design.T @ weighted_design
        for label in range(self.outputs):
            hessian[label :: self.outputs, label :: self.outputs] += _gram(
                design, probs[:, label, None]
            )
        return -log_probs[targets].sum(), probs - targets, hessian


@dataclass(frozen=True)
class Hinge(Loss):
    """One-vs-rest hinge loss for label 1, smoothed at the hinge point by ``smoothing``.

    Smoothing starts large and is halved at every step. The exact Hessian overshoots, while that of a quadratic
    majoriser (Groenen et al., 2008) converges slowly, so steps use the geometric mean of the two curvatures.
    """

    smoothing: float = 1e-3
    tolerance = 1e-6

    def at_step(self, step: int) -> "Hinge":
        return Hinge(max(0.5**step, self.smoothing))

    def derivatives(
        self, design: np.ndarray, margins: np.ndarray, labels: np.ndarray
    ) -> Derivatives:
        signs = np.where(labels == 1, 1.0, -1.0)[:, None]
        slack = 1 - signs * margins
        smooth_abs = np.hypot(slack, self.smoothing)
        grad = -signs * (1 + slack / smooth_abs) / 2
        hessian = _gram(design, self.smoothing / (2 * smooth_abs**2))
        return (slack + smooth_abs).sum() / 2, grad, hessian


@dataclass(frozen=True)
class Problem:
    """Minimise ``c_value`` times the loss summed over ``folds``, plus half the squared L2 norm of the weights."""

    loss: Loss
    c_value: float
    folds: tuple[int, ...]


@dataclass
class _NewtonSolver:
    """Damped Newton iteration for one problem."""

    problem: Problem
    trial: np.ndarray
    path: list[np.ndarray] = field(default_factory=list)
    objective: float = np.inf

    @property
    def eased(self) -> Problem:
        """The problem to evaluate ``trial`` on, using the current step's surrogate loss."""
        return replace(self.problem, loss=self.problem.loss.at_step(len(self.path)))

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> bool:
        """Update ``trial`` from the loss and derivatives evaluated at it. Return False once converged."""
        penalty = np.full(self.trial.shape, 1 / self.problem.c_value)
        penalty[-1] = 0
        objective = loss + (penalty * self.trial**2).sum() / 2
        if objective > self.objective:
            self.trial = (self.trial + self.path[-1]) / 2
            return True
        used_surrogate = self.eased != self.problem
        self.path.append(self.trial)
        self.objective = objective
        obj_grad = (gradient + penalty * self.trial).ravel()
        # A small ridge term keeps the system solvable when the Hessian is singular, e.g. with redundant features.
        step = np.linalg.solve(
            hessian + np.diag(penalty.ravel() + 1e-10 * (1 + hessian.diagonal().max())),
            obj_grad,
        )
        self.trial = self.trial - step.reshape(self.trial.shape)
        return used_surrogate or obj_grad @ step > self.problem.loss.tolerance * max(
            objective, 1
        )


def fit_paths(
    df: DataFrame,
    num_features: int,
    problems: Iterable[Problem],
    max_steps: int,
    expand: Expansion = np.asarray,
) -> dict[Problem, list[np.ndarray]]:
    """Return each problem's weights at initialisation (all 0) and after every accepted step, up to ``max_steps``.

    Reads ``features``, ``label`` and ``fold``. ``expand`` maps the raw features to ``num_features`` model inputs.
    """
    solvers, _ = _run_solvers(df, num_features, problems, max_steps, expand)
    return {solver.problem: solver.path or [solver.trial] for solver in solvers}


def fit_all(
    df: DataFrame,
    num_features: int,
    problems: Iterable[Problem],
    expand: Expansion = np.asarray,
) -> dict[Problem, np.ndarray]:
    """Return the optimal weights for each problem."""
    solvers, unconverged = _run_solvers(df, num_features, problems, MAX_STEPS, expand)
    if unconverged:
        raise ConvergenceError(
            f"{unconverged[0].problem} is unsolved after {MAX_STEPS} steps"
        )
    return {solver.problem: (solver.path or [solver.trial])[-1] for solver in solvers}


def _run_solvers(
    df: DataFrame,
    num_features: int,
    problems: Iterable[Problem],
    max_steps: int,
    expand: Expansion,
) -> tuple[list[_NewtonSolver], list[_NewtonSolver]]:
    """Run one solver per distinct problem. Return all solvers and those not converged within ``max_steps``."""
    solvers = [
        _NewtonSolver(problem, np.zeros((num_features + 1, problem.loss.outputs)))
        for problem in dict.fromkeys(problems)
    ]
    active = solvers
    with Blocks(
        df.select("features", "label", "fold"),
        lambda features, *rest: (expand(features), *rest),
    ) as blocks:
        for _ in range(max_steps + 1):
            trials = [(solver.eased, solver.trial) for solver in active]
            sums = blocks.total(lambda *block: _sum_derivatives(trials, *block)) or {}
            active = [
                solver
                for index, solver in enumerate(active)
                if index in sums and solver.advance(*sums[index])
            ]
            if not active:
                break
    return solvers, active


def margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def classify(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return whether a binary model predicts the positive label for each row."""
    return margins(weights, features)[:, 0] > 0


def _sum_derivatives(
    trials: Sequence[tuple[Problem, np.ndarray]],
    features: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
) -> dict[int, tuple]:
    design = np.column_stack([features, np.ones(len(features))])
    sums = {}
    for train_folds in {problem.folds for problem, _ in trials}:
        train_mask = np.isin(folds, train_folds)
        train_design = design[train_mask]
        train_labels = labels[train_mask]
        for index, (problem, weights) in enumerate(trials):
            if problem.folds == train_folds and len(train_design):
                loss, grad, hessian = problem.loss.derivatives(
                    train_design, train_design @ weights, train_labels
                )
                sums[index] = (loss, train_design.T @ grad, hessian)
    return sums


def _gram(design: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    scaled = design * np.sqrt(row_weights)
    return scaled.T @ scaled
