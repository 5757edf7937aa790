"""Cross-validated comparison of polynomial production models with and without regularisation.

Nearly a thousand fits take four passes over the data: one to standardise, one to compute per-fold moments, one to
score all candidates on their validation folds and one to compute the best candidates' training errors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, pmod

from millrace.models.linear import (
    LinearModel,
    elastic_net_path,
    least_squares,
    r_squared,
    ridge_path,
)
from millrace.models.moments import Moments
from millrace.models.validation import FOLDS
from millrace.operators.batches import total
from millrace.operators.encoding import Standardiser
from millrace.operators.frames import create_small_dataframe, repartition_small_scan
from millrace.plans.wells.inputs import REDUCED_FEATURES, read_complete_wells
from millrace.sources.outputs import Outputs

# Feature indices of each polynomial term of degree 1 to 3; the linear terms come first.
MONOMIALS = [
    factors
    for degree in (1, 2, 3)
    for factors in combinations_with_replacement(range(len(REDUCED_FEATURES)), degree)
]

# Each model's candidate hyperparameters, as (alpha, l1_ratio).
PARAM_GRIDS = {
    "linear": [(None, None)],
    "cubic": [(None, None)],
    "lasso": [(alpha, 1.0) for alpha in np.logspace(-4, 1, 50)],
    "ridge": [(alpha, None) for alpha in np.logspace(-4, 4, 50)],
    "elastic_net": list(product(np.logspace(-4, 1, 10), np.arange(1, 10) / 10)),
}
TUNING_METRICS = dict.fromkeys(PARAM_GRIDS, "mae") | {"elastic_net": "score"}

# Maps actual and predicted values to element-wise errors; a lower mean is better.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]

_COMPARISON_SCHEMA = (
    "model_name string, alpha double, l1_ratio double, train_mae double, validation_mae double, "
    "train_r2 double, validation_r2 double"
)


@dataclass(frozen=True)
class _Fold:
    """A fold's training and validation moments, and its fitted models with one output per candidate."""

    train: Moments
    validation: Moments
    models: dict[str, LinearModel]

    @classmethod
    def holding_out(cls, fold_id: int, fold_moments: dict[int, Moments]) -> "_Fold":
        train = reduce(
            add,
            (stats for other_id, stats in fold_moments.items() if other_id != fold_id),
        )
        return cls(
            train,
            fold_moments[fold_id],
            {name: _fit_model(name, train, grid) for name, grid in PARAM_GRIDS.items()},
        )


def percentage_error(actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return (
        100
        * np.abs(predicted - actual)
        / np.maximum(np.abs(actual), np.finfo(float).eps)
    )


def wells_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer = percentage_error,
) -> DataFrame:
    """Compare linear, cubic, lasso, ridge and elastic-net models by grid search with five-fold cross-validation.

    The elastic net is tuned on ``scorer`` and the others on MAE. The best elastic net is then refitted on all
    wells, and its non-zero coefficients are reported.
    """
    wells = read_complete_wells(spark, data_dir)
    features = array(
        *map(Standardiser.fit(wells, REDUCED_FEATURES).z_score, REDUCED_FEATURES)
    )
    df = repartition_small_scan(
        wells.select(
            features.alias("features"),
            "prod",
            pmod("well_id", len(FOLDS)).alias("fold"),
        )
    )
    fold_moments = _sum_per_fold(
        df, lambda fold_id, terms, target: Moments.of(np.column_stack([terms, target]))
    )
    if len(fold_moments) < 2:
        return create_small_dataframe(
            spark, ((name, *[None] * 6) for name in PARAM_GRIDS), _COMPARISON_SCHEMA
        )
    folds = {
        fold_id: _Fold.holding_out(fold_id, fold_moments) for fold_id in fold_moments
    }
    scores = _compute_validation_errors(df, folds, scorer)
    best_indices = {
        name: int(scores[name][metric].argmin())
        for name, metric in TUNING_METRICS.items()
    }

    outputs = Outputs(spark, output_dir)
    outputs.save(
        "candidate_scores",
        {name: {"settings": PARAM_GRIDS[name], **scores[name]} for name in PARAM_GRIDS},
    )
    final_model = _fit_model(
        "elastic_net",
        reduce(add, fold_moments.values()),
        [PARAM_GRIDS["elastic_net"][best_indices["elastic_net"]]],
    )
    outputs.report("elastic_net_coefficients", _non_zero_coefficients(final_model))

    train_mae = _compute_training_errors(df, folds, best_indices)
    results = []
    for name, best_index in best_indices.items():
        fitted = [
            (fold, fold.models[name].output(best_index)) for fold in folds.values()
        ]
        train_r2 = _mean([r_squared(fold.train, model) for fold, model in fitted])
        validation_r2 = _mean(
            [r_squared(fold.validation, model) for fold, model in fitted]
        )
        metrics = (
            train_mae[name],
            scores[name]["mae"][best_index],
            train_r2,
            validation_r2,
        )
        results.append((name, *PARAM_GRIDS[name][best_index], *metrics))
    return create_small_dataframe(spark, results, _COMPARISON_SCHEMA)


def _fit_model(name: str, moments: Moments, param_grid: list[tuple]) -> LinearModel:
    if name == "linear":
        linear_model = least_squares(
            moments.select([*range(len(REDUCED_FEATURES)), len(MONOMIALS)])
        )
        zero_padding = np.zeros((len(MONOMIALS) - len(REDUCED_FEATURES), 1))
        return LinearModel(
            linear_model.intercept, np.vstack([linear_model.weights, zero_padding])
        )
    if name == "cubic":
        return least_squares(moments)
    alphas, l1_ratios = map(np.array, zip(*param_grid))
    return (
        ridge_path(moments, alphas)
        if name == "ridge"
        else elastic_net_path(moments, alphas, l1_ratios)
    )


def _sum_per_fold(
    df: DataFrame, summarise: Callable[[int, np.ndarray, np.ndarray], object]
) -> dict:
    """Sum the results of ``summarise(fold_id, terms, target)`` per fold in a single pass."""

    def summarise_batch(
        features: np.ndarray, target: np.ndarray, fold_ids: np.ndarray
    ) -> dict:
        terms = np.column_stack(
            [features[:, factors].prod(axis=1) for factors in MONOMIALS]
        )
        masks = {
            fold_id: fold_ids == fold_id for fold_id in np.unique(fold_ids).tolist()
        }
        return {
            fold_id: summarise(fold_id, terms[mask], target[mask])
            for fold_id, mask in masks.items()
        }

    return total(df, summarise_batch) or {}


def _compute_validation_errors(
    df: DataFrame, folds: dict[int, _Fold], scorer: Scorer
) -> dict[str, dict[str, np.ndarray]]:
    """Return the validation MAE and mean score of each model's candidates, averaged over the folds."""

    def summarise(
        fold_id: int, terms: np.ndarray, target: np.ndarray
    ) -> dict[str, np.ndarray]:
        fold, actual = folds[fold_id], target[:, None]

        def sum_weighted_errors(predicted: np.ndarray) -> np.ndarray:
            errors = np.abs(predicted - actual), scorer(actual, predicted)
            return np.array([error.sum(axis=0) for error in errors]) / (
                fold.validation.count * len(folds)
            )

        return {
            name: sum_weighted_errors(model.predict(terms))
            for name, model in fold.models.items()
        }

    fold_sums = _sum_per_fold(df, summarise).values()
    return {
        name: dict(zip(("mae", "score"), sum(sums[name] for sums in fold_sums)))
        for name in PARAM_GRIDS
    }


def _compute_training_errors(
    df: DataFrame, folds: dict[int, _Fold], best_indices: dict[str, int]
) -> dict[str, float]:
    """Return the training MAE of each model's best candidate, averaged over the folds."""

    def summarise(fold_id: int, terms: np.ndarray, target: np.ndarray) -> np.ndarray:
        def sum_weighted_errors(fold: _Fold) -> np.ndarray:
            predicted = [
                fold.models[name].output(index).predict(terms)[:, 0]
                for name, index in best_indices.items()
            ]
            return np.abs(predicted - target).sum(axis=1) / fold.train.count

        return sum(
            sum_weighted_errors(fold)
            for other_id, fold in folds.items()
            if other_id != fold_id
        )

    return dict(
        zip(best_indices, sum(_sum_per_fold(df, summarise).values()) / len(folds))
    )


def _non_zero_coefficients(model: LinearModel) -> dict[str, float]:
    terms = [
        "intercept",
        *(
            "*".join(REDUCED_FEATURES[factor] for factor in factors)
            for factors in MONOMIALS
        ),
    ]
    return {term: value for term, value in zip(terms, model.coefficients) if value}


def _mean(values: Sequence[float | None]) -> float | None:
    return None if None in values else sum(values) / len(values)
