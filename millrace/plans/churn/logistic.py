"""Logistic regression classifiers for churn."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col

from millrace.functions.numbers import flag, log_loss, sigmoid
from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.descent import logistic_descent, stochastic_logistic_descent
from millrace.models.linear import LinearModel
from millrace.models.linear_classifiers import Logistic, Problem, classify, fit_paths
from millrace.models.validation import (
    FOLDS,
    accuracy_spread,
    confusions,
    fold_confusions,
    other_folds,
)
from millrace.operators.encoding import Standardiser
from millrace.operators.frames import create_small_dataframe
from millrace.plans.churn.features import (
    ModelInput,
    read_labelled_subscribers,
    split_subscribers,
    cast_numeric_columns,
)
from millrace.sources.outputs import Outputs

SGD_FEATURES = ("tenure", "monthly_charges")

# Hyperparameter search space for logistic regression.
PENALTIES = ("l2", "none")
C_VALUES = tuple(map(Decimal, ("0.01", "0.1", "1", "10", "100")))
MAX_ITER_VALUES = (100, 200, 300)


def churn_logistic_descent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression on tenure and monthly charge by full-batch gradient descent, and evaluate it."""
    schema = "term string, weight double, log_loss double, accuracy double"
    terms = ("intercept", *SGD_FEATURES)
    subscribers = read_labelled_subscribers(spark, data_dir).dropna(
        subset=list(SGD_FEATURES)
    )
    label = col("label")
    if subscribers.isEmpty():
        return create_small_dataframe(
            spark, ((term, 0.0, None, None) for term in terms), schema
        )
    features = list(
        map(Standardiser.fit(subscribers, SGD_FEATURES).z_score, SGD_FEATURES)
    )
    fit = logistic_descent(
        subscribers,
        features,
        label,
        method="quadrature",
        step_size=0.1,
        tolerance=1e-6,
        max_steps=1000,
    )
    Outputs(spark, output_dir).save("loss_by_step", fit.losses)
    probability = sigmoid(
        LinearModel(fit.weights[:1], fit.weights[1:, None]).prediction(*features)
    )
    metrics = subscribers.agg(
        avg(log_loss(label, probability)), avg(flag(flag(probability >= 0.5) == label))
    ).first()
    return create_small_dataframe(
        spark,
        ((term, weight, *metrics) for term, weight in zip(terms, fit.weights)),
        schema,
    )


def churn_stochastic_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a logistic regression by single-sample SGD, returning the weights and full-dataset log loss per step."""
    schema = "step_nbr int, weights array<double>, log_loss double"
    subscribers = read_labelled_subscribers(spark, data_dir).dropna(
        subset=list(SGD_FEATURES)
    )
    if subscribers.isEmpty():
        return create_small_dataframe(spark, [], schema)
    scaler = Standardiser.fit(subscribers, SGD_FEATURES)
    train_df = subscribers.select(
        "subscriber_id",
        array(*map(scaler.z_score, SGD_FEATURES)).alias("point"),
        "label",
    )
    weight_history, losses = stochastic_logistic_descent(
        train_df,
        "subscriber_id",
        step_size=0.01,
        tolerance=1e-6,
        max_steps=1000,
        seed=seed,
    )
    Outputs(spark, output_dir).save(
        "stochastic_model", {"moments": scaler.moments, "weights": weight_history[-1]}
    )
    return create_small_dataframe(
        spark, zip(range(len(weight_history)), weight_history, losses), schema
    )


def predict_churn(subscribers: DataFrame, model_dir: str) -> DataFrame:
    """Add ``probability`` and ``prediction`` using the model saved by ``churn_stochastic_descent``.

    Both columns are null if tenure or the monthly charge is missing.
    """
    saved_model = Outputs(subscribers.sparkSession, model_dir).load("stochastic_model")
    weights = np.array(saved_model["weights"])
    features = map(Standardiser(saved_model["moments"]).z_score, SGD_FEATURES)
    probability = sigmoid(
        LinearModel(weights[:1], weights[1:, None]).prediction(*features)
    )
    return cast_numeric_columns(subscribers).withColumns(
        {"probability": probability, "prediction": (probability >= 0.5).cast("int")}
    )


def churn_random_search(
    spark: SparkSession, data_dir: str, trials: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Tune a logistic regression by random search with five-fold cross-validation, and test the best model."""
    data = ModelInput.of(split_subscribers(spark, data_dir, Fraction(1, 5), seed=seed))
    candidates = random.Random(seed).sample(
        list(product(PENALTIES, C_VALUES, MAX_ITER_VALUES)), trials
    )

    def build_problem(params: tuple, fold: int | None) -> Problem:
        penalty, c_value, _ = params
        return Problem(
            Logistic(),
            float(c_value) if penalty == "l2" else math.inf,
            other_folds(fold),
        )

    # Fit each candidate on the full training set in the same passes, so the best one needs no separate refit.
    fit_specs = list(product(candidates, (*FOLDS, None)))
    one_hot = data.one_hot
    weight_histories = fit_paths(
        data.train,
        one_hot.width,
        [build_problem(*spec) for spec in fit_specs],
        max(MAX_ITER_VALUES),
        one_hot,
    )
    weights = {
        (params, fold): weight_histories[build_problem(params, fold)][: params[-1] + 1][
            -1
        ]
        for params, fold in fit_specs
    }

    def predict(
        features: np.ndarray, fold: int | None = None
    ) -> dict[tuple, np.ndarray]:
        inputs = one_hot(features)
        return {
            params: classify(weights[params, fold], inputs) for params in candidates
        }

    cv_matrices = fold_confusions(data.train, predict, 2)
    cv_scores = {
        params: accuracy_spread(cv_matrices.get(params, [])) for params in candidates
    }
    best_params = max(candidates, key=lambda params: cv_scores[params]["mean"])
    test_matrices = confusions(data.test, predict, 2)
    rows = (
        (
            trial_nbr,
            *params,
            *cv_scores[params].values(),
            params == best_params,
            test_matrices[best_params].accuracy if params == best_params else None,
        )
        for trial_nbr, params in enumerate(candidates, start=1)
    )
    return create_small_dataframe(
        spark,
        rows,
        "trial_nbr int, penalty string, c_value decimal(6,3), max_steps int, mean_accuracy double, "
        "std_accuracy double, is_best boolean, test_accuracy double",
    )
