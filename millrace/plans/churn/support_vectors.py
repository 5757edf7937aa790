"""Support vector classifiers for churn, trained on standardised one-hot features and compared by macro recall."""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.kernels import LandmarkFeatures, cubic_kernel, radial_kernel
from millrace.models.linear_classifiers import (
    Expansion,
    Hinge,
    Problem,
    classify,
    fit_all,
)
from millrace.models.moments import Moments
from millrace.models.validation import FOLDS, confusions, fit_concurrently
from millrace.operators.batches import total
from millrace.operators.frames import create_small_dataframe
from millrace.operators.splits import fixed_sample
from millrace.plans.churn.features import ModelInput, split_subscribers

C_VALUES = tuple(map(Decimal, ("0.001", "0.01", "0.1", "1", "10", "100")))
KERNELS = {"linear": None, "rbf": radial_kernel, "poly": cubic_kernel}
_RECALL_SCHEMA = "train_recall double, test_recall double, is_best boolean"


def churn_linear_svm(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sweep the regularisation parameter C of a linear SVM for churn, and flag the best value by macro recall."""
    data, standardise = _prepare_model_input(spark, data_dir, seed)
    recalls = _compute_recalls(data, standardise, C_VALUES) if standardise else {}
    return _build_recall_report(
        spark, recalls, f"c_value decimal(6,3), {_RECALL_SCHEMA}"
    )


def churn_kernel_svm(
    spark: SparkSession, data_dir: str, landmarks: int = 128, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare linear, RBF and cubic SVM kernels for churn by macro recall."""
    schema = f"kernel string, {_RECALL_SCHEMA}"
    data, standardise = _prepare_model_input(spark, data_dir, seed)
    if standardise is None:
        return create_small_dataframe(spark, [], schema)
    landmark_rows = fixed_sample(data.train, "subscriber_id", landmarks, seed).collect()
    landmark_points = standardise(np.array([row.features for row in landmark_rows]))

    def evaluate_kernel(name: str) -> tuple[float, float]:
        feature_map = (
            LandmarkFeatures.of(KERNELS[name], landmark_points)
            if KERNELS[name]
            else np.asarray
        )
        return _compute_recalls(
            data,
            lambda features: feature_map(standardise(features)).astype(np.float32),
            [1],
        )[1]

    return _build_recall_report(
        spark, fit_concurrently(spark, evaluate_kernel, KERNELS), schema
    )


def _prepare_model_input(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[ModelInput, Expansion | None]:
    """Return the model input and a function to standardise its features (None if the training set is empty)."""
    data = ModelInput.of(
        split_subscribers(
            spark, data_dir, Fraction(1, 5), stratify=["label"], seed=seed
        )
    )
    one_hot = data.one_hot
    moments = total(
        data.train.select("features"), lambda features: Moments.of(one_hot(features))
    )
    return data, moments and (
        lambda features: (one_hot(features) - moments.mean) * moments.inverse_deviation
    )


def _compute_recalls(
    data: ModelInput, expand: Expansion, c_values: Sequence
) -> dict[object, tuple[float, float]]:
    """Fit an SVM for each C value and return its macro recall on the training and test sets."""
    problems = {
        c_value: Problem(Hinge(), float(c_value), FOLDS) for c_value in c_values
    }
    num_features = expand(np.zeros((1, data.width))).shape[1]
    weights = fit_all(data.train, num_features, problems.values(), expand)

    def predict(features: np.ndarray) -> dict[object, np.ndarray]:
        inputs = expand(features)
        return {
            c_value: classify(weights[problem], inputs)
            for c_value, problem in problems.items()
        }

    train_matrices, test_matrices = (
        confusions(df, predict, 2) for df in (data.train, data.test)
    )
    return {
        c_value: (
            train_matrices[c_value].recall.mean(),
            test_matrices[c_value].recall.mean(),
        )
        for c_value in c_values
    }


def _build_recall_report(
    spark: SparkSession, recalls: dict[object, tuple[float, float]], schema: str
) -> DataFrame:
    best_param = max(recalls, key=lambda param: recalls[param][1], default=None)
    return create_small_dataframe(
        spark,
        ((param, *scores, param == best_param) for param, scores in recalls.items()),
        schema,
    )
