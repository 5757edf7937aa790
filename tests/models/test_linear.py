import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.models import ConvergenceError
from millrace.models.descent import logistic_descent
from millrace.models.linear import (
    elastic_net_path,
    has_unique_fit,
    least_squares,
    ridge_path,
    variance_inflation,
)
from millrace.models.linear_classifiers import (
    Hinge,
    Logistic,
    Problem,
    Softmax,
    fit_all,
    margins,
)
from millrace.models.moments import Moments
from millrace.operators.frames import create_small_dataframe


@pytest.fixture
def values():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4))
    return np.column_stack(
        [features, features @ [2, 0, -1, 0.01] + 7 + rng.normal(size=400)]
    )


def test_merging_moments_is_numerically_stable_with_large_offset(values):
    shifted = np.column_stack([values + 1e9, np.full(400, 0.1)])
    merged = Moments.of(shifted[:0]) + Moments.of(shifted[:7]) + Moments.of(shifted[7:])
    assert merged.scatter[:5, :5] == pytest.approx(np.cov(values.T) * 399, rel=1e-5)
    assert merged.deviation[-1] == 0


def test_sample_weights_are_equivalent_to_repeated_rows(values):
    weights = np.arange(400) % 3
    assert Moments.of(values, weights).scatter == pytest.approx(
        Moments.of(values.repeat(weights, axis=0)).scatter
    )


def test_elastic_net_raises_convergence_error_at_max_steps(values):
    with pytest.raises(ConvergenceError):
        elastic_net_path(
            Moments.of(values), np.array([0.001]), np.array([1.0]), max_steps=2
        )


def test_collinear_feature_is_detected_and_leaves_other_weights_unchanged(values):
    collinear = Moments.of(np.column_stack([3 * values[:, 0] + 1, values]))
    assert not has_unique_fit(collinear)
    assert variance_inflation(collinear, 0) is None
    assert least_squares(collinear).weights[2:] == pytest.approx(
        least_squares(Moments.of(values)).weights[1:]
    )


def test_regularised_fits_satisfy_optimality_conditions(values):
    features, target = values[:, :-1], values[:, -1:]
    alphas = np.array([0.001, 0.3, 0.3, 50.0])
    l1_ratios = np.array([1.0, 1.0, 0.4, 0.9])
    ridge = ridge_path(Moments.of(values), alphas)
    assert features.T @ (target - ridge.predict(features)) == pytest.approx(
        alphas * ridge.weights, abs=1e-7
    )

    enet = elastic_net_path(Moments.of(values), alphas, l1_ratios)
    neg_gradient = (
        features.T @ (target - enet.predict(features)) / 400
        - alphas * (1 - l1_ratios) * enet.weights
    )
    assert (np.abs(neg_gradient) <= alphas * l1_ratios + 1e-7).all()
    assert neg_gradient[enet.weights != 0] == pytest.approx(
        (alphas * l1_ratios * np.sign(enet.weights))[enet.weights != 0], abs=1e-7
    )
    assert not enet.weights[:, -1].any()


@pytest.mark.parametrize(
    ("method", "width", "steps", "noise"),
    [("quadrature", 1, 1000, 1.0), ("quadrature", 2, 1000, 0.0), ("passes", 3, 8, 1.0)],
)
def test_logistic_descent_matches_numpy_gradient_descent(
    spark, method, width, steps, noise
):
    rng = np.random.default_rng(width)
    features = rng.normal(size=(300, width))
    features[0] = 25
    labels = (features.sum(axis=1) + noise * rng.normal(size=300) > 0.3).astype(int)
    design = np.column_stack([np.ones(300), features])
    weights = np.zeros(width + 1)
    for _ in range(steps):
        weights -= 0.1 * (1 / (1 + np.exp(-design @ weights)) - labels) @ design / 300

    df = create_small_dataframe(
        spark, zip(features, labels), "x array<double>, label bigint"
    )
    feature_cols = [col("x")[index] for index in range(width)]
    fit = logistic_descent(
        df,
        feature_cols,
        col("label"),
        method=method,
        step_size=0.1,
        tolerance=1e-6,
        max_steps=steps,
    )
    assert fit.weights == pytest.approx(weights, abs=1e-9)
    assert list(fit.losses) == list(range(steps + 1)) and fit.losses[
        0
    ] == pytest.approx(np.log(2))


def test_fitted_classifiers_minimise_regularised_loss(spark):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(300, 3))
    folds = np.arange(300) % 3
    labels = (features + rng.normal(size=(300, 3))).argmax(axis=1)
    train_features = features[folds < 2]
    train_labels = labels[folds < 2]
    signs = np.where(train_labels == 1, 1, -1)[:, None]
    losses = {
        Logistic(): lambda scores: np.logaddexp(0, -signs * scores).sum(),
        Hinge(): lambda scores: np.maximum(1 - signs * scores, 0).sum(),
        Softmax(3): lambda scores: (
            np.log(np.exp(scores).sum(axis=1)) - scores[np.arange(200), train_labels]
        ).sum(),
    }
    df = create_small_dataframe(
        spark,
        zip(features, labels, folds),
        "features array<double>, label bigint, fold bigint",
    )
    fitted = fit_all(df, 3, [Problem(loss, 0.5, (0, 1)) for loss in losses])
    for problem, weights in fitted.items():
        perturbed = [weights + rng.normal(0, 0.03, weights.shape) for _ in range(200)]
        fitted_loss, *perturbed_losses = (
            0.5 * losses[problem.loss](margins(w, train_features))
            + (w[:-1] ** 2).sum() / 2
            for w in [weights, *perturbed]
        )
        assert fitted_loss <= min(perturbed_losses) * (1 + 1e-4)
