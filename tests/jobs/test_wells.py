from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from millrace.plans import wells
from millrace.plans.wells.inputs import REDUCED_FEATURES, read_complete_wells
from millrace.plans.wells.model_comparison import MONOMIALS
from millrace.plans.wells.regression import predict_production
from millrace.sources.outputs import Outputs
from millrace.sources.tables import WELL_FEATURES, WELL_MEASURES
from tests.support import assert_same_rows, collect_tuples, write_tables


def load_finite_rows(data_dir, columns=WELL_MEASURES):
    wells_pdf = pd.read_parquet(f"{data_dir}/wells.parquet").set_index("well_id")[
        list(columns)
    ]
    return wells_pdf[np.isfinite(wells_pdf).all(axis=1)]


def standardise_columns(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


def fit_reference_ols(features, target):
    """Fit ordinary least squares with NumPy and return the coefficients (intercept first) and residuals."""
    design_matrix = np.column_stack([np.ones(len(target)), features])
    coefficients = np.linalg.lstsq(design_matrix, target)[0]
    return coefficients, np.asarray(target - design_matrix @ coefficients)


def test_least_squares_matches_numpy_and_predicts_from_saved_model(
    spark, awkward_dir, tmp_path
):
    wells_pdf = load_finite_rows(awkward_dir)
    expected = []
    for name, features in (("full", WELL_FEATURES), ("reduced", REDUCED_FEATURES)):
        coefficients, residuals = fit_reference_ols(
            wells_pdf[list(features)], wells_pdf["prod"]
        )
        scores = (
            float(np.abs(residuals).mean()),
            float(1 - residuals.var() / wells_pdf["prod"].var(ddof=0)),
        )
        expected += [
            (name, *pair, *scores)
            for pair in zip(("intercept", *features), coefficients.tolist())
        ]
    assert_same_rows(
        collect_tuples(wells.wells_least_squares(spark, awkward_dir, str(tmp_path))),
        expected,
    )
    scored_pdf = predict_production(
        read_complete_wells(spark, awkward_dir), str(tmp_path), "reduced"
    ).toPandas()
    assert (scored_pdf["prod"] - scored_pdf.prediction).to_numpy() == pytest.approx(
        residuals, abs=1e-6
    )


def test_collinearity_report_matches_numpy(spark, awkward_dir):
    wells_pdf = load_finite_rows(awkward_dir)
    corr_matrix = wells_pdf.corr().to_numpy()
    report_pdf = wells.wells_collinearity_report(spark, awkward_dir).toPandas()
    assert report_pdf.correlation.to_numpy() == pytest.approx(corr_matrix[:6, 6])
    assert report_pdf.vif.to_numpy() == pytest.approx(
        np.diag(np.linalg.inv(corr_matrix[:6, :6]))
    )
    assert report_pdf[["intercept", "slope"]].to_numpy() == pytest.approx(
        np.array(
            [
                fit_reference_ols(wells_pdf[name], wells_pdf["prod"])[0]
                for name in WELL_FEATURES
            ]
        )
    )
    assert set(np.flatnonzero(report_pdf.is_strongest)) == set(
        np.argsort(-np.abs(corr_matrix[:6, 6]))[:2]
    )
    assert (report_pdf.matrix_rank[0], report_pdf.matrix_determinant[0]) == (
        7,
        pytest.approx(np.linalg.det(corr_matrix)),
    )


def test_perfectly_collinear_features_have_no_unique_solution(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=(30, 7))
    values[:, 1] = 2 * values[:, 0] + 1
    data_dir = write_tables(
        tmp_path, wells=[(well_id, *row) for well_id, row in enumerate(values)]
    )
    fit_statuses = {
        (row.model_name, row.coefficient is not None)
        for row in wells.wells_least_squares(spark, data_dir).collect()
    }
    assert fit_statuses == {("full", False), ("reduced", True)}
    report = wells.wells_collinearity_report(spark, data_dir).collect()
    diagnostics = [(row.vif is None, row.high_vif, row.matrix_rank) for row in report]
    assert diagnostics == [(True, True, 6)] * 2 + [(False, False, 6)] * 4


def test_gradient_descent_matches_numpy(spark, awkward_dir):
    values = standardise_columns(
        load_finite_rows(awkward_dir)[[*REDUCED_FEATURES, "prod"]]
    )
    expected = []
    x, y = values[:, :-1], values[:, -1]
    for loss_name, grad_fn, loss_fn in (
        ("mse", lambda e: 2 * e, np.square),
        ("mae", np.sign, np.abs),
    ):
        for penalty, l1, l2 in (("none", 0, 0), ("l1", 0.05, 0), ("l2", 0, 0.1)):
            w = np.ones(4)
            for _ in range(40):
                gradient = grad_fn(x @ w - y) @ x / len(y) + l1 * np.sign(w) + l2 * w
                w = w - 0.05 * gradient * min(1, 5 / np.linalg.norm(gradient))
            expected += [
                (loss_name, penalty, *pair, float(loss_fn(x @ w - y).mean()))
                for pair in zip(REDUCED_FEATURES, w.tolist())
            ]
    assert_same_rows(
        collect_tuples(wells.wells_gradient_descent(spark, awkward_dir, steps=40)),
        expected,
    )


def test_coordinate_descent_matches_numpy(spark, awkward_dir):
    wells_pdf = load_finite_rows(awkward_dir)
    design_matrix = np.column_stack(
        [np.ones(len(wells_pdf)), wells_pdf[list(WELL_FEATURES)]]
    )
    design_matrix /= np.linalg.norm(design_matrix, axis=0)
    weights = np.zeros(7)
    target = wells_pdf["prod"].to_numpy()
    for index in list(range(7)) * 1000:
        weights[index] += design_matrix[:, index] @ (target - design_matrix @ weights)
    actual_pdf = wells.wells_coordinate_descent(spark, awkward_dir).toPandas()
    assert actual_pdf.weight.to_numpy() == pytest.approx(weights)
    assert actual_pdf.mse[0] == pytest.approx(
        ((target - design_matrix @ weights) ** 2).mean()
    )


def test_minibatch_descent_mse_is_close_to_ols(spark, medium_dir, tmp_path):
    wells_pdf = load_finite_rows(medium_dir)
    features = standardise_columns(wells_pdf[list(REDUCED_FEATURES)])
    actual_pdf = wells.wells_minibatch_descent(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert actual_pdf.mse[0] == pytest.approx(
        (
            (
                actual_pdf.weight[0]
                + features @ actual_pdf.weight[1:]
                - wells_pdf["prod"]
            )
            ** 2
        ).mean()
    )
    assert (
        actual_pdf.mse[0]
        < 1.01 * fit_reference_ols(features, wells_pdf["prod"])[1].var()
    )
    assert actual_pdf.naive_mse[0] == pytest.approx(wells_pdf["prod"].var(ddof=0))
    assert len(Outputs(spark, str(tmp_path)).load("mse_by_step")) > 2


def test_out_of_bag_mse_is_close_to_ols(spark, medium_dir):
    wells_pdf = load_finite_rows(medium_dir)
    actual_pdf = wells.wells_bagging_oob(spark, medium_dir).toPandas()
    assert len(actual_pdf) == len(wells_pdf) and 3.5 < actual_pdf.oob_bags.mean() < 3.9
    assert (actual_pdf.oob_prediction.isna() == (actual_pdf.oob_bags == 0)).all()
    assert actual_pdf.oob_mse[0] == pytest.approx(
        ((actual_pdf.oob_prediction - actual_pdf["prod"]) ** 2).mean()
    )
    assert actual_pdf.oob_mse[0] == pytest.approx(
        fit_reference_ols(wells_pdf[list(WELL_FEATURES)], wells_pdf["prod"])[1].var(),
        rel=0.03,
    )


def test_model_comparison_matches_refitting_each_fold(spark, small_dir, tmp_path):
    wells_pdf = load_finite_rows(small_dir)
    features = standardise_columns(wells_pdf[list(REDUCED_FEATURES)])
    target = wells_pdf["prod"].to_numpy()
    poly_features = np.column_stack(
        [features[:, factors].prod(axis=1) for factors in MONOMIALS]
    )

    def cross_validate(x, alpha):
        scores = []
        for fold in range(5):
            is_train = wells_pdf.index % 5 != fold
            centred = x - x[is_train].mean(axis=0)
            weights = np.linalg.solve(
                centred[is_train].T @ centred[is_train] + alpha * np.eye(x.shape[1]),
                centred[is_train].T @ target[is_train],
            )
            errors = centred @ weights + target[is_train].mean() - target
            split_masks = (is_train, ~is_train)
            r2 = [
                1 - (errors[mask] ** 2).mean() / target[mask].var()
                for mask in split_masks
            ]
            scores.append([np.abs(errors[mask]).mean() for mask in split_masks] + r2)
        return np.mean(scores, axis=0)

    rows_by_model = {
        row.model_name: row
        for row in wells.wells_model_comparison(
            spark, small_dir, str(tmp_path)
        ).collect()
    }
    best_ridge_scores = min(
        (cross_validate(poly_features, alpha) for alpha in np.logspace(-4, 4, 50)),
        key=lambda scores: scores[1],
    )
    for name, scores in (
        ("linear", cross_validate(features, 0)),
        ("cubic", cross_validate(poly_features, 0)),
        ("ridge", best_ridge_scores),
    ):
        assert rows_by_model[name][3:] == pytest.approx(tuple(scores))
    assert (
        rows_by_model["lasso"].validation_mae
        <= rows_by_model["cubic"].validation_mae * 1.001
    )
    assert "por" in Outputs(spark, str(tmp_path)).load("elastic_net_coefficients")


def test_deeper_trees_fit_better_until_they_overfit(spark, medium_dir):
    sweep_pdf = wells.wells_tree_depth_sweep(spark, medium_dir).toPandas()
    assert (
        list(sweep_pdf.max_depth) == list(range(1, 26))
        and (np.diff(sweep_pdf.train_mse) <= 1e-6).all()
    )
    assert list(np.flatnonzero(sweep_pdf.is_best)) == [sweep_pdf.test_mse.argmin()]
    assert sweep_pdf.test_mse.min() < load_finite_rows(medium_dir)["prod"].var() / 5
    assert np.stack(sweep_pdf.importances).sum(axis=1) == pytest.approx(1)


def test_hull_contains_all_wells_and_is_strictly_convex(spark, awkward_dir):
    def to_fixed_point(pairs):
        return np.array(
            [
                [
                    int(Decimal(repr(v)).scaleb(2).quantize(1, ROUND_HALF_UP))
                    for v in pair
                ]
                for pair in pairs
            ]
        )

    points = to_fixed_point(
        load_finite_rows(awkward_dir, ["por", "prod"]).to_numpy().tolist()
    )
    rows = wells.wells_convex_hull(spark, awkward_dir).collect()
    vertices = to_fixed_point((row.por, row.prod) for row in rows)
    assert vertices[0].tolist() == min(points.tolist()) and all(
        vertex in points.tolist() for vertex in vertices.tolist()
    )
    for start, end, next_vertex in zip(
        vertices, np.roll(vertices, -1, axis=0), np.roll(vertices, -2, axis=0)
    ):
        inward_normal = (end - start)[::-1] * [-1, 1]
        assert ((points - start) @ inward_normal >= 0).all() and (
            next_vertex - start
        ) @ inward_normal > 0
    assert rows[0].box_area == pytest.approx(np.ptp(points, axis=0).prod() / 1e4)


def reference_dbscan(ids, points):
    is_neighbour = np.linalg.norm(points[:, None] - points, axis=2) <= 0.3 + 1e-9
    is_core = is_neighbour.sum(axis=1) >= 5
    unassigned = np.iinfo(np.int64).max
    labels = np.where(is_core, ids, unassigned)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        labels = np.where(is_neighbour & is_core, labels, unassigned).min(axis=1)
    point_types = np.where(
        is_core, "core", np.where(labels < unassigned, "border", "noise")
    )
    return zip(
        ids.tolist(),
        point_types.tolist(),
        np.where(labels < unassigned, labels, -1).tolist(),
    )


def test_density_clusters_match_brute_force_dbscan(spark, awkward_dir, tmp_path):
    rng = np.random.default_rng(0)
    # Place dense rings about eps apart, so only a few boundary points determine whether their clusters merge.
    ring_offsets = 0.05 * np.exp(2j * np.pi * np.arange(40) / 40)
    centres = [
        origin + offset * np.exp(0.4j)
        for origin, distance in ((3.1 + 3.1j, 0.398), (5.2 + 3.1j, 0.402))
        for offset in (0, distance)
    ]
    rings = np.add.outer(centres, ring_offsets).ravel()
    eps_spaced_points = [(30 + 0.3 * step, 1.0) for step in range(6)] * 2
    random_points = rng.uniform(-2.5, 2.5, size=(420, 2)).round(2)
    points = np.vstack(
        [
            load_finite_rows(awkward_dir, ["por", "brittle"]),
            np.column_stack([rings.real, rings.imag]),
            eps_spaced_points,
            random_points,
        ]
    )
    ids = rng.permutation(len(points))
    data_dir = write_tables(
        tmp_path,
        wells=[
            {"well_id": i, "por": x, "brittle": y} for i, (x, y) in zip(ids, points)
        ],
    )
    assert_same_rows(
        collect_tuples(wells.wells_density_clusters(spark, data_dir)),
        reference_dbscan(ids, points),
    )


def test_outlier_cleaning_writes_table_without_outliers(spark, awkward_dir, tmp_path):
    flagged_df = wells.wells_outlier_cleaning(spark, awkward_dir, str(tmp_path))
    cleaned_df = Outputs(spark, str(tmp_path)).table("wells_without_outliers").read()
    assert_same_rows(
        collect_tuples(cleaned_df.select("scale_name", "well_id")),
        collect_tuples(
            flagged_df.where("NOT is_outlier").select("scale_name", "well_id")
        ),
    )


def test_synthetic_samples_are_standard_normal_and_independent(spark, medium_dir):
    points_pdf = wells.synthetic_training_points(spark, medium_dir).toPandas()
    samples = np.array(
        [
            (points_pdf.x - 5) / 2,
            points_pdf.y - 2 * points_pdf.x,
            points_pdf.blob_x - 10 * (points_pdf.blob_nbr % 2),
            points_pdf.blob_y - 10 * (points_pdf.blob_nbr // 2),
        ]
    )
    tolerance = 4 / np.sqrt(len(points_pdf))
    assert samples.mean(axis=1) == pytest.approx(0, abs=tolerance) and samples.std(
        axis=1
    ) == pytest.approx(1, abs=tolerance)
    assert np.corrcoef([*samples, points_pdf.blob_nbr]) == pytest.approx(
        np.eye(5), abs=tolerance
    )
    assert np.bincount(points_pdf.blob_nbr) / len(points_pdf) == pytest.approx(
        0.25, abs=tolerance / 2
    )


def test_loss_history_matches_numpy(spark, awkward_dir):
    wells_pdf = load_finite_rows(awkward_dir)
    weights = np.zeros(7)
    expected = []
    x = np.column_stack(
        [np.ones(len(wells_pdf)), standardise_columns(wells_pdf[list(WELL_FEATURES)])]
    )
    y = wells_pdf["prod"].to_numpy()
    for step in range(1, 1001):
        weights = weights - 0.01 * 2 * (x @ weights - y) @ x / len(y)
        expected.append(
            (step, weights.tolist(), float(((x @ weights - y) ** 2).mean()))
        )
    assert_same_rows(
        collect_tuples(wells.wells_descent_loss_history(spark, awkward_dir)), expected
    )


def test_random_forest_beats_mean_baseline_on_held_out_wells(spark, medium_dir):
    scored_pdf = wells.wells_random_forest(spark, medium_dir).toPandas()
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.split_name == name] for name in ("train", "test")
    )
    assert len(scored_pdf) == len(load_finite_rows(medium_dir)) and len(
        test_pdf
    ) == np.ceil(len(scored_pdf) / 5)
    assert scored_pdf.test_mae[0] == pytest.approx(
        (test_pdf.prediction - test_pdf["prod"]).abs().mean()
    )
    assert (
        scored_pdf.test_mae[0]
        <= 0.3 * (test_pdf["prod"] - train_pdf["prod"].mean()).abs().mean()
    )


def test_elastic_net_tuning_uses_custom_scorer(spark, small_dir):
    actual_df = wells.wells_model_comparison(
        spark, small_dir, scorer=lambda y_true, y_pred: -abs(y_pred - y_true)
    )
    assert actual_df.where("model_name = 'elastic_net'").first()[1:3] == pytest.approx(
        (10, 0.1)
    )
