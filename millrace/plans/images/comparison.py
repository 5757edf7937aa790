"""Tune and compare five classifiers on PCA-reduced tiles."""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.randomness import DEFAULT_SEED, choice
from millrace.models.linear_classifiers import (
    Logistic,
    Problem,
    Softmax,
    fit_all,
    margins,
)
from millrace.models.moments import moments
from millrace.models.principal_components import PrincipalComponents
from millrace.models.trees import Forest, grow_forest
from millrace.models.validation import (
    FOLDS,
    confusions,
    fit_concurrently,
    fold_confusions,
    other_folds,
)
from millrace.operators.batches import with_arrays
from millrace.operators.encoding import CategoryEncoder
from millrace.operators.frames import create_small_dataframe, repartition_small_scan
from millrace.plans.images.folder import is_labelled, read_tiles
from millrace.sources.outputs import Outputs
from millrace.workspace import materialize

PCA_COMPONENTS = 8
MODEL_NAMES = ("softmax", "one_vs_rest", "tree", "bagged_trees", "forest")
C_VALUES = (0.01, 0.1, 1.0, 10.0)
TREE_DEPTHS = (2, 4, 6, 8, 10)
FOREST_SIZES = (10, 50, 100, 200)
FOREST_SETTINGS = {"depth": 6, "feature_subset": "sqrt", "bins": 16}
BAGGED_SIZES = range(2, 21, 2)


@dataclass(frozen=True)
class _CandidateModels:
    """All hyperparameter candidates for the four tuned models, fitted on the same folds."""

    linear: dict[tuple[str, float], np.ndarray]
    tree: Forest
    forest: Forest

    def predict(self, features: np.ndarray) -> dict[tuple[str, float], np.ndarray]:
        scores = {
            candidate: margins(weights, features)
            for candidate, weights in self.linear.items()
        }
        by_depth = dict(enumerate(self.tree.by_depth(features), start=1))
        scores |= {("tree", depth): by_depth[depth] for depth in TREE_DEPTHS}
        scores |= {
            ("forest", size): probs
            for size, probs in self.forest.by_size(features, FOREST_SIZES).items()
        }
        return {
            candidate: class_scores.argmax(axis=1)
            for candidate, class_scores in scores.items()
        }


def image_reduced_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Standardise tiles, reduce them to eight components, then tune five classifiers by macro F1 and test them."""
    schema = "model_name string, train_count bigint, test_count bigint, accuracy double, macro_f1 double"
    tiles = read_tiles(spark, data_dir).where(
        is_labelled("train") | is_labelled("test")
    )
    pixel_moments = moments(tiles.where(is_labelled("train")), "pixels")
    if pixel_moments is None:
        return create_small_dataframe(spark, [], schema)
    reduced, num_classes = _reduce_dimensions(
        tiles,
        PrincipalComponents.of(pixel_moments, PCA_COMPONENTS, standardise=True),
        seed,
    )
    train, test = (
        reduced.where(col("split_name") == split) for split in ("train", "test")
    )

    candidates = _fit_candidates(train, num_classes, seed)
    cv_matrices = fold_confusions(
        train, lambda features, fold: candidates[fold].predict(features), num_classes
    )
    validation_f1 = {
        candidate: np.mean([matrix.macro_f1 for matrix in matrices])
        for candidate, matrices in cv_matrices.items()
    }
    best_params = {}
    for name, param in sorted(validation_f1, key=validation_f1.get, reverse=True):
        best_params.setdefault(name, param)
    best_params["bagged_trees"] = max(BAGGED_SIZES)
    final_models = candidates[None]
    bagged = grow_forest(
        train,
        classes=num_classes,
        depth=best_params["tree"],
        trees=best_params["bagged_trees"],
        seed=seed,
    )

    def predict(features: np.ndarray) -> dict[tuple[str, float], np.ndarray]:
        by_size = bagged.by_size(features, BAGGED_SIZES)
        return final_models.predict(features) | {
            ("bagged_trees", size): by_size[size].argmax(axis=1) for size in by_size
        }

    test_matrices = confusions(repartition_small_scan(test), predict, num_classes)

    def get_metrics(name: str, param: float) -> dict[str, float]:
        return {
            "accuracy": test_matrices[name, param].accuracy,
            "macro_f1": test_matrices[name, param].macro_f1,
        }

    outputs = Outputs(spark, output_dir)
    outputs.report("chosen_settings", best_params)
    outputs.report(
        "bagging_by_size",
        {size: get_metrics("bagged_trees", size) for size in BAGGED_SIZES},
    )
    split_counts = (
        pixel_moments.count,
        test_matrices["tree", best_params["tree"]].support.sum(),
    )
    return create_small_dataframe(
        spark,
        (
            (name, *split_counts, *get_metrics(name, best_params[name]).values())
            for name in MODEL_NAMES
        ),
        schema,
    )


def _reduce_dimensions(
    tiles: DataFrame, pca: PrincipalComponents, seed: int
) -> tuple[DataFrame, int]:
    """Return rows of ``split_name``, encoded ``label``, ``fold`` and projected ``features``, plus the class count."""
    encoder = CategoryEncoder.fit(tiles, ["label"])
    index_cols = {
        "label": encoder.code("label"),
        "fold": choice(len(FOLDS), seed, "fold", "file_path"),
    }
    keep_cols = ["split_name", *index_cols]
    reduced = with_arrays(
        tiles.withColumns(index_cols),
        pca.project,
        ["pixels"],
        "features array<double>",
        keep_cols,
    )
    return materialize(reduced), len(encoder.categories["label"])


def _fit_candidates(
    train: DataFrame, num_classes: int, seed: int
) -> dict[int | None, _CandidateModels]:
    """Fit the candidates for each held-out fold; the ``None`` key holds those fitted on all folds."""
    holdout_folds = (*FOLDS, None)
    losses = {
        "softmax": [Softmax(num_classes)],
        "one_vs_rest": [Logistic(label) for label in range(num_classes)],
    }
    problems = {
        (fold, name, c_value): [
            Problem(loss, c_value, other_folds(fold)) for loss in losses[name]
        ]
        for fold, name, c_value in product(holdout_folds, losses, C_VALUES)
    }
    weights = fit_all(
        train,
        PCA_COMPONENTS,
        (problem for subproblems in problems.values() for problem in subproblems),
    )

    def fit_tree_model(model_key: tuple[str, int | None]) -> Forest:
        name, fold = model_key
        params = (
            {"depth": max(TREE_DEPTHS)}
            if name == "tree"
            else {"trees": max(FOREST_SIZES), **FOREST_SETTINGS}
        )
        return grow_forest(
            train.where(col("fold").isin(*other_folds(fold))),
            classes=num_classes,
            seed=seed,
            **params,
        )

    tree_models = fit_concurrently(
        train.sparkSession, fit_tree_model, product(("forest", "tree"), holdout_folds)
    )

    def get_linear_weights(fold: int | None) -> dict[tuple[str, float], np.ndarray]:
        grid = product(losses, C_VALUES)
        return {
            candidate: np.hstack(
                [weights[problem] for problem in problems[fold, *candidate]]
            )
            for candidate in grid
        }

    return {
        fold: _CandidateModels(
            get_linear_weights(fold),
            tree_models["tree", fold],
            tree_models["forest", fold],
        )
        for fold in holdout_folds
    }
