"""Non-parametric production models: decision stumps, trees, random forests and k-nearest neighbours."""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from millrace.functions.randomness import DEFAULT_SEED
from millrace.models.deep_trees import grow_deep_tree
from millrace.models.moments import moments
from millrace.models.neighbour_votes import mean_by_k
from millrace.models.thresholds import find_best_thresholds, remaining_variance
from millrace.models.trees import grow_forest
from millrace.operators.batches import with_arrays
from millrace.operators.encoding import Standardiser
from millrace.operators.frames import create_small_dataframe, repartition_small_scan
from millrace.operators.neighbours import NeighbourIndex
from millrace.operators.splits import train_test_split
from millrace.plans.wells.inputs import REDUCED_FEATURES, read_complete_wells
from millrace.sources.tables import WELL_FEATURES
from millrace.workspace import materialize

TREE_BINS = 64


def wells_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature, find the split threshold that minimises the residual variance of production."""
    wells = read_complete_wells(spark, data_dir)
    production_stats = moments(wells, "prod")
    best_splits = []
    if production_stats is not None:
        criteria = {
            "variance": remaining_variance(float(production_stats.deviation[0] ** 2))
        }
        centred = col("prod") - float(production_stats.mean[0])
        best_splits = find_best_thresholds(
            wells, WELL_FEATURES, centred, criteria, relative_ties=True
        )
    rows = (
        (row.feature, row.threshold, row.impurity, row.left_count, row.is_best)
        for row in best_splits
    )
    schema = "feature string, threshold double, split_error double, left_count bigint, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def wells_tree_depth_sweep(
    spark: SparkSession, data_dir: str, max_depth: int = 25
) -> DataFrame:
    """Report a regression tree's MSE and feature importances at each depth, flagging the lowest test MSE."""
    schema = "max_depth int, train_mse double, test_mse double, importances array<double>, is_best boolean"
    split = train_test_split(
        read_complete_wells(spark, data_dir), ["well_id"], Fraction(1, 5), round_up=True
    )
    is_train = col("split_name") == "train"
    wells = materialize(
        split.select(array(*WELL_FEATURES), "prod", is_train).toDF(
            "features", "label", "is_train"
        )
    )
    sizes = dict(wells.groupBy("is_train").count().collect())
    if True not in sizes:
        return create_small_dataframe(spark, [], schema)
    tree = grow_deep_tree(
        wells,
        is_classifier=False,
        depth=max_depth,
        width=len(WELL_FEATURES),
        bins=TREE_BINS,
    )
    depth_results = list(tree.by_depth())
    best = min(depth_results, key=lambda result: result.test_error / sizes[False])
    rows = (
        (
            result.depth,
            result.train_error / sizes[True],
            result.test_error / sizes[False],
            result.importances,
            result is best,
        )
        for result in depth_results
    )
    return create_small_dataframe(spark, rows, schema)


def wells_random_forest(
    spark: SparkSession,
    data_dir: str,
    trees: int = 100,
    depth: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each well's production with a random forest, and report the MAE on a 20% test split."""
    split = train_test_split(
        read_complete_wells(spark, data_dir),
        ["well_id"],
        Fraction(1, 5),
        round_up=True,
        seed=seed,
    )
    passthrough_cols = ["well_id", "prod", "split_name"]
    wells = materialize(
        split.select(*passthrough_cols, array(*WELL_FEATURES).alias("features"))
    )
    train = wells.where(col("split_name") == "train").withColumnRenamed("prod", "label")
    min_label, max_label = train.agg(F.min("label"), F.max("label")).first()
    forest = grow_forest(
        train, classes=None, depth=depth, trees=trees, bins=TREE_BINS, seed=seed
    )

    def predict(features: np.ndarray) -> np.ndarray:
        # Clip to the label range: with very few wells, a tree may get an empty sample and predict a spurious 0.
        return forest.predict(features)[:, 0].clip(min_label, max_label)

    scoring_input = repartition_small_scan(wells.where(lit(min_label is not None)))
    predicted = materialize(
        with_arrays(
            scoring_input, predict, ["features"], "prediction double", passthrough_cols
        )
    )
    error = F.abs(col("prediction") - col("prod"))
    return predicted.withColumn(
        "test_mae",
        predicted.where(col("split_name") == "test").agg(avg(error)).scalar(),
    )


def wells_knn_regression(
    spark: SparkSession, data_dir: str, max_neighbours: int = 19
) -> DataFrame:
    """Evaluate k-NN regression of production for each k, holding out every fifth well, and flag the best k."""
    wells = read_complete_wells(spark, data_dir)
    is_test = col("well_id") % 5 == 0
    feature_stats = Standardiser.fit(wells.where(~is_test), REDUCED_FEATURES).moments
    vector = array(
        *(col(name) / (stddev or 1.0) for name, (_, stddev) in feature_stats.items())
    )
    train = (
        wells.where(~is_test)
        .select("well_id", vector, "prod")
        .toDF("id", "vector", "prod")
    )
    test = (
        wells.where(is_test)
        .select("well_id", vector, "prod")
        .toDF("query_id", "vector", "actual")
    )

    predicted = mean_by_k(
        NeighbourIndex(train, max_neighbours).search(test),
        "prod",
        range(1, max_neighbours + 1),
    )
    mse = avg((col("prediction") - col("actual")) ** 2).alias("mse")
    scores = sorted(
        predicted.join(test, "query_id").groupBy("k").agg(count("*"), mse).collect()
    )
    best = min(scores, key=lambda score: score.mse, default=None)
    rows = ((*score, score == best) for score in scores)
    return create_small_dataframe(
        spark, rows, "k int, test_count bigint, mse double, is_best boolean"
    )
