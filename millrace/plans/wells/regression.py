"""Least-squares models of production."""

import math
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, try_divide

from millrace.functions.numbers import flag
from millrace.functions.randomness import DEFAULT_SEED, uniform
from millrace.models.linear import (
    LinearModel,
    has_unique_fit,
    least_squares,
    r_squared,
    rank,
    variance_inflation,
)
from millrace.models.moments import Moments, moments
from millrace.operators.batches import total
from millrace.operators.frames import create_small_dataframe
from millrace.plans.wells.inputs import REDUCED_FEATURES, read_complete_wells
from millrace.sources.outputs import Outputs
from millrace.sources.tables import WELL_FEATURES, WELL_MEASURES

FEATURE_SETS = {"full": WELL_FEATURES, "reduced": REDUCED_FEATURES}
HIGH_VIF_THRESHOLD = 10

# The Poisson bootstrap samples each row a Poisson(1) number of times (Oza and Russell, 2001), so it needs no row
# count. Entry k is the probability that a row is sampled at most k times.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def wells_least_squares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit production by ordinary least squares on all features and on the reduced set, and score both fits.

    A model without a unique solution is reported with nulls and not saved.
    """
    wells = read_complete_wells(spark, data_dir)
    stats = moments(wells, *WELL_MEASURES)
    outputs = Outputs(spark, output_dir)
    models, r2 = {}, {}
    for name, features in FEATURE_SETS.items():
        subset_stats = stats and stats.select(
            [WELL_MEASURES.index(measure) for measure in (*features, "prod")]
        )
        if subset_stats and has_unique_fit(subset_stats):
            models[name] = least_squares(subset_stats)
            r2[name] = r_squared(subset_stats, models[name])
            outputs.save(f"{name}_production_model", asdict(models[name]))
    errors = (
        F.abs(model.prediction(*FEATURE_SETS[name]) - col("prod"))
        for name, model in models.items()
    )
    mae = dict(zip(models, wells.agg(*map(avg, errors)).first())) if models else {}

    rows = []
    for name, features in FEATURE_SETS.items():
        terms = ("intercept", *features)
        coefficients = (
            models[name].coefficients if name in models else [None] * len(terms)
        )
        rows += [
            (name, term, value, mae.get(name), r2.get(name))
            for term, value in zip(terms, coefficients)
        ]
    return create_small_dataframe(
        spark,
        rows,
        "model_name string, term string, coefficient double, mae double, r2 double",
    )


def predict_production(
    wells: DataFrame, model_dir: str, model_name: str = "full"
) -> DataFrame:
    """Add a ``prediction`` column using a model that ``wells_least_squares`` saved in ``model_dir``."""
    model = LinearModel.from_document(
        Outputs(wells.sparkSession, model_dir).load(f"{model_name}_production_model")
    )
    return wells.withColumn("prediction", model.prediction(*FEATURE_SETS[model_name]))


def wells_collinearity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress production on each feature, and report VIFs and the correlation matrix's rank and determinant."""
    schema = (
        "feature string, correlation double, slope double, intercept double, is_strongest boolean, vif double, "
        "high_vif boolean, matrix_rank int, matrix_determinant double"
    )
    stats = moments(read_complete_wells(spark, data_dir), *WELL_MEASURES)
    if stats is None or not stats.deviation.all():
        return create_small_dataframe(
            spark, ((feature, *[None] * 8) for feature in WELL_FEATURES), schema
        )
    corr_matrix = stats.correlation
    label_index = len(WELL_FEATURES)
    top_indices = np.argsort(
        -np.abs(corr_matrix[:label_index, label_index]).round(12), kind="stable"
    )[:2]
    matrix_diagnostics = (rank(corr_matrix), max(np.linalg.det(corr_matrix), 0.0))
    rows = []
    for index, feature in enumerate(WELL_FEATURES):
        model = least_squares(stats.select([index, label_index]))
        vif = variance_inflation(stats.select(range(label_index)), index)
        is_high_vif = vif is None or bool(vif > HIGH_VIF_THRESHOLD)
        fit_summary = (
            corr_matrix[index, label_index],
            model.weights[0, 0],
            model.intercept[0],
            index in top_indices,
        )
        rows.append((feature, *fit_summary, vif, is_high_vif, *matrix_diagnostics))
    return create_small_dataframe(spark, rows, schema)


def wells_bagging_oob(
    spark: SparkSession, data_dir: str, bags: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Average linear models fitted on bootstrap samples, and compute the out-of-bag (OOB) error.

    Samples are never materialized: each well is weighted by its draw count, so one pass fits all bags.
    """
    draws = {
        f"draw_{bag}": uniform(seed, f"bag {bag}", "well_id") for bag in range(bags)
    }
    wells = read_complete_wells(spark, data_dir).withColumns(draws)

    def compute_bag_moments(
        values: np.ndarray, uniforms: np.ndarray
    ) -> tuple[Moments, ...]:
        return tuple(
            Moments.of(values, weights)
            for weights in np.searchsorted(_POISSON_CDF, uniforms.T)
        )

    empty_moments = [Moments.of(np.empty((0, len(WELL_MEASURES))))] * bags
    bag_moments = (
        total(wells.select(array(*WELL_MEASURES), array(*draws)), compute_bag_moments)
        or empty_moments
    )
    predictions = [
        least_squares(stats).prediction(*WELL_FEATURES) for stats in bag_moments
    ]
    oob_flags = [flag(col(draw) <= float(_POISSON_CDF[0])) for draw in draws]
    predicted = wells.select(
        "well_id",
        "prod",
        (sum(predictions) / bags).alias("prediction"),
        sum(oob_flags).alias("oob_bags"),
        try_divide(
            sum(is_oob * value for is_oob, value in zip(oob_flags, predictions)),
            sum(oob_flags),
        ).alias("oob_prediction"),
    )
    oob_mse = predicted.agg(avg((col("oob_prediction") - col("prod")) ** 2))
    return predicted.withColumn("oob_mse", oob_mse.scalar())
