"""Linear production models fitted by full-batch gradient descent, mini-batch SGD and coordinate descent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.numbers import standardised
from millrace.functions.randomness import DEFAULT_SEED, choice
from millrace.models.descent import (
    ClippedGradientDescent,
    minibatch_descent,
    squared_error_path,
)
from millrace.models.linear import coordinate_descent
from millrace.models.moments import moments
from millrace.operators.frames import create_small_dataframe
from millrace.plans.wells.inputs import REDUCED_FEATURES, read_complete_wells
from millrace.sources.outputs import Outputs
from millrace.sources.tables import WELL_FEATURES, WELL_MEASURES


def wells_gradient_descent(
    spark: SparkSession, data_dir: str, steps: int = 100
) -> DataFrame:
    """Fit standardised production by clipped batch gradient descent (squared or absolute loss; L1, L2 or no penalty)."""
    wells = read_complete_wells(spark, data_dir).select(*REDUCED_FEATURES, "prod")
    fits = ClippedGradientDescent(
        steps, step_size=0.05, penalty_strength=0.05, max_gradient=5
    ).fit(wells)
    rows = (
        (loss_name, penalty, feature, weight, fit.losses[steps])
        for (loss_name, penalty), fit in fits.items()
        for feature, weight in zip(REDUCED_FEATURES, fit.weights)
    )
    schema = "loss_name string, penalty string, feature string, weight double, final_loss double"
    return create_small_dataframe(spark, rows, schema)


def wells_descent_loss_history(
    spark: SparkSession, data_dir: str, step_size: float = 0.01, steps: int = 1000
) -> DataFrame:
    """Fit production by plain gradient descent and return the weights and MSE after each step."""
    stats = moments(read_complete_wells(spark, data_dir), *WELL_MEASURES)
    history = squared_error_path(stats, step_size, steps) if stats else ()
    rows = ((step, *state) for step, state in enumerate(history, start=1))
    return create_small_dataframe(
        spark, rows, "step_nbr int, weights array<double>, mse double"
    )


def wells_minibatch_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_size: float = 0.001,
    batches: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit production by mini-batch SGD and compare it with a baseline that predicts the mean.

    Each well is assigned to one of ``batches`` mini-batches up front, and each step samples one batch at random.
    """
    schema = "term string, weight double, mse double, naive_mse double"
    terms = ("intercept", *REDUCED_FEATURES)
    wells = read_complete_wells(spark, data_dir)
    stats = moments(wells, *REDUCED_FEATURES, "prod")
    if stats is None:
        return create_small_dataframe(
            spark, ((term, 0.0, None, None) for term in terms), schema
        )
    features = list(
        map(
            standardised,
            REDUCED_FEATURES,
            stats.mean.tolist(),
            stats.deviation.tolist(),
        )
    )
    batch_id = choice(batches, seed, "batch", "well_id")
    fit = minibatch_descent(
        wells,
        features,
        col("prod"),
        batch_id,
        step_size=step_size,
        tolerance=1e-6,
        max_steps=100_000,
        seed=seed,
    )
    Outputs(spark, output_dir).save("mse_by_step", fit.losses)
    errors = (fit.losses[max(fit.losses)], stats.deviation[-1] ** 2)
    return create_small_dataframe(
        spark,
        ((term, weight, *errors) for term, weight in zip(terms, fit.weights)),
        schema,
    )


def wells_coordinate_descent(
    spark: SparkSession, data_dir: str, sweeps: int = 1000
) -> DataFrame:
    """Fit production by cyclic coordinate descent on columns scaled to unit norm."""
    terms = ("intercept", *WELL_FEATURES)
    stats = moments(read_complete_wells(spark, data_dir), *WELL_MEASURES)
    weights, mse = (
        coordinate_descent(stats, sweeps) if stats else ([0.0] * len(terms), None)
    )
    rows = ((term, weight, mse) for term, weight in zip(terms, weights))
    return create_small_dataframe(spark, rows, "term string, weight double, mse double")
