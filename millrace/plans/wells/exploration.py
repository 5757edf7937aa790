"""Exploratory analysis of the wells: distributions, outliers and clusters."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, log1p
from pyspark.sql.types import DoubleType

from millrace.functions.numbers import all_finite, finite_or_null, flag, is_finite
from millrace.functions.randomness import DEFAULT_SEED, choice, normal
from millrace.models.density_clusters import dbscan
from millrace.models.distributions import (
    fit_laplace,
    kernel_density,
    laplace_log_density,
)
from millrace.operators.frames import create_small_dataframe, union_by_name
from millrace.operators.hull import convex_hull
from millrace.operators.ordering import with_row_number
from millrace.operators.outliers import mark_outliers
from millrace.operators.profiling import column_ranges, columns_of_type, numeric_profile
from millrace.operators.quantiles import value_counts
from millrace.sources.outputs import Outputs
from millrace.sources.tables import read_table

# Prevents floating-point error from excluding wells whose decimal distance is exactly the radius.
RADIUS_TOLERANCE = 1e-9


def wells_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure: counts, missing values, moments and exact quartiles."""
    wells = read_table(spark, data_dir, "wells")
    return numeric_profile(wells, columns_of_type(wells, DoubleType))


def wells_outlier_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect permeability outliers on the linear and log scales, and impute a typical value for them.

    Also publishes a table of the non-outlier wells for each scale.
    """
    wells = read_table(spark, data_dir, "wells")
    permeability = finite_or_null("perm")
    flagged = union_by_name(
        mark_outliers(wells, "perm", scaled_value).withColumn("scale_name", lit(scale))
        for scale, scaled_value in (
            ("plain", permeability),
            ("log", log1p(permeability)),
        )
    )
    inliers = flagged.where(~col("is_outlier")).select("scale_name", *wells.columns)
    Outputs(spark, output_dir).publish("wells_without_outliers", inliers)
    return flagged.select(
        "well_id",
        "scale_name",
        "perm",
        "is_outlier",
        col("replaced").alias("perm_replaced"),
    )


def wells_productive_slice(
    spark: SparkSession, data_dir: str, por_above: float = 15, prod_above: float = 5000
) -> DataFrame:
    """Filter to wells above both thresholds and add a zero-based row number ordered by id."""
    is_productive = (
        all_finite(["por", "prod"])
        & (col("por") > por_above)
        & (col("prod") > prod_above)
    )
    selected = read_table(spark, data_dir, "wells").where(is_productive)
    return with_row_number(selected, "row_position", ["well_id"]).select(
        "well_id", "row_position", "por", "prod"
    )


def wells_convex_hull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vertices and bounding box area of the wells' convex hull in porosity and production."""

    def to_hundredths(name: str) -> Column:
        return (col(name).cast("decimal(34,2)") * 100).cast("decimal(34,0)")

    wells = read_table(spark, data_dir, "wells").where(all_finite(["por", "prod"]))
    # Rounding is monotonic, so only the min and max at each porosity need the slow decimal cast.
    extremes = wells.groupBy("por").agg(
        explode(array(F.min("prod"), F.max("prod"))).alias("prod")
    )
    vertices = convex_hull(extremes, to_hundredths("por"), to_hundredths("prod"))
    box_area = math.prod(max(axis) - min(axis) for axis in zip(*vertices)) / 100**2
    rows = (
        (index, x / 100, y / 100, len(vertices), box_area)
        for index, (x, y) in enumerate(vertices)
    )
    return create_small_dataframe(
        spark,
        rows,
        "vertex_nbr int, por double, prod double, vertex_count int, box_area double",
    )


def wells_density_estimates(
    spark: SparkSession, data_dir: str, bandwidth: float = 0.28, points: int = 1000
) -> DataFrame:
    """Estimate the porosity distribution on a grid using Gaussian KDE and a fitted Laplace distribution."""
    schema = (
        "grid_nbr int, x double, kernel_density double, laplace_location double, laplace_scale double, "
        "laplace_log_density double"
    )
    counts = value_counts(
        read_table(spark, data_dir, "wells").where(is_finite("por")), "por"
    )
    min_value, max_value = column_ranges(counts, ["value"])["value"]
    if min_value is None:
        return create_small_dataframe(spark, [], schema)
    grid = np.linspace(min_value, max_value, points)
    location, scale = fit_laplace(counts).first()
    rows = (
        (
            index,
            x,
            density,
            location,
            scale,
            laplace_log_density(x, location, scale) if scale else None,
        )
        for index, (x, density) in enumerate(
            zip(grid, kernel_density(counts, grid, bandwidth))
        )
    )
    return create_small_dataframe(spark, rows, schema)


def wells_density_clusters(
    spark: SparkSession, data_dir: str, radius: float = 0.3, min_neighbours: int = 5
) -> DataFrame:
    """Cluster wells on porosity and brittleness with DBSCAN; noise points get cluster id -1."""
    wells = read_table(spark, data_dir, "wells").where(all_finite(["por", "brittle"]))
    points = wells.select("well_id", "por", "brittle").toDF("id", "x", "y")
    clustered = dbscan(points, radius + RADIUS_TOLERANCE, min_neighbours)
    return clustered.select(col("id").alias("well_id"), "point_kind", "cluster_id")


def synthetic_training_points(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a noisy linear sample and a labelled Gaussian blob sample per well id, to test models at scale."""

    def sample_noise(salt: str) -> Column:
        return normal(seed, salt, "well_id")

    x = 5 + 2 * sample_noise("x")
    blob = choice(4, seed, "blob", "well_id")
    return read_table(spark, data_dir, "wells").select(
        "well_id",
        x.alias("x"),
        (2 * x + sample_noise("y")).alias("y"),
        blob.alias("blob_nbr"),
        (10 * (blob % 2) + sample_noise("blob x")).alias("blob_x"),
        (10 * flag(blob >= 2) + sample_noise("blob y")).alias("blob_y"),
    )
