"""Fit distributions to ``value_counts`` output and evaluate their log densities."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from millrace.operators.batches import total
from millrace.operators.joins import skew_join
from millrace.operators.quantiles import quantiles, weighted_mean

# Beyond this many bandwidths, a kernel contributes less than 1e-21 of its peak.
_KERNEL_CUTOFF = 10
_VALUES_PER_BATCH = 512


def fit_gaussian(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's mean as ``location`` and population standard deviation as ``scale``."""
    centred = _centre_values(
        counts, counts.groupBy(*by).agg(weighted_mean().alias("location")), by
    )
    return centred.groupBy(*by, "location").agg(
        sqrt(weighted_mean(col("offset") ** 2)).alias("scale")
    )


def fit_laplace(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's exact median as ``location`` and the mean absolute deviation from it as ``scale``."""
    centred = _centre_values(counts, quantiles(counts, {"location": 0.5}, by), by)
    return centred.groupBy(*by, "location").agg(
        weighted_mean(F.abs("offset")).alias("scale")
    )


def gaussian_log_density(
    x: np.ndarray, location: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return -0.5 * ((x - location) / scale) ** 2 - np.log(scale * np.sqrt(2 * np.pi))


def laplace_log_density(
    x: np.ndarray, location: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return -np.abs(x - location) / scale - np.log(2 * scale)


def kernel_density(counts: DataFrame, grid: np.ndarray, bandwidth: float) -> np.ndarray:
    """Evaluate a Gaussian kernel density estimate on an ascending grid. ``counts`` must be non-empty."""

    def sum_kernels(
        values: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, int]:
        sums = np.zeros(len(grid))
        order = np.argsort(values)
        for start in range(0, len(order), _VALUES_PER_BATCH):
            batch_indices = order[start : start + _VALUES_PER_BATCH]
            grid_start = np.searchsorted(
                grid, values[batch_indices[0]] - _KERNEL_CUTOFF * bandwidth
            )
            grid_stop = np.searchsorted(
                grid,
                values[batch_indices[-1]] + _KERNEL_CUTOFF * bandwidth,
                side="right",
            )
            kernels = np.exp(
                gaussian_log_density(
                    grid[grid_start:grid_stop, None], values[batch_indices], bandwidth
                )
            )
            sums[grid_start:grid_stop] += kernels @ frequencies[batch_indices]
        return sums, frequencies.sum()

    sums, count = total(counts.select("value", "frequency"), sum_kernels)
    return sums / count


def _centre_values(
    counts: DataFrame, locations: DataFrame, by: Sequence[str]
) -> DataFrame:
    with_location = (
        skew_join(counts, locations, by)
        if by
        else counts.withColumn("location", locations.scalar())
    )
    return with_location.withColumn("offset", col("value") - col("location"))
