"""Outlier detection using the three-sigma rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)


def mark_outliers(
    df: DataFrame, value_col: str, metric: Column, z_threshold: float = 3.0
) -> DataFrame:
    """Add ``is_outlier`` and ``replaced``, a copy of ``value_col`` with outliers imputed by the mode of the inliers.

    A row is an outlier if ``metric`` is more than ``z_threshold`` sample standard deviations from its mean. Rows
    with a null metric are not flagged and are excluded from the statistics. Mode ties go to the smallest value.
    """
    has_variance = F.min(metric) < F.max(metric)
    mean, stddev = df.agg(avg(metric), when(has_variance, stddev_samp(metric))).first()
    is_outlier = (
        coalesce(F.abs(metric - mean) > z_threshold * stddev, lit(False))
        if stddev
        else lit(False)
    )
    inlier_counts_df = (
        df.where(metric.isNotNull() & ~is_outlier).groupBy(value_col).count()
    )
    mode = inlier_counts_df.agg(
        min_by(value_col, struct(-col("count"), value_col))
    ).scalar()
    return df.withColumns(
        {
            "is_outlier": is_outlier,
            "replaced": when(is_outlier, mode).otherwise(col(value_col)),
        }
    )
