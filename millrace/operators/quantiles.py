"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead counts
the values, computes cumulative counts in value order across tasks, and keeps only the values at the target
ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from millrace.functions.numbers import column
from millrace.operators.joins import skew_join
from millrace.operators.ordering import order_rows, key_sum, running_sum
from millrace.workspace import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return a materialized frequency table of ``by``, ``value`` and ``frequency``, including nulls."""
    counts = df.groupBy(*by, column(value).alias("value")).agg(
        count("*").alias("frequency")
    )
    return materialize(counts)


def quantiles(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one quantile column per named probability from ``value_counts`` output.

    Nulls are ignored. The quantile for probability p is linearly interpolated at position p(n - 1).
    """
    non_null = counts.where(col("value").isNotNull())
    ranked = (
        order_rows(non_null, ["value"], by)
        .add(upto=running_sum("frequency"), n=key_sum("frequency"))
        .rows
    )

    def quantile(probability: float) -> Column:
        def value_at(position: Column) -> Column:
            return F.min(when(col("upto") > position, col("value"))).cast("double")

        position = probability * (col("n") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*by).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def weighted_mean(value: Column | str = "value") -> Column:
    """Return the frequency-weighted mean of an expression, as an aggregate over non-null ``value_counts`` rows."""
    return F.sum(column(value) * col("frequency")) / F.sum("frequency")


def box_statistics(df: DataFrame, value: Column | str, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: count, quartiles, IQR, whiskers within 1.5 * IQR and outlier count."""
    counts = value_counts(df, value, by).where(col("value").isNotNull())
    quartiles_df = quantiles(counts, QUARTILES, by).withColumn(
        "iqr", col("q3") - col("q1")
    )
    is_inlier = col("value").between(
        col("q1") - 1.5 * col("iqr"), col("q3") + 1.5 * col("iqr")
    )
    return (
        skew_join(counts, materialize(quartiles_df), by, null_safe=True)
        .groupBy(*by, *QUARTILES, "iqr")
        .agg(
            F.sum("frequency").alias("value_count"),
            F.min(when(is_inlier, col("value"))).alias("lower_whisker"),
            F.max(when(is_inlier, col("value"))).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )
