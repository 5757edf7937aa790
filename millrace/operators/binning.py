"""Aggregations over numbered bins, including empty bins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from millrace.functions.numbers import flag
from millrace.operators.frames import create_small_dataframe
from millrace.operators.profiling import column_ranges

_BIN_SCHEMA = "bin_nbr int, lower_edge double, upper_edge double"


def aggregate_bins(
    df: DataFrame,
    bin_nbr: Column,
    bins: Sequence[tuple[int, float, float]],
    count_col: str,
    *aggregates: Column
) -> DataFrame:
    """Return the row count and ``aggregates`` for each (bin number, lower edge, upper edge) in ``bins``."""
    aggregated_df = df.groupBy(bin_nbr.cast("int").alias("bin_nbr")).agg(
        count("*").alias(count_col), *aggregates
    )
    return (
        create_small_dataframe(df.sparkSession, bins, _BIN_SCHEMA)
        .join(aggregated_df, "bin_nbr", "left")
        .fillna(0, count_col)
    )


def equal_width_bins(
    df: DataFrame, value_col: str, num_bins: int, count_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate over equal-width, right-closed bins, numbered from 1. Values in ``value_col`` must be finite.

    The first bin's lower edge is extended by 0.1% of the range to include the minimum.
    """
    min_value, max_value = column_ranges(df, [value_col])[value_col]
    edges = []
    if min_value is not None:
        width = (max_value - min_value) / num_bins
        for number in range(1, num_bins + 1):
            upper = min_value + number * width
            edges.append(
                (
                    number,
                    upper
                    - width
                    - (0.001 * (max_value - min_value) if number == 1 else 0),
                    upper,
                )
            )
    bin_nbr = sum((flag(col(value_col) > upper) for _, _, upper in edges[:-1]), lit(1))
    return aggregate_bins(df, bin_nbr, edges, count_col, *aggregates)
