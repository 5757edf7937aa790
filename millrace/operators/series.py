"""Operators for daily time series.

A series has at most one row per day, so its size is bounded by its date range and an ordinary window over it
is safe. Aggregate raw rows to daily grain first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    flatten,
    last,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)


def interpolate(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], date_col: str
) -> DataFrame:
    """Fill nulls in each series by linear interpolation, using row position rather than date.

    Leading nulls are backfilled and trailing nulls are forward-filled. An all-null series stays null.
    """
    forward = Window.partitionBy(*by).orderBy(date_col)
    backward = Window.partitionBy(*by).orderBy(desc(date_col))
    position = col("_position")

    def interpolate_column(name: str) -> Column:
        # Use expanding frames in both directions; a shrinking (unbounded following) frame takes quadratic time.
        (start, start_value), (end, end_value) = (
            [
                last(value, ignorenulls=True).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                )
                for value in (when(col(name).isNotNull(), position), col(name))
            ]
            for window in (forward, backward)
        )
        interpolated = start_value + (end_value - start_value) * try_divide(
            position - start, end - start
        )
        return coalesce(interpolated, start_value, end_value)

    indexed = df.withColumn("_position", row_number().over(forward))
    return indexed.withColumns(
        {name: interpolate_column(name) for name in columns}
    ).drop("_position")


def trailing_mean(
    value_col: str, window_size: int, by: Sequence[str], date_col: str
) -> Column:
    """Return the mean of the preceding ``window_size`` rows, or null unless all of them have a value."""
    window = Window.partitionBy(*by).orderBy(date_col).rowsBetween(-window_size, -1)
    return when(
        count(value_col).over(window) == window_size, avg(value_col).over(window)
    )


def fill_calendar(
    df: DataFrame, by: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add a row for each missing date within a series, with value 0 and ``is_filled`` set to true."""
    days_to_next = datediff(
        lead(date_col).over(Window.partitionBy(*by).orderBy(date_col)), date_col
    )
    spans = df.withColumn("_span", coalesce(days_to_next, lit(1)))
    is_filled = col("_offset") > 0
    return spans.withColumn(
        "_offset", explode(sequence(lit(0), col("_span") - 1))
    ).select(
        *by,
        date_add(date_col, "_offset").alias(date_col),
        when(is_filled, 0).otherwise(col(value_col)).alias(value_col),
        is_filled.alias("is_filled"),
    )


def collect_series_arrays(
    df: DataFrame, by: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Aggregate each series into one row with date-ordered ``days`` and ``values`` arrays and a ``total``.

    Slicing sliding windows from these arrays is far cheaper than collecting a window frame for every row.
    """
    points = sort_array(collect_list(struct(date_col, value_col)))
    series = df.groupBy(*by).agg(
        points.alias("points"), F.sum(value_col).alias("total")
    )
    return series.select(
        *by,
        col("points")[date_col].alias("days"),
        col("points")[value_col].alias("values"),
        "total",
    )


def fill_array_gaps(series: DataFrame) -> DataFrame:
    """Insert the missing dates, with value 0, into the arrays returned by ``collect_series_arrays``."""
    next_days = F.slice("days", 2, size("days"))
    gaps = zip_with(
        "days",
        next_days,
        lambda day, next_day: coalesce(datediff(next_day, day) - 1, lit(0)),
    )
    padded = zip_with(
        "values",
        gaps,
        lambda value, gap: concat(array(value), array_repeat(value * 0, gap)),
    )
    date_range = sequence(element_at("days", 1), element_at("days", -1))
    return series.withColumn("values", flatten(padded)).withColumn("days", date_range)
