"""Data profiling: row counts, missing values, distributions and most frequent values."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnull,
    lit,
    log,
    percentile_approx,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from millrace.functions.numbers import finite_or_null
from millrace.operators.frames import unpivot, create_small_dataframe
from millrace.operators.quantiles import QUARTILES, quantiles, value_counts


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a condition that matches nulls, and also NaN in a floating-point column."""
    is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return isnull(name) | isnan(name) if is_float else isnull(name)


def position_slice(df: DataFrame, index_col: str, start: int, stop: int) -> DataFrame:
    """Return the rows with an index from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return df.where((col(index_col) >= start) & (col(index_col) < stop))


def preview(df: DataFrame, index_col: str, size: int = 5) -> dict[str, Any]:
    """Return the row count, column types, and first and last rows. ``index_col`` must be zero-based."""
    count = df.count()
    is_head_or_tail = (col(index_col) < size) | (col(index_col) >= count - size)
    rows = sorted(
        (row.asDict() for row in df.where(is_head_or_tail).collect()),
        key=lambda row: row[index_col],
    )
    return {
        "row_count": count,
        "column_types": dict(df.dtypes),
        "first": rows[:size],
        "last": rows[-size:],
    }


def audit_data_quality(
    df: DataFrame, ignore_for_duplicates: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Count total rows, duplicate rows, missing values per column and rows matching each condition."""
    counts = {"rows": F.count("*")}
    counts.update({name: count_if(condition) for name, condition in conditions.items()})
    counts.update(
        {f"null_{name}": count_if(is_missing(df, name)) for name in df.columns}
    )
    distinct_count = (
        df.drop(*ignore_for_duplicates).distinct().agg(F.count("*")).scalar()
    )
    totals = df.agg(*(count.alias(name) for name, count in counts.items()))
    totals = totals.withColumn("duplicate_rows", col("rows") - distinct_count)
    checks = unpivot(
        totals,
        {name: col(name) for name in totals.columns},
        "check_name",
        "row_count",
        ["rows"],
    )
    return checks.select(
        "check_name",
        "row_count",
        (100 * try_divide("row_count", "rows")).alias("row_percent"),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, sum, moments, exact quartiles and the log of the absolute product for each column.

    NaN and infinite values count as missing.
    """
    values = {name: finite_or_null(col(name).cast("double")) for name in columns}
    summaries = [
        struct(
            lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            count_if(value.isNull()).alias("missing_count"),
            F.sum(value).alias("total"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            when(count_if(value == 0) == 0, F.sum(log(F.abs(value)))).alias(
                "log_product"
            ),
        )
        for name, value in values.items()
    ]
    moments = _aggregate_to_rows(df, summaries)
    counts = value_counts(
        unpivot(df, values, "column_name", "value"), "value", ["column_name"]
    )
    profile = moments.join(
        quantiles(counts, QUARTILES, ["column_name"]), "column_name", "left"
    )
    return profile.select(*moments.columns[:-2], *QUARTILES, "max_value", "log_product")


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column in a single pass with bounded memory.

    Count, min and max are exact. The distinct count is an estimate with a standard error of 0.8%, and the
    quartiles have a rank error of at most 0.1%.
    """
    summaries = []
    for name in columns:
        value = finite_or_null(name)
        # Adding 0 normalizes -0.0 to 0.0; hashing first lets the sketch accept any numeric type.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value + 0)), 14)
        quartiles = percentile_approx(
            value.cast("double"), list(QUARTILES.values()), 1000
        )
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                F.count(value).alias("value_count"),
                hll_sketch_estimate(sketch).alias("distinct_estimate"),
                F.min(value).cast("double").alias("min_value"),
                *(
                    quartiles[index].alias(quartile)
                    for index, quartile in enumerate(QUARTILES)
                ),
                F.max(value).cast("double").alias("max_value"),
            )
        )
    return _aggregate_to_rows(df, summaries)


def text_profile(
    df: DataFrame, columns: Sequence[str], unknown_placeholder: str
) -> DataFrame:
    """Compute the non-null, null, unknown and distinct counts and all modes for each column."""
    unpivoted = unpivot(
        df, {name: col(name) for name in columns}, "column_name", "value"
    )
    counts = value_counts(unpivoted, "value", ["column_name"])
    value = col("value")
    frequency = col("frequency")
    totals = counts.groupBy("column_name").agg(
        F.sum(when(value.isNotNull(), frequency)).alias("value_count"),
        F.sum(when(value.isNull(), frequency)).alias("null_count"),
        F.sum(when(value == unknown_placeholder, frequency)).alias("unknown_count"),
        F.count(value).alias("distinct_count"),
        F.max(when(value.isNotNull(), frequency)).alias("top_count"),
    )
    # ``totals`` has one row per column, so it is safe to broadcast.
    top_values = counts.join(broadcast(totals), "column_name").where(
        frequency == col("top_count")
    )
    modes = top_values.groupBy("column_name").agg(
        sort_array(collect_list(value)).alias("modes")
    )
    names_df = create_small_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    profile = names_df.join(totals, "column_name", "left").join(
        modes, "column_name", "left"
    )
    return profile.fillna(0).withColumn(
        "modes", coalesce("modes", array().cast("array<string>"))
    )


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[Any, Any]]:
    """Compute each column's min and max in a single pass; both are None if it has no non-null values."""
    ranges = df.agg(*(struct(F.min(name), F.max(name)) for name in columns)).first()
    return {name: tuple(min_max) for name, min_max in zip(columns, ranges)}


def find_out_of_range_columns(
    df: DataFrame, columns: Sequence[str], low: float, high: float
) -> dict[str, dict[str, Any]]:
    """Return the min and max of each column that has a value outside ``[low, high]``."""
    return {
        name: {"min": min_value, "max": max_value}
        for name, (min_value, max_value) in column_ranges(df, columns).items()
        if min_value is not None and (min_value < low or max_value > high)
    }


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return df.agg(array(*aggregates).alias("summaries")).select(inline("summaries"))
