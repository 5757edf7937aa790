"""Sliding windows over each store and item's daily units, as input and targets for forecasting."""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from millrace.operators.frames import get_shuffle_partitions
from millrace.operators.series import (
    collect_series_arrays,
    fill_calendar,
    fill_array_gaps,
)
from millrace.operators.splits import train_test_split
from millrace.plans.demand.features import SERIES_KEY, series_id
from millrace.sources.tables import read_table
from millrace.workspace import materialize

DAYS_PER_WEEK = 7
WEEKLY_LOOKBACK_DAYS = 60
TEST_DAYS = 14
VALIDATION_DAYS = 30

HORIZON_LOOKBACK_DAYS = 30
HORIZONS = {"week": 7, "month": 30, "season": 90}
MAX_HORIZON_DAYS = max(HORIZONS.values())
VALIDATION_FRACTION = Fraction(1, 5)


def aggregate_daily_units(units: DataFrame) -> DataFrame:
    return units.groupBy(*SERIES_KEY, "sale_date").agg(
        F.sum(coalesce("units", lit(0))).alias("units")
    )


def build_active_series(units: DataFrame) -> DataFrame:
    """Return one row per series with nonzero total units, with its recorded ``days`` and their ``values``."""
    return (
        collect_series_arrays(
            aggregate_daily_units(units), SERIES_KEY, "sale_date", "units"
        )
        .where(col("total") != 0)
        .drop("total")
    )


def build_weekly_series(units: DataFrame) -> DataFrame:
    """Return one row per active series long enough for a window, with its gap-filled ``values`` and ``targets``.

    ``train_targets`` are the targets before the validation period. ``target_min`` and ``target_range`` min-max
    scale them to [0, 1], and default to 0 and 1 for a series with no training targets.
    """
    series = materialize(
        fill_array_gaps(build_active_series(units)).where(
            size("days") >= WEEKLY_LOOKBACK_DAYS + DAYS_PER_WEEK - 1
        )
    )
    last_end_date = series.agg(F.max(element_at("days", -DAYS_PER_WEEK))).first()[0]
    test_start = date_sub(lit(last_end_date).cast("date"), TEST_DAYS)
    first_end_date = element_at("days", WEEKLY_LOOKBACK_DAYS)
    end_positions = sequence(
        lit(WEEKLY_LOOKBACK_DAYS), size("values") - (DAYS_PER_WEEK - 1)
    )
    windows_before_test = datediff(test_start, first_end_date)
    series = _repartition_series(series).select(
        series_id(),
        "values",
        first_end_date.alias("first_end"),
        transform(end_positions, lambda end: week_total("values", end)).alias(
            "targets"
        ),
        greatest(windows_before_test - VALIDATION_DAYS, lit(0)).alias("train_windows"),
        windows_before_test.alias("windows_before_test"),
    )
    series = series.withColumn("train_targets", F.slice("targets", 1, "train_windows"))
    target_min = array_min("train_targets")
    target_max = array_max("train_targets")
    return series.withColumns(
        {
            "target_min": coalesce(target_min, lit(0)),
            "target_range": when(
                target_max > target_min, target_max - target_min
            ).otherwise(1),
        }
    )


def build_weekly_windows(series: DataFrame) -> DataFrame:
    """Explode the output of ``build_weekly_series`` into one row per window, keeping the series columns."""
    index = col("window_nbr")
    y_scaled = (col("y") - col("target_min")) / col("target_range")
    split = when(index < col("train_windows"), "train").when(
        index < col("windows_before_test"), "val"
    )
    return series.select(
        "*", posexplode("targets").alias("window_nbr", "y")
    ).withColumns(
        {
            "end_date": date_add("first_end", index),
            "history": F.slice("values", index + 1, WEEKLY_LOOKBACK_DAYS),
            "split_name": split.otherwise("test"),
            "y_scaled": when(col("train_windows") > 0, y_scaled).otherwise(0.0),
        }
    )


def week_total(array_col: str, start: Column) -> Column:
    """Sum seven consecutive array elements from the 1-based position ``start``."""
    return reduce(
        add, (element_at(array_col, start + offset) for offset in range(DAYS_PER_WEEK))
    )


def build_horizon_series(units: DataFrame) -> DataFrame:
    """Return one row per active series with enough recorded days for the lookback and the longest horizon."""
    return materialize(
        build_active_series(units).where(
            size("values") >= HORIZON_LOOKBACK_DAYS + MAX_HORIZON_DAYS
        )
    )


def horizon_windows(series: DataFrame) -> DataFrame:
    """Explode the output of ``build_horizon_series`` into one row per window, keeping the series columns."""
    end = col("end")
    end_positions = sequence(
        lit(HORIZON_LOOKBACK_DAYS), size("values") - MAX_HORIZON_DAYS
    )
    return (
        _repartition_series(series)
        .select("*", series_id(), explode(end_positions).alias("end"))
        .withColumns(
            {
                "end_date": element_at("days", end),
                "history": F.slice(
                    "values", end - (HORIZON_LOOKBACK_DAYS - 1), HORIZON_LOOKBACK_DAYS
                ),
                **{
                    f"y_{name}": F.slice("values", end + 1, days)
                    for name, days in HORIZONS.items()
                },
            }
        )
    )


def demand_dense_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units per series and day, and fill in each series' missing dates."""
    dense = fill_calendar(
        aggregate_daily_units(read_table(spark, data_dir, "store_units")),
        SERIES_KEY,
        "sale_date",
        "units",
    )
    return dense.select(series_id(), "sale_date", "units", "is_filled")


def demand_weekly_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 60-day histories with seven-day targets, split by calendar date and scaled per series.

    A target starts on the history's last day, so the two overlap by one day.
    """
    windows = build_weekly_windows(
        build_weekly_series(read_table(spark, data_dir, "store_units"))
    )
    return windows.select(
        "unique_id", "end_date", "history", "y", "split_name", "y_scaled"
    )


def demand_multi_horizon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 30-step histories with week, month and season targets, holding out a fifth of the series."""
    series = build_horizon_series(read_table(spark, data_dir, "store_units"))
    split_series = train_test_split(
        series, SERIES_KEY, VALIDATION_FRACTION, round_up=True
    ).replace("test", "val", "split_name")
    windows = horizon_windows(split_series)
    return windows.select(
        "unique_id",
        "end_date",
        "history",
        *(f"y_{name}" for name in HORIZONS),
        "split_name",
    )


def _repartition_series(series: DataFrame) -> DataFrame:
    """Repartition by series key. Windowing expands the data 100x, so sizing by input bytes gives too few tasks."""
    return series.repartition(get_shuffle_partitions(series.sparkSession), *SERIES_KEY)
