"""Parse raw station readings as numbers and fill missing values by interpolation or imputation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, lit, month, nullif, trim, when

from millrace.functions.numbers import parse_decimal
from millrace.operators.quantiles import quantiles, value_counts
from millrace.operators.series import interpolate
from millrace.sources.tables import WEATHER_READINGS, read_table

REPORT_KEY = ("station_nbr", "obs_date")
NUMERIC_READINGS = tuple(name for name in WEATHER_READINGS if name != "codesum")
TEMPERATURE_COLUMNS = ("tmax", "tmin", "tavg")

# Stations report these markers for trace amounts, which are too small to measure.
TRACE_MARKERS = ("T", "t")


def reading(name: str) -> Column:
    """Parse a reading as a number, mapping trace markers to 0 and missing-value markers to null."""
    return (
        when(trim(name).isin(*TRACE_MARKERS), 0.0)
        .otherwise(parse_decimal(name))
        .alias(name)
    )


def interpolate_zeros(reports: DataFrame, *columns: str) -> DataFrame:
    """Treat zeros as missing and interpolate missing values within each station."""
    with_nulls = reports.withColumns(
        {name: nullif(col(name), lit(0.0)) for name in columns}
    )
    return interpolate(with_nulls, columns, ["station_nbr"], "obs_date")


def clean_reports(reports: DataFrame, **derived: Column) -> DataFrame:
    """Parse readings as numbers, fill nulls with 0, and interpolate the temperatures and any ``derived`` columns."""
    parsed = (
        coalesce(reading(name), lit(0.0)).alias(name) for name in NUMERIC_READINGS
    )
    return interpolate_zeros(
        reports.select(*REPORT_KEY, *parsed).withColumns(derived),
        *TEMPERATURE_COLUMNS,
        *derived
    )


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw weather readings as numbers, fill missing values with 0 and interpolate temperatures.

    Since missing values are filled with 0 first, an actual temperature of 0 is also interpolated.
    """
    return clean_reports(read_table(spark, data_dir, "station_weather"))


def weather_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather values with zero, the global median or mean, or the station's monthly mean."""
    columns = ("tavg", "depart", "snowfall", "preciptotal", "stnpressure", "avgspeed")
    readings = read_table(spark, data_dir, "station_weather").select(
        *REPORT_KEY, *map(reading, columns)
    )
    fill_values = {
        "tavg": avg("tavg").over(Window.partitionBy("station_nbr", month("obs_date"))),
        "depart": quantiles(value_counts(readings, "depart"), {"median": 0.5}).scalar(),
        "snowfall": lit(0.0),
        "preciptotal": lit(0.0),
        "stnpressure": readings.agg(avg("stnpressure")).scalar(),
        "avgspeed": readings.agg(avg("avgspeed")).scalar(),
    }
    return readings.withColumns(
        {name: coalesce(name, fill_values[name]) for name in columns}
    )
