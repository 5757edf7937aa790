"""Join unit sales with the store-to-station mapping and daily weather observations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from millrace.operators.frames import fits_broadcast
from millrace.operators.joins import skew_join
from millrace.sources.formats import LANDED_CSV, SINGLE_LINE_CSV
from millrace.sources.outputs import Outputs
from millrace.sources.tables import SCHEMAS, WEATHER_READINGS, read_table
from millrace.workspace import disk_cache

SOURCE_FORMATS = {
    "store_units": SINGLE_LINE_CSV,
    "store_stations": SINGLE_LINE_CSV,
    "station_weather": LANDED_CSV,
}
STATION_DAY_KEY = ("station_nbr", "sale_date")


def read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the unit sales, store-to-station mapping and weather tables, in that order."""
    return [read_table(spark, data_dir, name) for name in SOURCE_FORMATS]


def with_weather(df: DataFrame, weather: DataFrame, how: str = "inner") -> DataFrame:
    """Join weather by station and day. It isn't broadcast: it grows with stations x days, far beyond its file size."""
    return skew_join(
        df,
        weather.withColumnRenamed("obs_date", "sale_date"),
        STATION_DAY_KEY,
        how,
        may_broadcast=False,
    )


def join_sources(
    units: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    cache: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner-join unit sales to each store's station and that station's raw weather readings for the day.

    A shuffle join scans its fact table twice, first to detect hot keys. ``cache`` is called to persist that table.
    """
    # The joins drop null keys anyway, but their filters can't be pushed down to the scan through a cache.
    units = units.where(isnotnull("sale_date") & isnotnull("store_nbr"))
    units_with_station = skew_join(
        units if fits_broadcast(stations) else cache(units), stations, ["store_nbr"]
    )
    merged = with_weather(cache(units_with_station), weather)
    return merged.select(*units.columns, "station_nbr", *WEATHER_READINGS)


def merge_csv_sources(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the units, station and weather extracts, each ``NAME.csv`` in ``csv_dir``, into one CSV table."""
    sources = [
        fmt.read(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name])
        for name, fmt in SOURCE_FORMATS.items()
    ]
    with disk_cache() as cache:
        return Outputs(spark, output_dir).publish(
            "merged_csv", join_sources(*sources, cache), file_format=LANDED_CSV
        )


def demand_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the reporting stores and the rows the join would drop for a missing station or weather record."""
    units, stations, weather = read_sources(spark, data_dir)
    store_days = (
        units.groupBy("sale_date", "store_nbr")
        .count()
        .join(stations, "store_nbr", "left")
    )
    station_days = weather.select(
        "station_nbr", "obs_date", lit(True).alias("has_report")
    )
    missing_station = isnull("station_nbr")
    row_count = col("count")
    return (
        with_weather(store_days, station_days, "left")
        .groupBy("sale_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            count("*").alias("unique_stores"),
            F.sum(when(missing_station, row_count).otherwise(0)).alias(
                "rows_without_station"
            ),
            F.sum(
                when(~missing_station & isnull("has_report"), row_count).otherwise(0)
            ).alias("rows_without_weather"),
        )
    )
