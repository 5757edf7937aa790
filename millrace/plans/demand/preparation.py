"""Data preparation stages that build the merged, cleaned and modelling tables from the raw sources."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit
from pyspark.sql.types import NumericType

from millrace.functions.numbers import flag
from millrace.operators.encoding import min_max_scale, sparse_one_hot
from millrace.operators.joins import skew_join
from millrace.operators.ordering import with_row_number
from millrace.operators.profiling import (
    column_ranges,
    columns_of_type,
    find_out_of_range_columns,
)
from millrace.plans.demand.features import (
    calendar_features,
    series_id,
    with_sales_features,
)
from millrace.plans.demand.sources import join_sources, read_sources, with_weather
from millrace.plans.weather.features import (
    filter_codes,
    find_frequent_codes,
    build_weather_features,
)
from millrace.sources.outputs import Outputs
from millrace.workspace import materialize

SALE_COLUMNS = ("sale_date", "store_nbr", "item_nbr", "station_nbr", "units")

# Weather features retained after dropping those highly correlated with one listed here.
WEATHER_FEATURES = (
    "tavg",
    "depart",
    "snowfall",
    "preciptotal",
    "stnpressure",
    "resultdir",
    "avgspeed",
    "temperature_diff",
    "comfort_index",
    "avg_temp_last_3_days",
    "avg_precip_last_3_days",
)
FLAG_FEATURES = ("heavy_precipitation", "weekend", "is_holiday")
TREND_FEATURES = (
    "days_since_start",
    "avg_daily_sales_item",
    "store_sales_rank",
    "item_sales_rank",
)
CYCLICAL_FEATURES = tuple(
    f"{cycle}_{part}"
    for cycle in ("day_of_year", "season", "day_of_week", "month")
    for part in ("sin", "cos")
)
SCALED_FEATURES = (*WEATHER_FEATURES, *TREND_FEATURES, "daylight_duration")
CLEANED_COLUMNS = (
    *SALE_COLUMNS,
    *WEATHER_FEATURES,
    "daylight_duration",
    *FLAG_FEATURES,
    *TREND_FEATURES,
    *CYCLICAL_FEATURES,
    "codes",
)
CODE_PREFIX = "code_"


def demand_cleaned_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned feature table from raw unit sales, store-to-station mappings and weather reports."""
    return _publish_cleaned(data_dir, Outputs(spark, output_dir)).select(
        *CLEANED_COLUMNS
    )


def demand_modelling_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the data, scale features to [-1, 1], one-hot encode the station and report out-of-range columns."""
    outputs = Outputs(spark, output_dir)
    cleaned_df = _publish_cleaned(data_dir, outputs)
    ranges = column_ranges(cleaned_df, SCALED_FEATURES)
    scaled_df = _with_station_encoding(cleaned_df).select(
        series_id(),
        "sale_date",
        "units",
        *(min_max_scale(name, *ranges[name]).alias(name) for name in SCALED_FEATURES),
        *FLAG_FEATURES,
        *CYCLICAL_FEATURES,
        *(name for name in cleaned_df.columns if name.startswith(CODE_PREFIX)),
        "station_index",
        "station_count",
        "station_one_hot",
    )
    modelling_df = outputs.publish("modelling", scaled_df)
    feature_columns = columns_of_type(
        modelling_df.drop("units", "station_index", "station_count"), NumericType
    )
    outputs.report(
        "columns_out_of_range",
        find_out_of_range_columns(modelling_df, feature_columns, -1, 1),
    )
    return modelling_df.select(
        "unique_id",
        "sale_date",
        "units",
        *SCALED_FEATURES,
        "station_index",
        "station_count",
    )


def _publish_cleaned(data_dir: str, outputs: Outputs) -> DataFrame:
    units, stations, reports = read_sources(outputs.spark, data_dir)
    merged_df = outputs.publish("merged", join_sources(units, stations, reports))
    sales = with_sales_features(merged_df.select(*SALE_COLUMNS, "codesum"))
    frequent_codes = find_frequent_codes(sales)
    start_date = merged_df.agg(F.min("sale_date")).scalar()
    # Compute weather features once per station and day rather than once per sales row.
    features_df = with_weather(sales, build_weather_features(reports))
    features_df = features_df.withColumns(
        {**calendar_features(start_date), "codes": filter_codes(frequent_codes)}
    )
    # The index avoids column name collisions for codes that differ only in case or punctuation, such as FG+ and FG-.
    indicators = [
        flag(array_contains("codes", code)).alias(
            f"{CODE_PREFIX}{index}_{re.sub('[^A-Za-z0-9]', '_', code)}"
        )
        for index, code in enumerate(frequent_codes)
    ]
    return outputs.publish("cleaned", features_df.select(*CLEANED_COLUMNS, *indicators))


def _with_station_encoding(df: DataFrame) -> DataFrame:
    """Add the station index, station count and one-hot encoding, which is sparse because of the high cardinality."""
    stations = materialize(df.select("station_nbr").distinct())
    station_count = stations.count()
    encoded_stations = with_row_number(stations, "position", ["station_nbr"]).select(
        "station_nbr",
        col("position").cast("int").alias("station_index"),
        lit(station_count).alias("station_count"),
        sparse_one_hot("position", station_count).alias("station_one_hot"),
    )
    return skew_join(df, materialize(encoded_stations), ["station_nbr"])
