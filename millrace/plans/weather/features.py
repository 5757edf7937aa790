"""Features derived from weather reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    avg,
    coalesce,
    col,
    lit,
    nullif,
    split,
)

from millrace.functions.literals import array_literal
from millrace.functions.numbers import flag
from millrace.operators.correlation import pairwise_correlations
from millrace.operators.encoding import find_frequent_tokens, multi_hot
from millrace.operators.frames import repartition_small_scan
from millrace.operators.series import trailing_mean
from millrace.plans.weather.cleaning import (
    NUMERIC_READINGS,
    REPORT_KEY,
    clean_reports,
    reading,
)
from millrace.sources.tables import read_table

DERIVED_FEATURES = (
    "temperature_diff",
    "heavy_precipitation",
    "comfort_index",
    "avg_temp_last_3_days",
    "avg_precip_last_3_days",
    "daylight_duration",
)
HEAVY_PRECIPITATION_INCHES = 0.5
MIN_CODE_PERCENT = 1
CORRELATION_THRESHOLD = 0.9


def build_weather_features(reports: DataFrame) -> DataFrame:
    """Clean the reports and add the ``DERIVED_FEATURES`` columns."""
    temperature = col("tavg")
    dryness = 0.55 * (1 - col("dewpoint") / 100)
    # Both times are HHMM numbers, so the difference grows with the length of the day but isn't in minutes.
    daylight = col("sunset") - col("sunrise")
    cleaned = clean_reports(reports, daylight_duration=daylight)
    mean_daylight = cleaned.agg(avg(nullif(daylight, lit(0.0)))).scalar()
    return cleaned.withColumns(
        {
            "temperature_diff": col("tmax") - col("tmin"),
            "heavy_precipitation": flag(
                col("preciptotal") > HEAVY_PRECIPITATION_INCHES
            ),
            "comfort_index": temperature
            - dryness * (temperature - 58)
            - 0.35 * col("avgspeed"),
            "avg_temp_last_3_days": trailing_mean(
                "tavg", 3, ["station_nbr"], "obs_date"
            ),
            "avg_precip_last_3_days": trailing_mean(
                "preciptotal", 3, ["station_nbr"], "obs_date"
            ),
            "daylight_duration": coalesce("daylight_duration", mean_daylight),
        }
    )


def find_frequent_codes(df: DataFrame) -> list[str]:
    """Return the weather codes that appear in ``codesum`` in at least 1% of rows."""
    return find_frequent_tokens(df, _reported_codes(), MIN_CODE_PERCENT)


def filter_codes(vocabulary: Sequence[str]) -> Column:
    """Return each row's codes that are in ``vocabulary``, in vocabulary order."""
    return array_intersect(array_literal(vocabulary, "string"), _reported_codes())


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive comfort, heavy rain, trailing three-day means and daylight for every station and day."""
    return build_weather_features(
        read_table(spark, data_dir, "station_weather")
    ).select(*REPORT_KEY, *DERIVED_FEATURES)


def weather_code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the weather codes, excluding codes too rare to train on."""
    reports = read_table(spark, data_dir, "station_weather")
    vocabulary = find_frequent_codes(reports)
    return reports.select(
        *REPORT_KEY, filter_codes(vocabulary).alias("codes")
    ).withColumn("flags", multi_hot("codes", vocabulary))


def weather_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate weather measures using pairwise-complete observations, and flag redundant pairs."""
    measures = sorted(set(NUMERIC_READINGS) - {"sunrise", "sunset"})
    readings = repartition_small_scan(
        read_table(spark, data_dir, "station_weather")
    ).select(*map(reading, measures))
    pairs = pairwise_correlations(readings, measures)
    return pairs.withColumn(
        "redundant", coalesce(F.abs("correlation") > CORRELATION_THRESHOLD, lit(False))
    )


def _reported_codes() -> Column:
    return array_remove(split(coalesce("codesum", lit("")), " "), "")
