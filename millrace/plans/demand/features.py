"""Calendar and sales features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    datediff,
    dayofyear,
    month,
    weekday,
)

from millrace.functions.dates import encode_cyclical, federal_holidays, season
from millrace.functions.numbers import flag
from millrace.operators.frames import unpivot
from millrace.operators.joins import skew_join
from millrace.operators.ordering import with_dense_rank
from millrace.sources.tables import read_table
from millrace.workspace import materialize

SERIES_KEY = ("store_nbr", "item_nbr")
SALES_RANK_COLUMNS = {"store_nbr": "store_sales_rank", "item_nbr": "item_sales_rank"}
HOLIDAY_YEARS = range(2012, 2015)


def series_id() -> Column:
    return concat_ws("_", *SERIES_KEY).alias("unique_id")


def calendar_features(start_date: Column) -> dict[str, Column]:
    """Return the calendar feature expressions for ``sale_date``, keyed by column name."""
    sale_date = col("sale_date")
    return {
        "day_of_week": weekday(sale_date),
        "weekend": flag(weekday(sale_date) >= 5),
        "month_nbr": month(sale_date),
        "day_of_year": dayofyear(sale_date),
        "season": season(sale_date),
        "days_since_start": datediff(sale_date, start_date),
        "is_holiday": flag(sale_date.isin(federal_holidays(HOLIDAY_YEARS))),
        **encode_cyclical("day_of_year", dayofyear(sale_date), 365.25),
        **encode_cyclical("season", season(sale_date), 4),
        **encode_cyclical("day_of_week", weekday(sale_date), 7),
        **encode_cyclical("month", month(sale_date), 12),
    }


def with_sales_features(df: DataFrame) -> DataFrame:
    """Fill null units with 0, drop series with no sales, and add the series mean and the store and item sales ranks.

    The mean and ranks cover all dates, so they leak future data and must not be used to evaluate a forecast.
    """
    df = df.fillna(0, "units")
    series_totals = df.groupBy(*SERIES_KEY).agg(
        F.sum("units").alias("total"), avg("units").alias("avg_daily_sales_item")
    )
    active_series = materialize(series_totals.where(col("total") != 0))
    unpivoted = unpivot(
        active_series,
        {name: col(name) for name in SERIES_KEY},
        "level",
        "member",
        ["total"],
    )
    member_totals = unpivoted.groupBy("level", "member").agg(
        F.sum("total").alias("total")
    )
    ranks = materialize(with_dense_rank(member_totals, "rank", "total", ["level"]))
    for level, rank_column in SALES_RANK_COLUMNS.items():
        level_ranks = (
            ranks.where(col("level") == level)
            .select("member", col("rank").cast("int"))
            .toDF(level, rank_column)
        )
        active_series = skew_join(active_series, level_ranks, [level])
    feature_columns = ["avg_daily_sales_item", *SALES_RANK_COLUMNS.values()]
    return skew_join(
        df, materialize(active_series.select(*SERIES_KEY, *feature_columns)), SERIES_KEY
    ).select(*df.columns, *feature_columns)


def demand_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar, season, holiday and cyclical features for each distinct sale date."""
    dates = read_table(spark, data_dir, "store_units").select("sale_date").distinct()
    return dates.withColumns(calendar_features(dates.agg(F.min("sale_date")).scalar()))


def demand_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop store-item pairs with no sales, and add each pair's mean units and its store and item sales ranks."""
    return with_sales_features(read_table(spark, data_dir, "store_units"))
