"""Revenue and price reports by time period and customer segment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    month,
    weekofyear,
    when,
)

from millrace.functions.dates import parse_iso_date
from millrace.functions.numbers import fraction_sort_key
from millrace.operators.quantiles import quantiles, value_counts
from millrace.plans.shop.inputs import (
    customers,
    read_dated_transactions,
    transactions,
    with_customer,
)
from millrace.workspace import materialize

AGE_BAND_YEARS = 5
WEALTH_SEGMENTS = ("Basic", "Comfort", "Premium")


def shop_monthly_industry_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transaction value by calendar month (across all years) and customer industry."""
    sales = with_customer(
        read_dated_transactions(spark, data_dir),
        customers(spark, data_dir),
        "job_industry_category",
    )
    grouped = sales.groupBy(
        month("transaction_date").alias("transaction_month"), "job_industry_category"
    )
    return grouped.agg(F.sum("list_price").alias("total_transaction"))


def shop_daily_state_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross income by state and day. See ``shop_weekly_income`` for the weekly rollup."""
    return (
        _read_sales_with_state(spark, data_dir)
        .groupBy("state_name", "transaction_date")
        .agg(*_income_aggregates())
    )


def shop_weekly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross income by state and ISO week, flagging the overall peak and each week's lowest mean price."""
    sales = _read_sales_with_state(spark, data_dir)
    weekly = materialize(
        sales.groupBy(
            "state_name", weekofyear("transaction_date").alias("iso_week")
        ).agg(
            *_income_aggregates(),
            (F.sum("list_price").cast("double") / count("*")).alias("mean_price"),
            fraction_sort_key(F.sum("list_price") * 100, count("*")).alias(
                "exact_mean"
            ),
        )
    )
    min_means = weekly.groupBy("iso_week").agg(F.min("exact_mean").alias("lowest_mean"))
    flags = {
        "is_peak": col("gross_income") == weekly.agg(F.max("gross_income")).scalar(),
        "is_lowest_mean": col("exact_mean") == col("lowest_mean"),
    }
    # Safe to broadcast: there are at most 53 ISO weeks.
    flagged = weekly.join(broadcast(min_means), "iso_week").withColumns(flags)
    return flagged.select(*weekly.drop("exact_mean").columns, *flags)


def shop_age_segment_pivot(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Summarise prices by gender and five-year age band as of ``year``, with one mean column per wealth segment."""
    age = year - F.year(parse_iso_date("dob"))
    customers_df = customers(spark, data_dir).where(
        col("gender").isNotNull() & (age >= 0)
    )
    priced = transactions(spark, data_dir).dropna(subset=["list_price"])
    sales = with_customer(
        priced,
        customers_df,
        "gender",
        (age - age % AGE_BAND_YEARS).alias("age_band"),
        "wealth_segment",
    )
    keys = ["gender", "age_band"]
    prices = value_counts(sales, "list_price", [*keys, "wealth_segment"])

    means = {}
    for segment in WEALTH_SEGMENTS:
        weight = when(col("wealth_segment") == segment, col("frequency"))
        means[f"{segment.lower()}_mean"] = F.sum(col("value") * weight).cast(
            "double"
        ) / F.sum(weight)
    summary = prices.groupBy(*keys).agg(
        F.sum("frequency").alias("transaction_count"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        *(mean.alias(name) for name, mean in means.items()),
    )

    # All prices contribute to their group's median; Basic prices also contribute to the Basic segment's median.
    scopes = when(col("wealth_segment") == "Basic", lit(["all", "basic"])).otherwise(
        lit(["all"])
    )
    by_scope = prices.withColumn("scope", explode(scopes)).groupBy(
        *keys, "scope", "value"
    )
    counts = materialize(by_scope.agg(F.sum("frequency").alias("frequency")))
    medians = (
        quantiles(counts, {"median": 0.5}, [*keys, "scope"])
        .groupBy(*keys)
        .pivot("scope", ["all", "basic"])
    )
    return summary.join(medians.max("median"), keys).select(
        *keys,
        "transaction_count",
        "min_price",
        "max_price",
        col("all").alias("median_price"),
        *means,
        F.abs(col("basic") - col("premium_mean")).alias("segment_gap"),
    )


def _read_sales_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_dated_transactions(spark, data_dir).dropna(
        subset=["list_price", "standard_cost"]
    )
    return with_customer(
        sales, customers(spark, data_dir).dropna(subset=["state_name"]), "state_name"
    )


def _income_aggregates() -> list[Column]:
    margin = col("list_price") - col("standard_cost")
    return [count("*").alias("transaction_count"), F.sum(margin).alias("gross_income")]
