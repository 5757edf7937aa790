"""Customer reports. Transactions are pre-aggregated per customer before any join or window function."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    isnull,
    lag,
    lit,
    nullif,
    sort_array,
    when,
)

from millrace.operators.frames import first_per_key, union_by_name
from millrace.operators.ordering import with_row_number
from millrace.plans.shop.inputs import (
    FINANCE,
    HEALTH,
    IT,
    customers,
    read_dated_transactions,
    has_channel,
    has_customer,
    is_approved,
    is_online,
    transactions,
)
from millrace.workspace import materialize

CUSTOMER_NAME_COLUMNS = ("customer_id", "first_name", "last_name")
FEATURED_BRANDS = ("Korvane Cycles", "Teluma Cycles", "Brisko Wheels")
FEATURED_BUYER_LIMIT = 10
CAMPAIGN_PERIOD = (date(2017, 7, 7), date(2017, 7, 17))


def shop_industry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per industry, with each industry's share and the senior job titles in IT and finance."""
    customers_df = customers(spark, data_dir)
    is_senior = col("job_industry_category").isin(IT, FINANCE) & col(
        "job_title"
    ).startswith("Senior")
    industries = customers_df.groupBy("job_industry_category").agg(
        count("*").alias("customer_count"),
        _collect_sorted_set(when(is_senior, col("job_title"))).alias("senior_titles"),
    )
    share = col("customer_count") / customers_df.agg(count("*")).scalar()
    return industries.select(
        "job_industry_category",
        "customer_count",
        share.alias("customer_share"),
        "senior_titles",
    )


def shop_customer_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customers for three mailing lists.

    The lists contain the first ten online buyers of the featured brands by customer id, the IT buyers of the
    highest-cost product, and the IT and health customers with an approved order in the campaign period.
    """
    customers_df = customers(spark, data_dir)
    sales = transactions(spark, data_dir)
    industry = col("job_industry_category")

    def select_buyers(
        selection: str, candidates: DataFrame, purchases: DataFrame
    ) -> DataFrame:
        matched = candidates.join(
            purchases.select("customer_id").distinct(), "customer_id"
        )
        return matched.select(lit(selection).alias("selection"), *CUSTOMER_NAME_COLUMNS)

    featured = sales.where(is_online() & col("brand").isin(*FEATURED_BRANDS))
    max_cost_sales = sales.where(
        col("standard_cost") == sales.agg(F.max("standard_cost")).scalar()
    )
    in_campaign = is_approved() & col("transaction_date").between(*CAMPAIGN_PERIOD)
    campaign_sales = read_dated_transactions(spark, data_dir).where(in_campaign)
    return union_by_name(
        [
            select_buyers("online_brands", customers_df, featured)
            .orderBy("customer_id")
            .limit(FEATURED_BUYER_LIMIT),
            select_buyers(
                "top_cost_it", customers_df.where(industry == IT), max_cost_sales
            ),
            select_buyers(
                "active_in_period",
                customers_df.where(industry.isin(IT, HEALTH)),
                campaign_sales,
            ),
        ]
    )


def shop_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no transactions of any kind."""
    buyer_ids = transactions(spark, data_dir).select("customer_id").distinct()
    return (
        customers(spark, data_dir)
        .join(buyer_ids, "customer_id", "anti")
        .select(*CUSTOMER_NAME_COLUMNS)
    )


def shop_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total, maximum and minimum price and transaction count, ranked by total."""
    totals = materialize(_aggregate_customer_totals(transactions(spark, data_dir)))
    sort_keys = [
        -col("total_sum"),
        -col("transaction_count"),
        isnull("customer_id"),
        "customer_id",
    ]
    return with_row_number(totals, "sort_position", sort_keys, start=1)


def shop_extreme_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the lowest and highest total spend, including ties."""
    totals = materialize(
        _aggregate_customer_totals(transactions(spark, data_dir)).select(
            "customer_id", "total_sum"
        )
    )
    extremes = union_by_name(
        totals.where(
            col("total_sum") == totals.agg(agg_fn("total_sum")).scalar()
        ).withColumn("extreme", lit(name))
        for name, agg_fn in (("min", F.min), ("max", F.max))
    )
    return extremes.join(customers(spark, data_dir), "customer_id").select(
        "extreme", *CUSTOMER_NAME_COLUMNS, "total_sum"
    )


def shop_first_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest transaction, breaking ties by lowest transaction id."""
    sales = read_dated_transactions(spark, data_dir).where(has_customer())
    return first_per_key(sales, ["customer_id"], ["transaction_date", "transaction_id"])


def shop_longest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the longest interval between consecutive transactions."""
    # Aggregate to one row per customer and day so window partition size is bounded by days, not transaction volume.
    daily = (
        read_dated_transactions(spark, data_dir)
        .where(has_customer())
        .groupBy("customer_id", "transaction_date")
        .count()
    )
    previous_date = lag("transaction_date").over(
        Window.partitionBy("customer_id").orderBy("transaction_date")
    )
    gap = coalesce(
        datediff("transaction_date", previous_date), when(col("count") > 1, 0)
    )
    max_gaps = materialize(
        daily.withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(F.max("gap").alias("gap"))
    )
    longest_gaps = max_gaps.where(col("gap") == max_gaps.agg(F.max("gap")).scalar())
    joined = longest_gaps.join(customers(spark, data_dir), "customer_id")
    return joined.select(
        *CUSTOMER_NAME_COLUMNS, "job_title", col("gap").alias("max_interval_in_days")
    )


def shop_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For customers who buy online and offline, list the brands bought in either channel, in both, and only online."""
    brands = (
        transactions(spark, data_dir)
        .where(has_channel() & has_customer())
        .groupBy("customer_id", nullif("brand", lit("")).alias("brand"))
        .agg(
            bool_or(is_online()).alias("online"), bool_or(~is_online()).alias("offline")
        )
    )
    brand = col("brand")
    online = col("online")
    offline = col("offline")
    brand_sets = brands.groupBy("customer_id").agg(
        (bool_or(online) & bool_or(offline)).alias("uses_both"),
        _collect_sorted_set(brand).alias("all_brands"),
        _collect_sorted_set(when(online & offline, brand)).alias("shared_brands"),
        _collect_sorted_set(when(online & ~offline, brand)).alias("online_only_brands"),
    )
    return brand_sets.where("uses_both").drop("uses_both")


def _aggregate_customer_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.sum("list_price").alias("total_sum"),
        F.max("list_price").alias("max_price"),
        F.min("list_price").alias("min_price"),
        count("*").alias("transaction_count"),
    )


def _collect_sorted_set(column: Column) -> Column:
    return sort_array(collect_set(column))
