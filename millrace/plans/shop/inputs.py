"""Readers and predicates for the shop's customer and transaction tables. String values are matched exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.dates import parse_dotted_date
from millrace.operators.joins import skew_join
from millrace.sources.tables import read_table

IT = "IT"
FINANCE = "Financial Services"
HEALTH = "Health"


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_customers")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_transactions")


def read_dated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions, parse ``transaction_date`` and drop rows without a valid date."""
    parsed = transactions(spark, data_dir).withColumn(
        "transaction_date", parse_dotted_date("transaction_date")
    )
    return parsed.where(col("transaction_date").isNotNull())


def with_customer(
    df: DataFrame, customers_df: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    return skew_join(
        df,
        customers_df.select("customer_id", *columns),
        ["customer_id"],
        how,
        spread_by=["transaction_id"],
    )


def is_approved() -> Column:
    return col("order_status") == "Approved"


def is_online() -> Column:
    return col("online_order") == "True"


def has_channel() -> Column:
    return col("online_order").isin("True", "False")


def has_customer() -> Column:
    return col("customer_id").isNotNull()
