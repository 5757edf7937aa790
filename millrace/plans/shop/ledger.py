"""Transaction-level reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from millrace.operators.joins import with_group_aggregates
from millrace.operators.ordering import with_row_number
from millrace.operators.profiling import position_slice, preview
from millrace.plans.shop.inputs import (
    read_dated_transactions,
    has_channel,
    has_customer,
    is_approved,
    is_online,
    transactions,
)
from millrace.sources.outputs import Outputs
from millrace.workspace import materialize


def shop_approved_in_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2017, 4, 1),
    last_day: date = date(2017, 4, 9),
) -> DataFrame:
    """Return the approved transactions in an inclusive date range."""
    in_period = col("transaction_date").between(first_day, last_day)
    return read_dated_transactions(spark, data_dir).where(is_approved() & in_period)


def shop_spending_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's share of customer spend, with the total and count as in ``shop_customer_totals``."""
    sales = (
        transactions(spark, data_dir)
        .where(has_customer())
        .select("transaction_id", "customer_id", "list_price")
    )
    aggs = {"customer_total": F.sum("list_price"), "customer_count": count("*")}
    totals = with_group_aggregates(
        sales, "customer_id", "transaction_id", **aggs
    ).select(*sales.columns, *aggs)
    share = try_divide(
        col("list_price").cast("double"), col("customer_total").cast("double")
    )
    return totals.withColumn("spending_share", share)


def shop_ordered_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a deduplicated ledger of online and offline transactions, numbered from 0 by date and id."""
    entries = (
        read_dated_transactions(spark, data_dir)
        .where(has_channel())
        .withColumn("channel", when(is_online(), "online").otherwise("offline"))
    )
    detail_columns = ["transaction_date", "channel", "customer_id", "list_price"]
    deduplicated = materialize(
        entries.select("transaction_id", *detail_columns).distinct()
    )
    numbered = with_row_number(
        deduplicated, "row_position", ["transaction_date", "transaction_id"]
    )
    outputs = Outputs(spark, output_dir)
    ledger = outputs.publish(
        "ledger", numbered.select("transaction_id", "row_position", *detail_columns)
    )
    outputs.report("ledger_preview", preview(ledger, "row_position"))
    return ledger


def read_ledger_slice(
    spark: SparkSession, output_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the published ledger from position ``start`` (inclusive) to ``stop`` (exclusive)."""
    return position_slice(
        Outputs(spark, output_dir).table("ledger").read(), "row_position", start, stop
    )
