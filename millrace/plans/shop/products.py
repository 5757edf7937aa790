"""Brand and product reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    lit,
    log,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from millrace.models.distributions import fit_gaussian
from millrace.operators.frames import unpivot
from millrace.operators.joins import join_null_safe
from millrace.operators.matrices import gram
from millrace.operators.ordering import order_rows, key_sum, row_number, running_sum
from millrace.operators.quantiles import QUARTILES, quantiles, value_counts
from millrace.plans.shop.inputs import (
    FINANCE,
    IT,
    customers,
    has_channel,
    has_customer,
    is_approved,
    is_online,
    transactions,
    with_customer,
)
from millrace.workspace import materialize

HIGH_COST_THRESHOLD = 1500
TOP_PRODUCT_LIMIT = 10
CATEGORICAL_ATTRIBUTES = ("brand", "product_line", "product_class", "product_size")


def shop_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each brand, flag high-cost products and finance buyers, and count approved online orders by IT customers."""
    industry = col("job_industry_category")
    it_finance_customers = customers(spark, data_dir).where(industry.isin(IT, FINANCE))
    sales = with_customer(
        transactions(spark, data_dir), it_finance_customers, industry, how="left"
    )
    return sales.groupBy("brand").agg(
        (count_if(col("standard_cost") > HIGH_COST_THRESHOLD) > 0).alias(
            "has_costly_product"
        ),
        (count_if(industry == FINANCE) > 0).alias("bought_by_finance"),
        count_if((industry == IT) & is_approved() & is_online()).alias(
            "it_online_orders"
        ),
    )


def shop_brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each brand's prices: count, revenue, mean, standard deviation, exact quartiles and geometric mean.

    The geometric mean is reported because the product of the prices overflows. It uses positive prices only.
    """
    prices = value_counts(
        transactions(spark, data_dir).dropna(subset=["brand", "list_price"]),
        "list_price",
        ["brand"],
    )
    price, count = col("value"), F.sum("frequency")
    positive_count = F.sum(when(price > 0, col("frequency")))
    totals = prices.groupBy("brand").agg(
        count.alias("transaction_count"),
        F.sum(price * col("frequency")).cast("decimal(30,2)").alias("revenue"),
        exp(F.sum(log(price) * col("frequency")) / positive_count).alias(
            "geometric_mean"
        ),
    )
    bessel_correction = sqrt(
        try_divide("transaction_count", col("transaction_count") - 1)
    )
    stats = totals.join(
        fit_gaussian(prices.withColumn("value", price.cast("double")), ["brand"]),
        "brand",
    )
    return stats.join(quantiles(prices, QUARTILES, ["brand"]), "brand").select(
        *totals.columns,
        col("location").alias("mean_price"),
        (col("scale") * bessel_correction).alias("std_price"),
        *QUARTILES,
        (col("q3") - col("q1")).alias("iqr"),
    )


def shop_channel_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean online and offline price of each brand and product line sold in both channels.

    The join is null-safe, so a null brand or product line forms its own group and matches across channels.
    """
    sales = transactions(spark, data_dir).where(
        has_channel() & col("list_price").isNotNull()
    )
    keys = ["brand", "product_line"]
    online, offline = (
        sales.where(in_channel)
        .groupBy(*keys)
        .agg(
            F.count("*").alias(f"{channel}_count"),
            avg(col("list_price").cast("double")).alias(f"{channel}_mean"),
        )
        for channel, in_channel in (("online", is_online()), ("offline", ~is_online()))
    )
    return join_null_safe(online, offline, keys).withColumn(
        "price_gap", col("online_mean") - col("offline_mean")
    )


def shop_attribute_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each product attribute from 0, both alphabetically and by each value's lowest transaction id."""
    attributes = {name: col(name) for name in CATEGORICAL_ATTRIBUTES}
    unpivoted = unpivot(
        transactions(spark, data_dir),
        attributes,
        "attribute",
        "attribute_value",
        ["transaction_id"],
    )
    encoded = (
        unpivoted.dropna()
        .groupBy("attribute", "attribute_value")
        .agg(F.min("transaction_id").alias("first_id"))
    )
    for name, sort_key in (
        ("label_code", "attribute_value"),
        ("appearance_code", "first_id"),
    ):
        ranked = order_rows(materialize(encoded), [sort_key], by=["attribute"]).add(
            **{name: row_number()}
        )
        encoded = ranked.rows.withColumn(name, col(name) - 1)
    return encoded.drop("first_id")


def shop_product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products (keyed by id and price) by revenue and compute their cumulative share of total revenue."""
    keys = ["product_id", "list_price"]
    grouped = transactions(spark, data_dir).dropna(subset=keys).groupBy(*keys)
    ranked = order_rows(
        materialize(grouped.agg(F.sum("list_price").alias("revenue"))),
        [-col("revenue"), *keys],
    )
    return ranked.add(
        revenue_rank=row_number(),
        so_far=running_sum("revenue"),
        total=key_sum("revenue"),
    ).rows.select(
        *keys,
        "revenue",
        "revenue_rank",
        try_divide(col("so_far").cast("double"), col("total").cast("double")).alias(
            "cumulative_share"
        ),
        (col("revenue_rank") <= TOP_PRODUCT_LIMIT).alias("in_top_ten"),
    )


def shop_copurchase_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-purchase weights as the Gram matrix (A^T A) of the customer-by-product purchase counts."""
    return gram(_count_purchases(transactions(spark, data_dir), "product_id")).toDF(
        "product_a", "product_b", "weight"
    )


def shop_brand_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair of brands by which one customers buy more often, and flag the brands with the most wins.

    The net contribution of customers who buy only one of two brands equals the difference in buyer counts, so
    only customers who buy both need comparing. The buyer counts are appended as an extra matrix row, which also
    produces pairs for brands with no customers in common.
    """
    counts = _count_purchases(
        transactions(spark, data_dir).where(col("brand") != ""), "brand"
    )

    def build_cell(purchases: Column, buyers: Column) -> Column:
        return struct(purchases.alias("purchases"), buyers.alias("buyers")).alias(
            "value"
        )

    def score_pair(a: Column, b: Column) -> Column:
        return (
            signum(a["purchases"] - b["purchases"]).cast("bigint")
            + a["buyers"]
            - b["buyers"]
        )

    customer_cells = counts.select("row", "column", build_cell(col("value"), lit(0)))
    buyer_counts = counts.groupBy("column").agg(build_cell(lit(0), F.count("*")))
    # Wrap the row id in a struct so the extra row's null id is treated as a regular key.
    cells = customer_cells.unionByName(
        buyer_counts, allowMissingColumns=True
    ).withColumn("row", struct("row"))
    scores = (
        gram(cells, score_pair)
        .toDF("brand", "opponent", "score")
        .where(col("brand") != col("opponent"))
    )
    wins = count_if(col("score") > 0).over(Window.partitionBy("brand"))
    results = materialize(scores.withColumn("wins", wins.cast("int")))
    return results.withColumn(
        "is_winner", col("wins") == results.agg(F.max("wins")).scalar()
    )


def _count_purchases(sales: DataFrame, item_column: str) -> DataFrame:
    """Return a sparse matrix of purchase counts by customer and ``item_column`` value."""
    valid_sales = sales.where(has_customer() & col(item_column).isNotNull())
    return (
        valid_sales.groupBy("customer_id", item_column)
        .count()
        .toDF("row", "column", "value")
    )
