"""Load the denormalised transaction extract into typed and normalised tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, when

from millrace.functions.dates import parse_dotted_date, parse_iso_date
from millrace.operators.frames import first_per_key, union_by_name
from millrace.operators.integrity import require_primary_key, require_foreign_key
from millrace.operators.joins import skew_join
from millrace.plans.shop.inputs import customers, transactions, with_customer
from millrace.sources.formats import LANDED_CSV
from millrace.sources.outputs import Outputs
from millrace.sources.tables import SCHEMAS
from millrace.workspace import materialize

PRODUCT_KEY = "custom_product_id"
PRODUCT_ATTRIBUTES = (
    "brand",
    "product_line",
    "product_class",
    "product_size",
    "list_price",
    "standard_cost",
)
SALE_ATTRIBUTES = ("customer_id", "transaction_date", "online_order", "order_status")


def load_transactions(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV extract into the typed transaction table, quarantine invalid dates, and return the union of both.

    Transaction ids already in the target table are skipped, so the load is idempotent and extracts may overlap.
    """
    extract = LANDED_CSV.read(
        spark, csv_path, SCHEMAS["shop_transactions"]
    ).dropDuplicates(["transaction_id"])
    parsed_date = parse_dotted_date("transaction_date")
    typed = extract.withColumns(
        {
            "transaction_date": parsed_date,
            "raw_date": col("transaction_date"),
            "load_status": when(parsed_date.isNull(), "bad_date").otherwise("loaded"),
        }
    )
    typed = materialize(typed)
    outputs = Outputs(spark, output_dir)
    tables = {
        "loaded": outputs.table("typed_transactions"),
        "bad_date": outputs.table("quarantine/bad_dates"),
    }
    for status, table in tables.items():
        batch = typed.where(col("load_status") == status)
        table.append(
            batch.join(table.read(), "transaction_id", "anti")
            if table.exists()
            else batch
        )
    return union_by_name(table.read() for table in tables.values())


def shop_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the denormalised shop data into customer, product and transaction tables in third normal form.

    Rows that would violate a constraint are quarantined with a reason, and constraints are validated before
    anything is published. The result contains every transaction's load status and, for loaded transactions, the
    published row joined to the published product table.
    """
    valid_customers, rejected_customers = _split_customers(customers(spark, data_dir))
    validated = materialize(
        _with_load_status(transactions(spark, data_dir), valid_customers)
    )
    is_loaded = col("load_status") == "loaded"

    # A product id alone doesn't determine a product's attributes, so the price is part of the key.
    product_key = concat(lit("id_"), "product_id", lit("_list_price_"), "list_price")
    loaded = validated.where(is_loaded).withColumns(
        {
            PRODUCT_KEY: product_key,
            "transaction_date": parse_dotted_date("transaction_date"),
        }
    )
    product_records = loaded.select(
        PRODUCT_KEY, "product_id", *PRODUCT_ATTRIBUTES, "transaction_id"
    )
    deduplicated_products = first_per_key(
        product_records, [PRODUCT_KEY], ["transaction_id"]
    )
    products = materialize(deduplicated_products.drop("transaction_id"))
    sales = loaded.select("transaction_id", PRODUCT_KEY, *SALE_ATTRIBUTES)

    require_primary_key(valid_customers, "customers", "customer_id")
    require_primary_key(products, "products", PRODUCT_KEY)
    require_primary_key(sales, "transactions", "transaction_id")
    require_foreign_key(sales, "transactions", "customer_id", valid_customers)
    require_foreign_key(sales, "transactions", PRODUCT_KEY, products)

    outputs = Outputs(spark, output_dir)
    outputs.publish("quarantine/customers", rejected_customers)
    rejected_sales = outputs.publish(
        "quarantine/transactions", validated.where(~is_loaded)
    )
    outputs.publish("customers", valid_customers)
    products = outputs.publish("products", products)
    sales = outputs.publish("transactions", sales)
    joined = skew_join(sales, products, [PRODUCT_KEY]).select(
        "transaction_id",
        lit("loaded").alias("load_status"),
        PRODUCT_KEY,
        "product_id",
        *SALE_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
    )
    return union_by_name(
        [joined, rejected_sales.select("transaction_id", "load_status")]
    )


def _split_customers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split customers into valid, typed rows and rejected rows that lack a first or last name."""
    has_names = col("first_name").isNotNull() & col("last_name").isNotNull()
    casts = {"dob": parse_iso_date("dob"), "postcode": col("postcode").try_cast("int")}
    return raw.where(has_names).withColumns(casts), raw.where(~has_names).withColumn(
        "load_status", lit("no_name")
    )


def _with_load_status(raw: DataFrame, valid_customers: DataFrame) -> DataFrame:
    status = (
        when(parse_dotted_date("transaction_date").isNull(), "bad_date")
        .when(
            isnull("product_id") | isnull("list_price") | isnull("brand"), "bad_product"
        )
        .when(isnull("is_accepted"), "no_customer")
        .otherwise("loaded")
    )
    joined = with_customer(
        raw, valid_customers, lit(True).alias("is_accepted"), how="left"
    )
    return joined.select(*raw.columns, status.alias("load_status")).distinct()
