"""Declared schemas of the input tables. Each table is a Parquet file or folder named ``NAME.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Raw weather station readings, all stored as strings.
WEATHER_READINGS = (
    "tmax",
    "tmin",
    "tavg",
    "depart",
    "dewpoint",
    "wetbulb",
    "heat",
    "cool",
    "sunrise",
    "sunset",
    "codesum",
    "snowfall",
    "preciptotal",
    "stnpressure",
    "sealevel",
    "resultspeed",
    "resultdir",
    "avgspeed",
)

SUBSCRIBER_CATEGORIES = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract_term",
    "paperless_billing",
    "payment_method",
)

WELL_FEATURES = ("por", "perm", "ai", "brittle", "toc", "vr")
WELL_MEASURES = (*WELL_FEATURES, "prod")


def _columns_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "user_info": "user_id bigint, country string, language_code string, first_seen timestamp_ntz",
    "user_actions": "action_id bigint, user_id bigint, ts timestamp_ntz, action_text string, country string",
    "qa_pairs": "qa_id bigint, user_id bigint, question string, answer string, ts timestamp_ntz",
    "shop_customers": (
        "customer_id bigint, first_name string, last_name string, gender string, dob string, "
        "job_title string, job_industry_category string, wealth_segment string, deceased_indicator string, "
        "owns_car string, address string, postcode string, state_name string, country string, "
        "property_valuation int"
    ),
    "shop_transactions": (
        "transaction_id bigint, product_id bigint, customer_id bigint, transaction_date string, "
        "online_order string, order_status string, brand string, product_line string, product_class string, "
        "product_size string, list_price decimal(10,2), standard_cost decimal(10,2)"
    ),
    "store_units": "sale_date date, store_nbr bigint, item_nbr bigint, units int",
    "store_stations": "store_nbr bigint, station_nbr bigint",
    "station_weather": f"station_nbr bigint, obs_date date, {_columns_ddl(WEATHER_READINGS, 'string')}",
    "learning_log": (
        "row_id bigint, ts_ms bigint, user_id bigint, content_id bigint, content_type_id tinyint, "
        "task_container_id smallint, user_answer tinyint, answered_correctly tinyint, "
        "prior_question_elapsed_time float, prior_question_had_explanation boolean"
    ),
    "subscribers": (
        f"subscriber_id string, {_columns_ddl(SUBSCRIBER_CATEGORIES, 'string')}, "
        "tenure int, monthly_charges double, total_charges string, churn string"
    ),
    "wells": f"well_id bigint, {_columns_ddl(WELL_MEASURES, 'double')}",
    "image_files": "file_path string, width int, height int, pixels array<smallint>",
    "pretrain_pictures": "picture_id bigint, label string, width int, height int, pixels array<smallint>",
    "protein_sequences": "accession bigint, species string, type_name string, residues string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the table as a stream that picks up files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
