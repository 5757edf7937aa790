"""The bot's data store: three catalog tables with integrity constraints, and three analytic views."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from millrace.operators.frames import union_by_name, to_struct_type
from millrace.operators.integrity import require_primary_key
from millrace.operators.joins import split_orphans
from millrace.plans.bot.views import (
    build_actions_detailed,
    hourly_stats,
    compute_question_latency,
)
from millrace.sources.filesystem import SharedPath
from millrace.sources.outputs import Outputs
from millrace.sources.tables import SCHEMAS, read_table

# Primary key and other required columns per table. ``user_info`` comes first because the others reference it.
CONSTRAINTS = {
    "user_info": ("user_id", ()),
    "user_actions": ("action_id", ("user_id", "action_text")),
    "qa_pairs": ("qa_id", ("user_id", "question", "answer")),
}


def bot_store_init(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Validate and load the bot's tables, create the analytic views and return the row count of each.

    Rows that reference unknown users are quarantined. Only new primary keys are inserted, so the job is
    idempotent. The default database name is derived from the output directory.
    """
    outputs = Outputs(spark, output_dir)
    database = (
        database
        or f"bot_store_{hashlib.sha256(outputs.folder.encode()).hexdigest()[:12]}"
    )
    source_tables = {name: read_table(spark, data_dir, name) for name in CONSTRAINTS}
    for name, (key, required_cols) in CONSTRAINTS.items():
        require_primary_key(source_tables[name], name, key, required_cols)

    _create_tables(outputs, database)
    rejected = {}
    for name, (key, _) in CONSTRAINTS.items():
        df = source_tables[name]
        if name != "user_info":
            df, orphans = split_orphans(
                df, spark.table(f"{database}.user_info"), ["user_id"]
            )
            rejected[name] = outputs.publish(
                f"quarantine/{name}", orphans.withColumn("reason", lit("unknown_user"))
            )
        existing = spark.table(f"{database}.{name}")
        df.join(existing, key, "anti").select(*existing.columns).write.insertInto(
            f"{database}.{name}"
        )
    views = define_views(spark, database)

    def summarize_relation(name: str, is_view: bool) -> DataFrame:
        return spark.table(name if is_view else f"{database}.{name}").select(
            lit(name).alias("relation_name"),
            lit("view" if is_view else "table").alias("kind"),
            count("*").alias("row_count"),
            lit(rejected[name].count() if name in rejected else 0)
            .cast("bigint")
            .alias("rejected_count"),
        )

    relations = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    ).collect()
    return union_by_name(
        summarize_relation(relation.tableName, relation.isTemporary)
        for relation in relations
        if relation.tableName in (views if relation.isTemporary else CONSTRAINTS)
    )


def define_views(spark: SparkSession, database: str) -> list[str]:
    """Create or replace the temporary views over the loaded tables, and return their names."""
    actions = spark.table(f"{database}.user_actions")
    profiles = spark.table(f"{database}.user_info")
    views = {
        "user_actions_stats": hourly_stats(actions),
        "detailed_qa_stats": compute_question_latency(actions),
        "user_actions_detailed": build_actions_detailed(actions, profiles),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def _create_tables(outputs: Outputs, database: str) -> None:
    spark = outputs.spark
    location = SharedPath(spark, outputs.path("store")).uri()
    escaped_uri = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION '{escaped_uri}'",
        {"database": database},
    )
    for name in CONSTRAINTS:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            SharedPath(spark, f"{location}/{name}").make_folder()
            spark.catalog.createTable(
                f"{database}.{name}",
                f"{location}/{name}",
                "parquet",
                to_struct_type(SCHEMAS[name]),
            )
