"""Timestamped CSV exports of the bot's data for use outside Spark."""

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from millrace.operators.frames import create_small_dataframe, union_by_name
from millrace.operators.integrity import IntegrityError
from millrace.plans.bot.mart import (
    MART_COLUMNS,
    get_latest_action_time,
    build_recent_mart_rows,
)
from millrace.plans.bot.views import (
    select_action_events,
    hourly_stats,
    compute_question_latency,
    with_profile,
)
from millrace.sources.filesystem import SharedPath
from millrace.sources.formats import CSV
from millrace.sources.outputs import Outputs
from millrace.sources.tables import read_table
from millrace.workspace import disk_cache, materialize

EXPORT_FORMAT = CSV.with_options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")


def bot_export_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the bot's tables, views and mart as one timestamped bundle, and verify its row counts."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("user_info", "user_actions", "qa_pairs")
    }
    actions = tables["user_actions"]
    with disk_cache() as cache:
        # Matching questions to answers takes several passes and only one needs the text, so cache events without it.
        events = cache(select_action_events(actions))
        latest_ts = get_latest_action_time(events)
        latencies = materialize(compute_question_latency(actions, events))
    mart = build_recent_mart_rows(actions, tables["user_info"], latest_ts)
    datasets = {
        **tables,
        "action_stats": materialize(hourly_stats(actions)),
        "qa_stats": latencies,
        "analytics": materialize(mart.select(*MART_COLUMNS)),
    }
    expected_counts = _count_rows(datasets)
    outputs = Outputs(spark, output_dir)
    bundle_dir = outputs.path(_next_run_timestamp(outputs))
    actual_counts = _count_rows(
        {
            name: _export_and_reload(df, f"{bundle_dir}/{name}")
            for name, df in datasets.items()
        }
    )
    if actual_counts != expected_counts:
        raise IntegrityError(
            f"{bundle_dir} holds {actual_counts} rows instead of {expected_counts}"
        )
    return create_small_dataframe(
        spark, actual_counts.items(), "dataset string, row_count bigint"
    )


def bot_stats_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export actions and Q&A pairs enriched with user profiles, newest first, and return their union."""
    profiles = read_table(spark, data_dir, "user_info")
    actions = read_table(spark, data_dir, "user_actions").withColumnRenamed(
        "action_id", "source_id"
    )
    qa_pairs = read_table(spark, data_dir, "qa_pairs").withColumnRenamed(
        "qa_id", "source_id"
    )
    locale_cols = ("language_code", "country")
    extracts = {
        "user_actions": with_profile(
            actions.drop("country"),
            profiles,
            *locale_cols,
            "first_seen",
            row_id="source_id",
        ),
        "qa_pairs": with_profile(qa_pairs, profiles, *locale_cols, row_id="source_id"),
    }
    outputs = Outputs(spark, output_dir)
    run_ts = _next_run_timestamp(outputs)
    exported = (
        _export_and_reload(
            df.orderBy(desc("ts"), desc("source_id")), outputs.path(f"{name}_{run_ts}")
        ).withColumn("dataset", lit(name))
        for name, df in extracts.items()
    )
    return union_by_name(exported).select(
        "dataset",
        "source_id",
        "user_id",
        "ts",
        "action_text",
        "question",
        "answer",
        "language_code",
        "country",
        "first_seen",
    )


def _export_and_reload(rows: DataFrame, path: str) -> DataFrame:
    EXPORT_FORMAT.write(rows, path)
    return EXPORT_FORMAT.read(rows.sparkSession, path, rows.schema)


def _count_rows(datasets: Mapping[str, DataFrame]) -> dict[str, int]:
    counts = (
        df.select(lit(name).alias("name"), count("*").alias("rows"))
        for name, df in datasets.items()
    )
    return dict(union_by_name(counts).collect())


def _next_run_timestamp(outputs: Outputs) -> str:
    """Return the current UTC time as YYYYMMDD_HHMMSS, incremented until no existing export uses it."""
    existing_names = SharedPath(outputs.spark, outputs.folder).names()
    run_ts = datetime.now(timezone.utc)
    while any(name.endswith(f"{run_ts:%Y%m%d_%H%M%S}") for name in existing_names):
        run_ts += timedelta(seconds=1)
    return f"{run_ts:%Y%m%d_%H%M%S}"
