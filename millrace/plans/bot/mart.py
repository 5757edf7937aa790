"""The dashboard data mart, with one enriched row per user, timestamp and action type."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
)

from millrace.functions.dates import seconds_between, timestamp_ntz_literal
from millrace.operators.frames import first_per_key
from millrace.plans.bot.actions import (
    action_content,
    classify_timestamped_actions,
    with_answer_time,
)
from millrace.plans.bot.views import with_profile
from millrace.sources.outputs import Outputs
from millrace.sources.stored_table import StoredTable
from millrace.sources.tables import read_table
from millrace.workspace import materialize

MART_KEY = ("user_id", "ts", "action_type")
MART_COLUMNS = (
    *MART_KEY,
    "content",
    "response_time_seconds",
    "language_code",
    "country",
    "first_seen",
    "is_successful",
)
ENTRY_COLUMNS = (*MART_KEY, "action_id", "content")
SUCCESS_THRESHOLD_SECONDS = 5
REFRESH_WINDOW = timedelta(hours=24)


def get_mart_table(outputs: Outputs) -> StoredTable:
    return outputs.table("analytics_mart", key=MART_KEY, partition_by="day")


def select_mart_entries(actions: DataFrame) -> DataFrame:
    """Classify timestamped actions and select the columns the mart needs."""
    return (
        classify_timestamped_actions(actions)
        .withColumn("content", action_content())
        .select(*ENTRY_COLUMNS)
    )


def build_mart_rows(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate retries, keeping the highest ``action_id`` per key, and add response times and profiles."""
    deduplicated = materialize(
        first_per_key(entries, MART_KEY, [bitwise_not("action_id")])
    )
    response_seconds = seconds_between("ts", "answer_time")
    with_latency = with_answer_time(deduplicated).withColumns(
        {
            "response_time_seconds": response_seconds,
            "is_successful": coalesce(
                response_seconds < SUCCESS_THRESHOLD_SECONDS, lit(False)
            ),
        }
    )
    enriched = with_profile(
        with_latency, profiles, "language_code", "country", "first_seen"
    )
    return enriched.select(
        *MART_COLUMNS, "action_id", col("ts").cast("date").alias("day")
    )


def build_recent_mart_rows(
    actions: DataFrame, profiles: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the mart rows for the refresh window ending at ``as_of``, ignoring any later actions."""
    return build_mart_rows(
        select_mart_entries(actions.where(_in_refresh_window(as_of))), profiles
    )


def find_changed_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming mart rows that are new or changed, with ``is_new`` marking the inserts."""
    values = struct(*(name for name in incoming.columns if name not in MART_KEY))
    joined = incoming.join(
        existing.select(*MART_KEY, values.alias("stored")), list(MART_KEY), "left"
    )
    changed = joined.where(~values.eqNullSafe(col("stored")))
    return changed.select(*incoming.columns, isnull("stored").alias("is_new"))


def refresh_mart(
    mart: StoredTable, actions: DataFrame, profiles: DataFrame, as_of: datetime
) -> dict[str, int]:
    """Upsert the window ending at ``as_of`` and return the inserted and updated row counts.

    A failed refresh leaves the mart unchanged.
    """
    incoming = build_recent_mart_rows(actions, profiles, as_of)
    partition_dates = [(as_of - REFRESH_WINDOW).date(), as_of.date()]
    existing = (
        mart.read(partition_dates).where(_in_refresh_window(as_of))
        if mart.exists()
        else incoming.limit(0)
    )
    changes = materialize(find_changed_rows(incoming, existing))
    mart.upsert(changes.drop("is_new"))
    counts = changes.agg(
        count_if("is_new").alias("inserted"), count_if(~col("is_new")).alias("updated")
    )
    return counts.first().asDict()


def get_latest_action_time(actions: DataFrame) -> datetime:
    """Return the latest action timestamp, or the current time if there is none."""
    return actions.agg(F.max("ts")).first()[0] or datetime.now()


def bot_analytics_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Sequence[datetime] = (),
) -> DataFrame:
    """Refresh the dashboard mart for the 24 hours before each ``as_of`` time, and return the mart.

    By default, run two overlapping refreshes: one ending 12 hours before the latest action, then one ending at it.
    """
    actions = read_table(spark, data_dir, "user_actions")
    profiles = read_table(spark, data_dir, "user_info")
    if not as_of:
        latest_ts = get_latest_action_time(actions)
        as_of = (latest_ts - REFRESH_WINDOW / 2, latest_ts)
    outputs = Outputs(spark, output_dir)
    mart = get_mart_table(outputs)
    for window_end in as_of:
        outputs.report(
            "mart_refresh",
            {"as_of": window_end, **refresh_mart(mart, actions, profiles, window_end)},
        )
    return mart.read().select(*MART_COLUMNS)


def _in_refresh_window(as_of: datetime) -> Column:
    return (col("ts") > timestamp_ntz_literal(as_of - REFRESH_WINDOW)) & (
        col("ts") <= timestamp_ntz_literal(as_of)
    )
