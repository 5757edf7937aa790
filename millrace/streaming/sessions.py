"""Sessionize user actions with an inactivity timeout."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    floor,
    md5,
    minute,
    regexp_replace,
)

from millrace.functions.dates import hour_start
from millrace.functions.numbers import flag
from millrace.plans.bot.actions import is_question, classify_timestamped_actions
from millrace.sources.stored_table import MicroBatch
from millrace.streaming.base import TableStream, day_of
from millrace.workspace import materialize

SESSION_GAP_MINUTES = 30
SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)
SESSION_COLUMNS = (
    "user_id",
    "session_start",
    "session_end",
    "action_count",
    "questions_count",
)


class UserSessionStream(TableStream):
    """Merge each micro-batch into the stored sessions that it extends or connects.

    Actions in the same half-hour bucket always fall within the session gap, so they are pre-aggregated before any
    shuffle. This limits even the most active user to two rows per hour in the ordered merge.
    """

    name = "user_sessions"
    key = ("user_id", "session_start")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        half_hour_buckets = classify_timestamped_actions(batch_df).groupBy(
            "user_id", hour_start("ts"), floor(minute("ts") / SESSION_GAP_MINUTES)
        )
        return half_hour_buckets.agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("action_count"),
            count_if(is_question()).alias("questions_count"),
        ).select(*SESSION_COLUMNS)

    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        existing_df = None
        if self.table.exists():
            first_day = updates_df.agg(
                day_of(F.min("session_start") - SESSION_GAP)
            ).first()[0]
            partitions = [
                day
                for day in self.table.partitions()
                if first_day and day >= first_day.isoformat()
            ]
            existing_df = materialize(
                self.table.read(partitions, among=updates_df.select("user_id"))
            )
            updates_df = updates_df.unionByName(existing_df.select(*SESSION_COLUMNS))
        self.table.upsert(
            _merge_session_intervals(updates_df).select("*", day_of("session_end")),
            batch,
            removed=existing_df,
        )

    def result(self) -> DataFrame:
        return self.stored().select(*SESSION_COLUMNS, _session_id().alias("session_id"))


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each user's actions into sessions that end after more than 30 minutes of inactivity."""
    return UserSessionStream(spark, data_dir, output_dir).drain()


def _merge_session_intervals(intervals_df: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "opens", flag(col("session_start") > max_previous_end + SESSION_GAP)
    )
    sessions = flagged_df.withColumn(
        "session_nbr", F.sum("opens").over(user_window)
    ).groupBy("user_id", "session_nbr")
    return sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("action_count").alias("action_count"),
        F.sum("questions_count").alias("questions_count"),
    ).select(*SESSION_COLUMNS)


def _session_id() -> Column:
    """Derive a name-based UUID from the session key, so the ID is stable across reads."""
    digest = md5(concat_ws("/", "user_id", "session_start"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
