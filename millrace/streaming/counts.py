"""Streaming activity counts and a monitor for their freshness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, window

from millrace.functions.dates import hour_start, seconds_between, timestamp_ntz_literal
from millrace.plans.bot.actions import classify_timestamped_actions
from millrace.plans.bot.views import HOURLY_COUNT_COLUMNS, hourly_stats
from millrace.sources.stored_table import MicroBatch
from millrace.streaming.base import TableStream, day_of, collect_partition_values

MONITOR_WINDOW = timedelta(days=1)
MONITOR_ROW_LIMIT = 5


class HourlyStatsStream(TableStream):
    """Adds each micro-batch's counts to the stored totals per user and hour."""

    name = "hourly_stats"
    key = ("user_id", "hour_start")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return hourly_stats(
            classify_timestamped_actions(batch_df), F.max("ts").alias("last_ts")
        ).select("*", day_of("hour_start"))

    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        if self.table.exists():
            existing_df = self.table.read(
                collect_partition_values(updates_df, "day"), among=updates_df
            )
            totals = [F.sum(name).alias(name) for name in HOURLY_COUNT_COLUMNS]
            updates_df = (
                updates_df.unionByName(existing_df)
                .groupBy(*self.key, "day")
                .agg(*totals, F.max("last_ts").alias("last_ts"))
            )
        self.table.upsert(updates_df, batch)

    def result(self) -> DataFrame:
        return self.stored().select(*self.key, *HOURLY_COUNT_COLUMNS)


class FreshnessMonitor(HourlyStatsStream):
    """Reports freshness after each batch, relative to the latest event time so a replay gives the same report."""

    name = "monitored_hourly_stats"

    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        super().merge(updates_df, batch)
        last_reported_time = (
            self.outputs.load("freshness")["now"]
            if self.outputs.has("freshness")
            else None
        )
        event_times = [
            last_reported_time and datetime.fromisoformat(last_reported_time),
            updates_df.agg(F.max("last_ts")).first()[0],
        ]
        max_event_time = max(filter(None, event_times), default=None)
        latest_df = self.outputs.publish(
            "newest_hourly_stats", self._newest_rows(max_event_time or datetime.now())
        )
        self.outputs.report(
            "freshness",
            {
                "status": "no statistics yet" if max_event_time is None else "ok",
                "now": max_event_time,
                "newest": [row.asDict() for row in latest_df.collect()],
            },
        )

    def result(self) -> DataFrame:
        self.stored()
        return self.outputs.table("newest_hourly_stats").read()

    def _newest_rows(self, as_of: datetime) -> DataFrame:
        cutoff = as_of - MONITOR_WINDOW
        recent_df = self.table.read([cutoff.date(), as_of.date()]).where(
            col("hour_start") >= timestamp_ntz_literal(cutoff)
        )
        last_update = hour_start(timestamp_ntz_literal(as_of))
        return (
            recent_df.orderBy(desc("hour_start"), "user_id")
            .limit(MONITOR_ROW_LIMIT)
            .select(
                *self.key,
                *HOURLY_COUNT_COLUMNS,
                last_update.alias("last_update"),
                seconds_between(last_update, timestamp_ntz_literal(as_of)).alias(
                    "delay_seconds"
                ),
            )
        )


class SlidingActivityStream(TableStream):
    """Aggregates sliding windows in Spark's state store: 480 rows per day of history, regardless of input volume."""

    name = "sliding_activity"
    key = ("window_start", "action_type")

    def prepare(self, actions_df: DataFrame) -> DataFrame:
        windows = classify_timestamped_actions(actions_df).groupBy(
            window("ts", "1 hour", "15 minutes"), "action_type"
        )
        return windows.agg(
            count("*").alias("action_count"), F.max("ts").alias("last_ts")
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        bounds = [
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
        ]
        return batch_df.select(
            *bounds, "action_type", "action_count", "last_ts", day_of("window.start")
        )

    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        self.table.upsert(updates_df, batch)

    def result(self) -> DataFrame:
        return self.stored().drop("day")


def stream_hourly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each user's hourly counts up to date as actions arrive."""
    return HourlyStatsStream(spark, data_dir, output_dir).drain()


def bot_freshness_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how far the hourly counts lag behind the latest action, along with their five most recent rows."""
    return FreshnessMonitor(spark, data_dir, output_dir).drain()


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count actions by type in one-hour windows that slide every 15 minutes."""
    return SlidingActivityStream(spark, data_dir, output_dir).drain()
