"""Deduplicate retried actions in the stream."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import first_per_key
from millrace.plans.bot.actions import classify_timestamped_actions
from millrace.sources.stored_table import MicroBatch
from millrace.streaming.base import TableStream, day_of, collect_partition_values


class ActionDedupStream(TableStream):
    """Inserts actions whose key isn't stored yet, using the output table as the deduplication state."""

    name = "unique_actions"
    key = ("user_id", "ts", "action_type")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        actions_df = classify_timestamped_actions(batch_df).select(
            *self.key, "action_id", "action_text"
        )
        return first_per_key(actions_df, self.key, ["action_id"]).select(
            "*", day_of("ts")
        )

    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        if self.table.exists():
            updates_df = updates_df.join(
                self.table.read(collect_partition_values(updates_df, "day")),
                list(self.key),
                "anti",
            )
        self.table.upsert(updates_df, batch)

    def result(self) -> DataFrame:
        return self.stored().drop("day")


def stream_action_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate actions by user, timestamp and action type, regardless of how late a retry arrives."""
    return ActionDedupStream(spark, data_dir, output_dir).drain()
