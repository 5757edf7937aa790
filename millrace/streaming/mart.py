"""Incrementally maintain the dashboard data mart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, lit

from millrace.operators.joins import skew_join
from millrace.plans.bot.mart import (
    ENTRY_COLUMNS,
    MART_COLUMNS,
    MART_KEY,
    find_changed_rows,
    select_mart_entries,
    build_mart_rows,
)
from millrace.sources.stored_table import MicroBatch
from millrace.sources.tables import read_table
from millrace.streaming.base import (
    TableStream,
    day_of,
    user_bucket,
    collect_partition_values,
)
from millrace.workspace import materialize

_USER_DAY_KEY = ("user_id", "day")


class AnalyticsMartStream(TableStream):
    """Recomputes only the days of each user's history that a micro-batch can affect.

    A new action can change the response time of the preceding question, and a new question depends on the
    next action. Either may be weeks away, so an index of each user's active days is used to find the
    adjacent days without scanning the mart.
    """

    name = "continuous_mart"
    key = (*MART_KEY, "day")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return select_mart_entries(batch_df)

    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        profiles_df = read_table(self.spark, self.data_dir, "user_info")
        active_days_table = self.outputs.table(
            "active_days", key=_USER_DAY_KEY, partition_by="bucket"
        )
        batch_days_df = updates_df.select(
            "user_id", day_of("ts"), user_bucket()
        ).distinct()
        if not self.table.exists():
            active_days_table.upsert(batch_days_df, batch)
            self.table.upsert(build_mart_rows(updates_df, profiles_df), batch)
            return
        indexed_days_df = materialize(
            active_days_table.read(
                collect_partition_values(batch_days_df, "bucket"),
                among=batch_days_df.select("user_id"),
            )
        )
        new_days_df = batch_days_df.join(indexed_days_df, list(_USER_DAY_KEY), "anti")
        active_days_table.upsert(new_days_df, batch)
        required_days_df = materialize(
            _find_adjacent_days(batch_days_df, indexed_days_df.unionByName(new_days_df))
        )
        existing_df = materialize(
            self.table.read(
                collect_partition_values(required_days_df, "day"), required_days_df
            )
        )
        recomputed_df = build_mart_rows(
            updates_df.unionByName(existing_df.select(*ENTRY_COLUMNS)), profiles_df
        )
        affected_df = skew_join(
            recomputed_df,
            required_days_df.where("can_change").select(*_USER_DAY_KEY),
            _USER_DAY_KEY,
            "semi",
        )
        self.table.upsert(
            find_changed_rows(affected_df, existing_df).drop("is_new"), batch
        )

    def result(self) -> DataFrame:
        return self.stored().select(*MART_COLUMNS)


def stream_analytics_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the dashboard mart over all history, correcting response times as answers and late rows arrive."""
    return AnalyticsMartStream(spark, data_dir, output_dir).drain()


def _find_adjacent_days(
    batch_days_df: DataFrame, active_days_df: DataFrame
) -> DataFrame:
    """Return each user's days in the batch plus the previous and next active days. The next days are read-only."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_df = active_days_df.join(
        batch_days_df.withColumn("touched", lit(True)), list(_USER_DAY_KEY), "left"
    ).select(
        *_USER_DAY_KEY,
        (col("touched") | lead("touched").over(user_window)).alias("can_change"),
        lag("touched").over(user_window).alias("follows"),
    )
    return days_df.where(col("can_change") | col("follows")).drop("follows")
