"""Upsert user profiles from the action stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from millrace.sources.stored_table import MicroBatch
from millrace.sources.tables import read_table
from millrace.streaming.base import TableStream, user_bucket, collect_partition_values


class UserProfileStream(TableStream):
    """Tracks the action that last set each user's country, so an older, late-arriving action can't overwrite it."""

    name = "user_profiles"
    key = ("user_id",)
    partition_by = "bucket"

    def condense(self, batch_df: DataFrame) -> DataFrame:
        country_update = when(
            col("country") != "", struct("ts", "action_id", "country")
        )
        return batch_df.groupBy("user_id").agg(
            F.min("ts").alias("earliest"), F.max(country_update).alias("named")
        )

    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        if not self.table.exists():
            initial_state = {
                "is_new": lit(False),
                "last_named": lit(None).cast(updates_df.schema["named"].dataType),
            }
            user_info_df = read_table(self.spark, self.data_dir, "user_info")
            self.table.replace(
                user_info_df.withColumns({**initial_state, "bucket": user_bucket()})
            )
        is_new = coalesce("is_new", lit(True))
        latest_country_update = greatest("last_named", "named")
        first_seen = when(is_new, least("first_seen", "earliest")).otherwise(
            col("first_seen")
        )
        is_unchanged = latest_country_update.eqNullSafe(
            col("last_named")
        ) & first_seen.eqNullSafe(col("first_seen"))
        joined_df = updates_df.join(
            self.table.read(
                collect_partition_values(updates_df, user_bucket()), among=updates_df
            ),
            "user_id",
            "left",
        )
        changed_profiles_df = joined_df.where(
            col("is_new").isNull() | ~is_unchanged
        ).select(
            "user_id",
            coalesce(latest_country_update["country"], "country").alias("country"),
            "language_code",
            first_seen.alias("first_seen"),
            is_new.alias("is_new"),
            latest_country_update.alias("last_named"),
            user_bucket(),
        )
        self.table.upsert(changed_profiles_df, batch)

    def result(self) -> DataFrame:
        return self.stored().drop("last_named", "bucket")


def stream_user_profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new users into the profile table and update each user's country from their latest action with one."""
    return UserProfileStream(spark, data_dir, output_dir).drain()
