"""Ingest actions into an append-only text log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from millrace.sources.formats import CSV
from millrace.streaming.base import ActionStream

LOG_FORMAT = CSV.with_options(sep=";", timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
LOG_SCHEMA = "user_id bigint, timestamp timestamp_ntz, action string"


class ActionLogStream(ActionStream):
    """Writes to Spark's file sink, whose per-batch manifest prevents lost or duplicate rows after a restart."""

    name = "action_log"

    def writer(self, actions_df: DataFrame) -> DataStreamWriter:
        log_df = actions_df.select(
            "user_id", col("ts").alias("timestamp"), col("action_text").alias("action")
        )
        sink = log_df.writeStream.format(LOG_FORMAT.source)
        return sink.options(
            path=self.outputs.path(self.name), **LOG_FORMAT.write_options
        )

    def result(self) -> DataFrame:
        log_df = LOG_FORMAT.read(self.spark, self.outputs.path(self.name), LOG_SCHEMA)
        return log_df.toDF("user_id", "ts", "action_text")


def ingest_action_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming actions to a semicolon-delimited log with second-precision timestamps, and read it back."""
    return ActionLogStream(spark, data_dir, output_dir).drain()
