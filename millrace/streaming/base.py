"""Base classes that provide the source, triggers, checkpointing and retries for action stream jobs."""

import json
import logging
import time
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, pmod, to_date, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.operators.frames import create_small_dataframe
from millrace.sources.filesystem import SharedPath
from millrace.sources.outputs import Outputs
from millrace.sources.stored_table import MicroBatch, StoredTable
from millrace.sources.tables import SCHEMAS, stream_table
from millrace.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Partition count for tables bucketed by user rather than by day. It must not change for an existing table.
USER_BUCKETS = 16


@dataclass
class ActionStream(ABC):
    """Streams the ``user_actions`` files in ``data_dir``. Reusing ``output_dir`` resumes from the checkpoint."""

    name: ClassVar[str]

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None
    files_per_batch: int = 10_000

    def __post_init__(self) -> None:
        self.outputs = Outputs(self.spark, self.output_dir)

    @abstractmethod
    def writer(self, actions_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for this job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, interval: str = "5 minutes") -> StreamingQuery:
        """Process new files at every trigger interval until the query is stopped."""
        return self._checkpointed_writer().trigger(processingTime=interval).start()

    def drain(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self._checkpointed_writer().trigger(
            availableNow=True
        ).start().awaitTermination()
        return self.result()

    def _checkpointed_writer(self) -> DataStreamWriter:
        actions_df = stream_table(
            self.spark, self.data_dir, "user_actions", self.files_per_batch
        )
        return self.writer(actions_df).option("checkpointLocation", self._checkpoint)

    @property
    def _checkpoint(self) -> str:
        return self.outputs.path(f"checkpoints/{self.name}")


@dataclass
class TableStream(ActionStream):
    """A streaming job that merges each micro-batch into ``table``.

    Spark may replay a batch after a failure. Every write records its stream and batch IDs, so the table skips
    replays and each batch is applied exactly once. If the checkpoint is lost, the job fails with an error.
    """

    key: ClassVar[tuple[str, ...]]
    partition_by: ClassVar[str] = "day"

    attempts: int = 3
    retry_seconds: float = 60

    @property
    def table(self) -> StoredTable:
        return self.outputs.table(
            self.name, key=self.key, partition_by=self.partition_by
        )

    def prepare(self, actions_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query, before ``foreachBatch``."""
        return actions_df

    @abstractmethod
    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a prepared micro-batch to the rows and columns that ``merge`` needs."""

    @abstractmethod
    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        """Merge the materialized output of ``condense`` into the table."""

    def writer(self, actions_df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(actions_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        batch = None if batch_id is None else MicroBatch(self._stream_id(), batch_id)
        if self.table.has_batch(batch):
            log.info("%s: batch %s is a replay", self.name, batch_id)
        with scratch_scope():
            updates_df = materialize(self.condense(batch_df))
            for attempt in range(1, self.attempts):
                try:
                    return self.merge(updates_df, batch)
                except Exception:
                    log.exception(
                        "%s: attempt %d at batch %s failed",
                        self.name,
                        attempt,
                        batch_id,
                    )
                    time.sleep(self.retry_seconds)
            return self.merge(updates_df, batch)

    def stored(self) -> DataFrame:
        """Read the full table, creating an empty one if no input has been processed yet."""
        if not self.table.exists():
            self.apply(
                self.prepare(
                    create_small_dataframe(self.spark, [], SCHEMAS["user_actions"])
                ),
                None,
            )
        return self.table.read()

    def _stream_id(self) -> str:
        return json.loads(
            SharedPath(self.spark, f"{self._checkpoint}/metadata").read_bytes()
        )["id"]


def day_of(timestamp_col: Column | str) -> Column:
    return to_date(timestamp_col).alias("day")


def user_bucket() -> Column:
    return pmod(xxhash64("user_id"), lit(USER_BUCKETS)).alias("bucket")


def collect_partition_values(df: DataFrame, *columns: Column | str) -> list:
    """Collect the distinct partition values (days or buckets) across the given columns of ``df``."""
    return [
        value for (value,) in df.select(explode(array(*columns))).distinct().collect()
    ]
