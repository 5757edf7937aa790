"""Output tables with atomic commits.

Every write goes to a new folder and is committed by recording that folder in the table's single manifest. A failed
write therefore leaves the table unchanged, readers never see a partial write, and no data files are ever deleted.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from millrace.operators.joins import skew_join
from millrace.sources.filesystem import SharedPath
from millrace.sources.formats import PARQUET, FileFormat
from millrace.workspace import materialize

_VERSION_PREFIX = "version_"
_PARTITION_COLUMN = "table_partition"


class MicroBatch(NamedTuple):
    """Identifies a micro-batch. A new checkpoint restarts the batch numbers and gives the stream a new ID."""

    stream_id: str
    number: int


class CheckpointMismatchError(RuntimeError):
    """The table was written from a different checkpoint, so it is unknown which input has already been processed."""


@dataclass(frozen=True)
class StoredTable:
    """A table stored under ``path``. Concurrent writers are not supported.

    ``key`` is required only for upserts. ``partition_by`` names a date or bucket column whose value, cast to a string,
    is the partition name.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: str | None = None
    file_format: FileFormat = PARQUET

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table with the key, partitioning and format of its last write."""
        manifest = cls(spark, path)._manifest(required=True)
        return cls(
            spark,
            path,
            manifest["key"],
            manifest["partition_by"],
            FileFormat(**manifest["file_format"]),
        )

    def exists(self) -> bool:
        return self._manifest_file().exists()

    def partitions(self) -> list[str]:
        return sorted(self._manifest().get("folders", ()))

    def has_batch(self, batch: MicroBatch | None) -> bool:
        """Return whether the batch has already been committed, which indicates a replay."""
        if batch is None or not (last_batch := self._manifest().get("last_batch")):
            return False
        if MicroBatch(*last_batch).stream_id != batch.stream_id:
            raise CheckpointMismatchError(
                f"{self.path} was written by another stream; restore its checkpoint"
            )
        return batch.number <= MicroBatch(*last_batch).number

    def read(
        self, partitions: Iterable[object] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally semi-joined with ``among`` on the key columns it contains."""
        manifest = self._manifest(required=True)
        partition_names = (
            manifest["folders"]
            if partitions is None
            else sorted(set(map(str, partitions)))
        )
        folders = [
            f"{self.path}/{folder}"
            for name in partition_names
            for folder in manifest["folders"].get(name, ())
        ]
        df = FileFormat(**manifest["file_format"]).read(
            self.spark, folders, StructType.fromJson(manifest["schema"])
        )
        if among is None:
            return df
        join_keys = [name for name in manifest["key"] if name in among.columns]
        return skew_join(
            df, among.select(*join_keys).distinct(), join_keys, "semi"
        ).select(*df.columns)

    def replace(self, df: DataFrame) -> None:
        self._write(df, instead_of=self.partitions())

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data. Each append adds a folder until the table is compacted."""
        self._write(df, instead_of=())

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Insert new keys, update existing ones and delete ``removed`` rows by rewriting the affected partitions.

        Keys in ``df`` must be unique. If a row moves to another partition, its old version must be in ``removed``.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert on")
        if self.has_batch(batch):
            return
        affected_partitions = []
        if self.exists():
            df = materialize(df)
            changes_df = df if removed is None else df.unionByName(removed)
            affected_partitions = [
                name
                for (name,) in changes_df.select(self._partition()).distinct().collect()
            ]
            df = df.unionByName(
                self.read(affected_partitions).join(changes_df, list(self.key), "anti")
            )
        self._write(df, affected_partitions, batch)

    def compact(self) -> None:
        """Rewrite the table into a single version folder."""
        self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders that a retention policy may expire. Valid only while no write is in progress."""
        active_folders = {
            folder
            for folders in self._manifest(required=True)["folders"].values()
            for folder in folders
        }
        active_versions, unreferenced = {
            folder.partition("/")[0] for folder in active_folders
        }, []
        for version in SharedPath(self.spark, self.path).names():
            if version in active_versions:
                unreferenced += sorted(
                    set(self._partition_folders(version).values()) - active_folders
                )
            elif version.startswith(_VERSION_PREFIX):
                unreferenced.append(version)
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _write(
        self,
        df: DataFrame,
        instead_of: Collection[str],
        batch: MicroBatch | None = None,
    ) -> None:
        version = f"{_VERSION_PREFIX}{uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalance to write few files per partition while still splitting large partitions across tasks.
            rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._partition()).hint(
                "rebalance", _PARTITION_COLUMN
            )
            clustered_df = rebalanced_df.sortWithinPartitions(
                _PARTITION_COLUMN, *self.key
            )
            self.file_format.write(
                clustered_df, f"{self.path}/{version}", [_PARTITION_COLUMN]
            )
        else:
            self.file_format.write(df, f"{self.path}/{version}")

        previous_manifest = self._manifest()
        folders = {
            name: paths
            for name, paths in previous_manifest.get("folders", {}).items()
            if name not in instead_of
        }
        for name, folder in self._partition_folders(version).items():
            folders.setdefault(name, []).append(folder)
        manifest = {
            "schema": df.schema.jsonValue(),
            "key": self.key,
            "partition_by": self.partition_by,
            "file_format": asdict(self.file_format),
            "folders": folders,
            "last_batch": batch or previous_manifest.get("last_batch"),
        }
        self._manifest_file().update_bytes(json.dumps(manifest).encode())

    def _partition(self) -> Column:
        return (
            coalesce(col(self.partition_by).cast("string"), lit("None"))
            if self.partition_by
            else lit("")
        )

    def _partition_folders(self, version: str) -> dict[str, str]:
        if not self.partition_by:
            return {"": version}
        prefix = f"{_PARTITION_COLUMN}="
        names = SharedPath(self.spark, f"{self.path}/{version}").names()
        return {
            unquote(name.removeprefix(prefix)): f"{version}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _manifest_file(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_manifest.json")

    def _manifest(self, required: bool = False) -> dict:
        if self.exists():
            return json.loads(self._manifest_file().read_bytes())
        if required:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return {}
