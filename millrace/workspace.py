"""Manage intermediate data on the cluster's shared storage, so job state survives executor loss."""

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import RDD, SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from millrace.sources.filesystem import OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_applications_with_library: set[str] = set()
_ship_library_lock = threading.Lock()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DISK_CACHE_SETTINGS = {
    # Compressing the columns would cost about as much as rereading the source.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Without this, Spark doesn't split the skewed partitions of a join whose result is cached.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse, which all executors can also access."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that lasts until the application or the enclosing ``scratch_scope`` exits."""
    return _create_scoped_folder(spark, purpose).uri()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the block's scratch folders on exit, so they don't accumulate in long-running jobs."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings for the queries that run inside the block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = _create_scoped_folder(spark, "table")
    location = f"{folder.uri()}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(location)
    materialized_df = spark.read.schema(df.schema).parquet(location)
    _table_folders[materialized_df] = folder
    return materialized_df


def discard(materialized_df: DataFrame) -> None:
    """Release a ``materialize`` result that will not be read again, such as the previous iteration's state."""
    _table_folders.pop(materialized_df).release()


@contextmanager
def disk_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that lazily persists a DataFrame to executor-local disk until the block exits.

    Use it for narrow DataFrames that one step reads several times. Unlike ``materialize``, it writes nothing to shared
    storage. Lineage is preserved, so the partitions of a lost executor are recomputed.
    """
    with ExitStack() as cleanup:

        def persist_to_disk(df: DataFrame) -> DataFrame:
            with session_settings(df.sparkSession, _DISK_CACHE_SETTINGS):
                df.persist(StorageLevel.DISK_ONLY)
            cleanup.callback(df.unpersist)
            return df

        yield persist_to_disk


def checkpoint(rdd: RDD) -> None:
    """Mark ``rdd`` for checkpointing to shared storage, truncating its lineage when it is next computed."""
    if rdd.context.getCheckpointDir() is None:
        rdd.context.setCheckpointDir(
            _create_folder(SparkSession.active(), "checkpoints").uri()
        )
    rdd.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    package_dir = Path(__file__).parent
    application_id = spark.sparkContext.applicationId
    with _ship_library_lock:
        # If the package is not a directory, it came from an archive that spark-submit has already distributed.
        if application_id in _applications_with_library or not package_dir.is_dir():
            return
        # Store the archive under the SparkFiles root, where Spark can serve it to executors that join later.
        archive_path = Path(
            SparkFiles.getRootDirectory(), uuid.uuid4().hex, "millrace-library.zip"
        )
        archive_path.parent.mkdir()
        with zipfile.ZipFile(archive_path, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(archive_path.as_uri())
        _applications_with_library.add(application_id)


def _create_scoped_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    folder = _create_folder(spark, purpose)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


def _create_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    return OwnedFolder(
        spark,
        f"{get_shared_folder(spark).rstrip('/')}/millrace-{purpose}-{uuid.uuid4().hex}",
    )
