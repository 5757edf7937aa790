"""Small-file I/O and directory listings on any file system Spark supports (local, HDFS, object stores)."""

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_IN_PROGRESS_SUFFIX = ".unfinished"


class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def path_part(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding in-progress files; empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.endswith(_IN_PROGRESS_SUFFIX))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create the file by renaming a temporary file, so readers never see a partial write."""
        if self.exists():
            raise FileExistsError(self.uri())
        if not self._system.rename(self._draft(content), self._path):
            raise OSError(f"could not finish writing {self.uri()}")

    def update_bytes(self, content: bytes) -> None:
        """Atomically create or overwrite the file, so readers see either the old or the new content."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._draft(content), self._path, options)

    def _draft(self, content: bytes) -> object:
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path


class OwnedFolder(SharedPath):
    """A temporary directory created by this process. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def resolve_executor_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``SharedPath.uri`` to a PyArrow file system and path for Python workers, which have no JVM access."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))
