"""File and directory operations that the DataFrame API lacks, on any file system that Spark is configured for."""

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, since Python workers can't access the Hadoop API."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)


class SharedPath:
    """A local, HDFS or object-store path, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsc.hadoopConfiguration()
        hadoop_path = self._hadoop.Path(path)
        self._files = hadoop_path.getFileSystem(self._configuration)
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, suffix: str = "") -> list[str]:
        """Return the sorted entry names that end in ``suffix``, or an empty list if the directory doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for name in (entry.getPath().getName() for entry in entries)
            if name.endswith(suffix)
        )

    def make_temporary(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete a directory created by :meth:`make_temporary` now. Raise ``PermissionError`` for any other path."""
        if not self._files.cancelDeleteOnExit(self._path):
            raise PermissionError(
                f"{self.uri} is not a temporary folder of this application"
            )
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a file atomically by renaming a temporary file. Fail if the target already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri)
