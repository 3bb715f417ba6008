"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str = ""):
        return self._path_class(self / name)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._path()).getLength()

    def file_count(self) -> int:
        return self._files.getContentSummary(self._path()).getFileCount()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(self / "") for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a new file atomically. Return False if the path already exists."""
        temp_path = self._path(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._files.rename(temp_path, self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder within this folder. The destination must not exist."""
        if self.exists(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise OSError(f"Could not rename {self / name} to {new_name}.")

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return self / name

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the ``with`` block exits."""
        temp_dir = self.make_temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path_class(temp_dir), True)
