"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def require(self, input_name: str) -> Location:
        """Return this location, or raise ``FileNotFoundError`` naming the missing input."""
        if not self.exists():
            raise FileNotFoundError(
                f"Cannot read {input_name}: {self.path} does not exist"
            )
        return self

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(
                f"Cannot create {self.path}: another writer was first"
            )

    def new_child(self, prefix: str) -> ManagedFolder:
        """Return a unique, randomly named location under this folder."""
        return ManagedFolder(self.spark, f"{self.path}/{prefix}{uuid.uuid4().hex}")

    @contextmanager
    def temporary_child(self) -> Iterator[Location]:
        """Yield a :meth:`new_child` location and delete it on exit."""
        child = self.new_child("temporary-")
        try:
            yield child
        finally:
            child.remove()


class ManagedFolder(Location):
    """A folder named and created by this process. The library deletes only these folders."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)
