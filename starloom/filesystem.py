"""Lightweight file operations on any Spark-accessible storage: local, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`. For metadata only, never table data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at `path`."""
        return self._hadoop.exists(self._path(path))

    def has_data(self, path: str) -> bool:
        """Check whether `path` is or recursively contains a file Spark would read. It must exist."""
        statuses = self._hadoop.listStatusIterator(self._path(path))
        while statuses.hasNext():
            status = statuses.next()
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isFile() or self.has_data(status.getPath().toString()):
                return True
        return False

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._hadoop.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, directory: str) -> None:
        """Create `directory` and any missing parents."""
        self._hadoop.mkdirs(self._path(directory))

    def make_unique_folder(self, parent: str) -> str:
        """Create a uniquely named directory under `parent` and return its path."""
        directory = f"{parent}/starloom-{uuid.uuid4().hex}"
        self.make_folder(directory)
        self._own_folders.add(directory)
        return directory

    def remove_own_folder(self, directory: str) -> None:
        """Delete a directory created by this instance's `make_unique_folder`; raise for any other."""
        self._own_folders.remove(directory)
        self._hadoop.delete(self._path(directory), True)

    def make_folder_until_exit(self, parent: str) -> str:
        """Create a temporary directory under `parent` that is deleted on application exit."""
        directory = self.make_unique_folder(parent)
        self._hadoop.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under `parent` that is deleted when the context exits."""
        directory = self.make_unique_folder(parent)
        try:
            yield directory
        finally:
            self.remove_own_folder(directory)

    def rename(self, source: str, target: str) -> None:
        """Move `source` to `target`, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write `text` to a new UTF-8 file using `create_file`."""
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Atomically create a small file, without overwriting an existing one."""
        temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)
