"""Folder operations and I/O for small metadata files, on any file system that Spark supports."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._hadoop_path = (
            f"{self.path}/{name}",
            self._hadoop_path.suffix(f"/{name}"),
        )
        return child

    @property
    def prefix(self) -> str:
        """The fully qualified path, including the scheme and a trailing slash."""
        return self._files.makeQualified(self._hadoop_path).toString().rstrip("/") + "/"

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._hadoop_path).isFile()

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        return self.prefix.startswith(other.prefix) or other.prefix.startswith(
            self.prefix
        )

    def names(self) -> Iterator[str]:
        """Yield the names of this folder's direct children, or nothing if it does not exist."""
        if self.exists():
            for status in self._files.listStatus(self._hadoop_path):
                yield status.getPath().getName()

    def data_names(self) -> list[str]:
        """Return `names` without the hidden entries that Spark's readers ignore."""
        return [name for name in self.names() if name[0] not in "._"]

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to `target`, which must not already exist."""
        parent = target._hadoop_path.getParent()
        if not self._files.exists(parent):
            self._files.mkdirs(parent)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path)

    def read_note(self) -> str:
        """Read a small text file."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path):
            raise OSError(f"Could not create {self.path}.")

    @contextmanager
    def scratch(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique temporary path inside this folder. It is deleted on success and retained on failure."""
        temp_folder = self / f"{prefix}{uuid.uuid4().hex}"
        yield temp_folder
        self._files.delete(temp_folder._hadoop_path, True)
