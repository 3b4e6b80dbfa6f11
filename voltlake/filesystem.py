"""Hadoop FileSystem operations that DataFrame readers and writers don't provide."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same on every node."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it's missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as file:
            return file.readAllBytes().decode()

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def make_file(self, content: bytes) -> None:
        """Write a small file atomically, creating parent directories as needed."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}._COPYING_")
        with closing(self._files.create(temp_path)) as file:
            file.write(content)
        self._rename(temp_path, self._path)

    def settle(self, default: str) -> str:
        """Return the text of a small file, creating it with ``default`` if it doesn't exist."""
        if self.exists():
            return self.text()
        self.make_file(default.encode())
        return default

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory."""
        self._rename(self._path, target._path)

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"Could not move {source} to {target}.")
