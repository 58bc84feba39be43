"""Minimal file operations for table storage on any file system that Spark supports."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme even if the path omits it."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob pattern. Wildcards are only allowed in the last path component."""
        matches = self._fs.globStatus(self._new_path(self._root, pattern))
        if not matches:
            return []
        # Py4J round trips are slow, so fetch all paths from the JVM as a single string: {first,second}.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            entry[:-1]
            for entry in listing.split(f"{paths[0].getParent().toString()}/")[1:]
        )

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._new_path(self._root, name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file."""
        return self._fs.isFile(self._new_path(self._root, name))

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        path = self._new_path(self._root, name)
        if not self._fs.exists(path):
            return None
        with closing(self._unchecked().open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. The write is not atomic, so concurrent readers may see empty or partial content."""
        with closing(
            self._unchecked().create(self._new_path(self._root, name))
        ) as stream:
            stream.write(text.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename a staged folder to its final name."""
        target = self._new_path(self._root, new_name)
        if self.has(new_name) or not self._fs.rename(
            self._new_path(self._root, name), target
        ):
            raise OSError(
                f"could not publish {target.toString()}; is another job writing to this table?"
            )

    def _unchecked(self) -> JavaObject:
        # Bypass local checksums: they are stored in a sidecar file that is not updated atomically with the data.
        return (
            self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        )
