"""Directory operations on any Hadoop-compatible file system. This module does not read or write row data."""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on HDFS, an object store or a local disk."""

    spark: SparkSession = field(compare=False, repr=False)
    uri: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    def qualified_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for use by non-Spark readers."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def subfolders(self) -> list[Folder]:
        """Return the immediate subdirectories, or an empty list if this directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return [
            self / entry.getPath().getName()
            for entry in fs.listStatus(path)
            if entry.isDirectory()
        ]

    def has_file(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return (self / name).exists()

    def write_file(self, name: str, text: str = "") -> None:
        """Write a small file, such as a marker file. Fails if the file already exists."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by this run."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits. Use only on directories created by this run."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
