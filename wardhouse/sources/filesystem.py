"""Minimal Hadoop FileSystem wrapper for file operations on any storage that Spark supports."""

import re
import time
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_marker = False

    @classmethod
    def of_url(cls, spark: SparkSession, url: str) -> "Location":
        """Create a location from a percent-encoded URL in Spark's file metadata."""
        return cls(spark, unquote(url))

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        child._file_system = self._file_system
        return child

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _codec(self):
        factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._hadoop_path
        )

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, for use with Spark readers."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    @cached_property
    def size(self) -> int:
        """The file size in bytes."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    @property
    def is_compressed(self) -> bool:
        """Whether the file extension matches a compression codec."""
        return self._codec is not None

    def lines(self) -> Iterator[str]:
        """Yield the file's lines, one JVM call at a time. Intended for the first few lines only."""
        stream = self._file_system.open(self._hadoop_path)
        java_io = self.spark._jvm.java.io
        try:
            if self.is_compressed:
                stream = self._codec.createInputStream(stream)
            reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
            yield from iter(reader.readLine, None)
        finally:
            stream.close()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def create_marker(self) -> bool:
        """Create an empty marker file. Return True if created, or False if it already exists."""
        try:
            self._file_system.create(self._hadoop_path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        self._made_marker = True
        return True

    def remove_marker(self) -> None:
        """Delete the marker file only if this instance created it with ``create_marker``."""
        if self._made_marker:
            self._file_system.delete(self._hadoop_path, False)
            self._made_marker = False

    def touch(self) -> None:
        """Overwrite the marker file to update its modification time, even on an object store."""
        self._file_system.create(self._hadoop_path, True).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def is_older_than(self, seconds: float) -> bool:
        """Return whether the file exists and was last modified more than ``seconds`` ago."""
        try:
            status = self._file_system.getFileStatus(self._hadoop_path)
        except Py4JJavaError:
            if not self.exists():
                return False
            raise
        return time.time() - status.getModificationTime() / 1000 > seconds

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
