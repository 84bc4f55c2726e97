"""Hadoop FileSystem operations that the DataFrame API lacks, for any storage Spark supports."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory, such as `/data/x`, `hdfs://...` or `s3a://...`. Has no delete method."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._escaped = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._storage.getFileStatus(self._path).isDirectory()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern.

        Matching runs in the JVM, so a large table's file listing never passes through Python.
        """
        depth = pattern.count("/") + 1
        matches = (
            self._storage.globStatus(self._path_type(f"{self._escaped}/{pattern}"))
            or ()
        )
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def n_files(self) -> int:
        """Return the number of files under this directory."""
        return self._storage.getContentSummary(self._path).getFileCount()

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._storage.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time of this file or directory listing, in epoch milliseconds."""
        return self._storage.getFileStatus(self._path).getModificationTime()

    def read_file(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._storage.open(self._path)) as file:
            return bytes(file.readAllBytes())

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._storage.mkdirs(self._path)

    def make_file(self, content: bytes = b"", overwrite: bool = False) -> None:
        """Create a small file. Fails if it already exists, unless `overwrite` is set."""
        with closing(self._storage.create(self._path, overwrite)) as file:
            file.write(content)
