"""Small-file I/O on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""The partition value that Spark writes for nulls."""


class StorageDirectory:
    """A directory on local disk, HDFS or an object store. All paths are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the default file system if the location has no scheme."""
        return self._fs.makeQualified(self._path_class(self.location)).toString()

    def resolve(self, path: str) -> str:
        """Return the full location of a relative path."""
        return f"{self.location}/{path}"

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._fs.isFile(self._path(path))

    def size(self) -> int:
        """Return the total size of all files in the directory, in bytes."""
        return self._fs.getContentSummary(self._path_class(self.location)).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the file and directory names that match a glob pattern, in ascending order."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._path(path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.resolve(path))

    def _path(self, path: str):
        return self._path_class(self.resolve(path))
