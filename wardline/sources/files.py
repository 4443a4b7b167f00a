"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import logging
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession

# File systems where rename is atomic and fails if the target exists.
_EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "viewfs", "webhdfs", "swebhdfs", "abfs", "abfss")


class HadoopPath:
    """A file or directory accessed through a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def last_match(self) -> str | None:
        """Return the lexicographically last name matching this glob, without fetching the rest from the JVM."""
        sorted_matches = self._system.globStatus(self._path)
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def size(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when files under this path are added or replaced."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return f"{self.absolute()}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create this file with `text`. Return False if it already exists."""
        temp_file = HadoopPath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_file.rename(self.absolute())

    def rename(self, path: str) -> bool:
        """Move this file or directory to `path`. Return False if the target already exists."""
        _warn_unless_exclusive(self._system.getUri().getScheme())
        target = HadoopPath(self._spark, path)
        return not target.exists() and self._system.rename(self._path, target._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


@cache
def _warn_unless_exclusive(scheme: str) -> None:
    if scheme not in _EXCLUSIVE_RENAME_SCHEMES:
        message = "On %s: paths, two jobs that publish at the same moment can both succeed. Run one writer at a time."
        logging.getLogger(__name__).warning(message, scheme)
