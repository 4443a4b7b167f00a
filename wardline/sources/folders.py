"""Publishing output as a plain directory for consumers that do not read the warehouse format."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from wardline.errors import ConcurrentWriteError, RequestError
from wardline.sources.files import HadoopPath

# Spark and most other readers skip names that begin with an underscore.
_PUBLISH_MARKER = "_PUBLISHED"


def read_publish_label(spark: SparkSession, path: str) -> str | None:
    """Return the label written by `publish_folder`, or None if the directory has no publish marker."""
    marker = HadoopPath(spark, f"{path}/{_PUBLISH_MARKER}")
    return marker.read_text() if marker.exists() else None


def publish_folder(
    spark: SparkSession, path: str, write: Callable[[str], object], label: str = ""
) -> None:
    """Call `write` on a sibling staging directory, then rename that directory to `path`.

    Previously published output is kept alongside as `_superseded.<name>.<random>`; cleanup is left to its owner.
    Raises `RequestError` if `path` contains any other data.
    """
    target = HadoopPath(spark, path)
    if target.exists() and target.names() and read_publish_label(spark, path) is None:
        raise RequestError(f"{path} holds other data. Publish to a new folder.")
    parent, _, name = target.absolute().rpartition("/")
    staging_path, backup_path = (
        f"{parent}/_{state}.{name}.{uuid4().hex}"
        for state in ("unfinished", "superseded")
    )
    try:
        write(staging_path)
        HadoopPath(spark, f"{staging_path}/{_PUBLISH_MARKER}").create_text(label)
        if target.exists():
            target.rename(backup_path)
        if not HadoopPath(spark, staging_path).rename(path):
            raise ConcurrentWriteError(f"Another job published {path} first.")
    finally:
        HadoopPath(spark, staging_path).remove()
