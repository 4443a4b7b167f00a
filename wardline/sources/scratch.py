"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and gives the optimizer an accurate size for
deciding whether to broadcast it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardline.errors import ConfigurationError
from wardline.sources.files import HadoopPath

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_local_temp_dir_lock = Lock()


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under `spark.checkpoint.dir`, which only a local session may leave unset."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        with _local_temp_dir_lock:
            base_dir = _get_local_temp_dir().name
    return f"{base_dir.rstrip('/')}/wardline/{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `df` to scratch storage and read it back, using `spark` if provided."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created inside this block.

    DataFrames that depend on them must not be evaluated after the block exits.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            HadoopPath(spark, path).remove()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return the scratch directory for local mode, which is deleted when the process exits."""
    return TemporaryDirectory(prefix="wardline-", ignore_cleanup_errors=True)
