"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings affect performance and memory usage, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when no shuffle partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Treat bucketed files as sorted so that bucketed joins also skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # The default, INT96, has no min/max statistics for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The open stays stream keeps one change record per stay in its state, which may not fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each micro-batch needs more than the default 100 codegen cache entries to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`, overridden by `settings`. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("wardline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle.

    Returns results in input order. If an action fails, the others finish before its exception is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
