"""Helpers to read a feed as a stream and commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardline.schema import FEED_TABLES
from wardline.session import run_concurrently
from wardline.sources.scratch import materialize, scratch_scope
from wardline.sources.tables import empty
from wardline.sources.warehouse import DraftVersion, Version, Warehouse, raw_table_path


def read_feed(
    spark: SparkSession, input_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed's files as a stream using its declared schema."""
    reader = spark.readStream.schema(FEED_TABLES[feed].struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob matching a file or a directory.
    return reader.parquet(raw_table_path(input_dir, f"{{{feed}}}"))


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DraftVersion, DataFrame], object],
    interval: str | None = None,
    once_per: Sequence[str] = (),
) -> Version:
    """Call `process_batch(draft, df)` on each materialized micro-batch and return the latest version.

    If `once_per` is set, rows with equal values in those columns are duplicates, and only the first to
    arrive is processed. The batch id is committed atomically with the output of `process_batch`, so a
    batch that Spark replays after a restart is reprocessed only if it was never committed.
    """
    spark = warehouse.spark
    progress_key = f"stream {name}"
    seen_keys_table = f"{name}_deliveries"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if once_per:
            batch_df = _deduplicate_batch(
                batch_df, warehouse.current, seen_keys_table, once_per
            )
        with scratch_scope(spark):
            # Consume the batch even if it is already committed, because reading it advances the stream's state.
            materialized_df = materialize(batch_df, spark)
            if (
                progress_key in warehouse.current.progress
                and batch_id <= warehouse.current.progress[progress_key]
            ):
                return
            with warehouse.update() as draft:
                seen_key_writes = (
                    [
                        partial(
                            draft.append,
                            seen_keys_table,
                            materialized_df.select(*once_per),
                        )
                    ]
                    if once_per
                    else []
                )
                run_concurrently(
                    spark,
                    [partial(process_batch, draft, materialized_df), *seen_key_writes],
                )
                draft.progress[progress_key] = batch_id

    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if progress_key not in warehouse.current.progress:
        # No files have arrived yet, so commit an empty batch to create the tables.
        commit_batch(empty(spark, stream_df.schema), -1)
    return warehouse.current


def _deduplicate_batch(
    batch_df: DataFrame, snapshot: Version, seen_keys_table: str, key: Sequence[str]
) -> DataFrame:
    """Return the batch's distinct rows, excluding those whose key is already in `seen_keys_table`.

    Streaming `dropDuplicates` would send all duplicates of a row to one task and, without a watermark,
    keep every id in executor state indefinitely. Here, tasks deduplicate before the shuffle and ids are
    stored in files. Ids mostly increase, so filtering on the batch's minimum id skips most of those files.
    """
    if seen_keys_table not in snapshot:
        return batch_df.distinct()
    min_id = batch_df.agg(F.min(key[0])).first()[0]
    recent_keys = snapshot[seen_keys_table].where(col(key[0]) >= lit(min_id))
    return (
        batch_df.distinct()
        .join(recent_keys, list(key), "left_anti")
        .select(*batch_df.columns)
    )
