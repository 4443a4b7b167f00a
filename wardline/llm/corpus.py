"""Helpers for reading a corpus and passing it to Python workers."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Approximate text size per chunk, which bounds worker memory regardless of Spark's batch size.
CHUNK_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so that long runs of empty texts are also chunked.
ROW_BYTES = 64

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_WORKER_ENVIRONMENT = {
    # Arrow's default allocator retains freed memory in every idle worker, and NumPy cannot reuse it.
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    # A task has one core, but a tokenizer would start a thread for every core on the machine.
    "TOKENIZERS_PARALLELISM": "false",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def empty_if_null(column: str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))


def document_key() -> Column:
    """Build a join key from the id and text hash, to distinguish texts with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(empty_if_null("text")).alias("text_hash"),
    )


def configure_workers(spark: SparkSession) -> None:
    """Limit Python worker resource usage: small batches, one thread, and no retention of freed memory.

    An existing batch size limit and `spark.executorEnv` settings are not overridden.

    The driver's path to this package is also added to the workers' PYTHONPATH. That is enough for a
    local session or a shared install. Otherwise, ship the package with `--py-files`.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    environment.update(_WORKER_ENVIRONMENT | environment)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty chunks of about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        _, chunk_starts = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // CHUNK_BYTES, return_index=True
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
