"""Tests for Python worker configuration and chunking of text batches."""

from __future__ import annotations

import pyarrow as pa

from tests.compare import rows
from wardline.llm.corpus import CHUNK_BYTES, iter_chunks, configure_workers


def test_workers_use_system_allocator_to_release_memory(spark):
    def get_allocator(_):
        yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    configure_workers(spark)
    assert rows(
        spark.range(1, numPartitions=1).mapInArrow(get_allocator, "name string")
    ) == [("system",)]


def test_preserves_existing_worker_environment_settings(spark, monkeypatch):
    monkeypatch.setitem(
        spark.sparkContext.environment, "TOKENIZERS_PARALLELISM", "true"
    )
    configure_workers(spark)
    assert spark.sparkContext.environment["TOKENIZERS_PARALLELISM"] == "true"


def test_chunking_preserves_order_without_splitting_texts():
    texts = ["", "a", "b" * 2 * CHUNK_BYTES, "c", ""]
    batch = pa.record_batch({"text": texts})
    assert [
        chunk["text"].to_pylist() for chunk in iter_chunks([batch.slice(0, 0), batch])
    ] == [texts[:3], texts[3:]]
