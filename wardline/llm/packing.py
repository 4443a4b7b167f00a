"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece's cost has a linear and a quadratic term in its
length. Pieces are assigned longest first, each to the lowest-cost sequence with enough free capacity.

Each task packs its own documents, one bounded pool at a time. This avoids a shuffle and adds less
than one sequence of padding per pool.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import ceil
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.errors import RequestError
from wardline.llm.corpus import iter_chunks, configure_workers, select_texts
from wardline.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, shared_encoder

# A pool is flushed when it reaches either the token limit or the document limit.
POOL_TOKENS = 4 * 2**20
_POOL_DOCUMENTS = 2**16

_INTEGER_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64())
    | {"cost": pa.float64(), "token_ids": pa.binary()}
)


@dataclass(frozen=True)
class AttentionCost:
    """Training cost of one piece. For a transformer of width d, the ratio of `linear` to `quadratic` is 6d to 1."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def __call__(self, length: int) -> float:
        return self.linear * length + self.quadratic * length**2


class Placement(NamedTuple):
    """Assignment of `length` tokens from position `start` in `document` to position `offset` in `sequence`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 1024,
    end_id: int = 0,
    cost: AttentionCost = AttentionCost(),
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and assign each token to exactly one sequence of up to `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document, its `doc_tokens`,
    `sequence_id`, `offset` within the sequence, `cost`, and `token_ids` as little-endian 32-bit values.

    Null or empty text produces only the end token. Every row is packed, including duplicates and rows with
    a null id. Sequence ids are unique but not consecutive, and depend only on how rows are partitioned.
    `tokenizer_file` is read on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise RequestError("A sequence must hold at least one token.")
    configure_workers(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for pool in _iter_pools(
            batches, shared_encoder(tokenizer_bc.value), end_id, pool_tokens
        ):
            placements = balance(
                [document.n_tokens for document in pool], capacity, cost
            )
            yield _pieces(
                pool, placements, (pool[0].partition << 32) + n_sequences, cost
            )
            n_sequences += 1 + max(placement.sequence for placement in placements)

    # Sort so that a retried task builds the same pools even if its input comes from a shuffle.
    ordered = (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", spark_partition_id())
    )
    return ordered.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence: `sequence_id`, `doc_ids`, `lengths`, `cost`, padded `token_ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    tokens = aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        tokens,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("cost").alias("cost"))
        .select("sequence_id", "pieces.doc_id", "pieces.length", "cost", padded)
        .toDF("sequence_id", "doc_ids", "lengths", "cost", "token_ids")
    )


def balance(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[Placement]:
    """Pack documents of the given lengths into the minimum number of sequences, breaking ties by lowest index.

    Documents longer than `capacity` are split. A piece that fits in no sequence is split to fill the
    one with the most free capacity, and the remainder is requeued.
    """
    queue = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapify(queue)
    # Pieces are processed longest first, so a sequence that fits the current piece also fits any later one.
    eligible = []
    pending = [
        (-capacity, 0.0, sequence) for sequence in range(ceil(sum(lengths) / capacity))
    ]
    placements = []
    while queue:
        neg_length, document, start = heappop(queue)
        while pending and (pending[0][0] <= neg_length or not eligible):
            neg_free_capacity, total_cost, sequence = heappop(pending)
            heappush(eligible, (total_cost, sequence, -neg_free_capacity))
        total_cost, sequence, free_capacity = heappop(eligible)
        length = min(-neg_length, free_capacity)
        placements.append(
            Placement(document, start, length, sequence, capacity - free_capacity)
        )
        if length < free_capacity:
            heappush(
                pending, (length - free_capacity, total_cost + cost(length), sequence)
            )
        if length < -neg_length:
            heappush(queue, (neg_length + length, document, start + length))
    return placements


class _Document(NamedTuple):
    partition: int
    doc_id: int | None
    ids: bytes

    @property
    def n_tokens(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize


def _iter_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[list[_Document]]:
    end_token = end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    pool, n_tokens = [], 0
    for chunk in iter_chunks(batches):
        columns = (
            chunk["partition"].to_pylist(),
            chunk["doc_id"].to_pylist(),
            encoder.encode(chunk["text"]),
        )
        for partition, doc_id, ids in zip(*columns, strict=True):
            pool.append(_Document(partition, doc_id, ids + end_token))
            n_tokens += pool[-1].n_tokens
            if n_tokens >= pool_tokens or len(pool) == _POOL_DOCUMENTS:
                yield pool
                pool, n_tokens = [], 0
    if pool:
        yield pool


def _pieces(
    pool: list[_Document],
    placements: list[Placement],
    first_id: int,
    cost: AttentionCost,
) -> pa.RecordBatch:
    rows = []
    for index, start, length, sequence, offset in sorted(
        placements, key=lambda piece: (piece.sequence, piece.offset)
    ):
        document = pool[index]
        ids = document.ids[
            start * TOKEN_ID_DTYPE.itemsize : (start + length) * TOKEN_ID_DTYPE.itemsize
        ]
        rows.append(
            (
                document.doc_id,
                start,
                length,
                document.n_tokens,
                first_id + sequence,
                offset,
                cost(length),
                ids,
            )
        )
    return pa.record_batch(list(zip(*rows, strict=True)), schema=_PIECES_SCHEMA)
