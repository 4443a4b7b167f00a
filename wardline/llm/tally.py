"""Count high-cardinality keys across the corpus and return the totals to the texts that contain them.

One row per n-gram would require three shuffles, each many times the size of the corpus. Instead, the
corpus is hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and sends
them, sorted and compressed, to the nodes that own their ranges. A node is a Spark group about the size
of a block; it sums the counts it receives and replies with only the totals. No key is dropped, and
there are no hot keys, because a block sends each key once.

Each block's fan-out is capped to avoid many small messages. A larger corpus takes additional hops,
each of which sums counts by key and narrows the key range, as in a tree aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardline.llm.corpus import CHUNK_BYTES, ROW_BYTES, document_key, configure_workers
from wardline.llm.words import lengths_to_offsets

# Session config keys: bytes of text per block, and the maximum fan-out of a block or node.
BLOCK_BYTES_SETTING = "spark.wardline.llm.blockBytes"
FAN_OUT_SETTING = "spark.wardline.llm.maxFanOut"
MAX_FAN_OUT = 4096

_ROUTING_FIELDS = [("kind", pa.int32()), ("node", pa.int64()), ("sender", pa.int64())]
_MESSAGE_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("keys", pa.binary()), ("counts", pa.binary())]
)
_REPLY_SCHEMA = pa.schema([*_ROUTING_FIELDS, ("totals", pa.binary())])

# Maps a block to one (ascending uint64 hashes, counts) pair for each kind of key.
KeyCounter = Callable[[pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus partitioned into blocks, with added `key` (see `document_key`) and `block` id columns.

    A row's block is a hash of its id and text, so task retries are deterministic and duplicate texts
    are spread across blocks. All uses of the blocks within one query reuse the same shuffle.
    """

    rows: DataFrame
    count: int
    n_bytes: int

    @staticmethod
    def of(docs: DataFrame) -> BlockedCorpus:
        """Assign `docs` to blocks, eagerly computing its size. Requires `doc_id` and a non-null `text`."""
        configure_workers(docs.sparkSession)
        n_bytes = docs.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
        num_blocks = ceil(
            n_bytes
            / int(docs.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(CHUNK_BYTES)))
        )
        return BlockedCorpus(
            docs.withColumn("key", document_key()).withColumn(
                "block", _block_id(num_blocks)
            ),
            num_blocks,
            n_bytes,
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the `block` id for each row's document `key`."""
        return df.withColumn("block", _block_id(self.count))

    def hash_mask(self, extra_bits: int) -> np.uint64:
        """Return a mask of the leading hash bits needed for fewer than one key in `2 ** extra_bits` to collide.

        Masked-out bits add no shuffle cost. A small corpus gets as many bits as a 1 GB corpus.
        """
        bits = min(64, max(30, self.n_bytes.bit_length()) + extra_bits - 1)
        return np.uint64(2**64 - 2 ** (64 - bits))

    def map(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        return _group_by(self.rows, "block").applyInArrow(
            lambda block: func(block), schema
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the corpus with `other_df` on `block` and apply `func` to each pair of groups."""
        cogrouped = _group_by(self.rows, "block").cogroup(_group_by(other_df, "block"))
        return cogrouped.applyInArrow(lambda block, rows: func(block, rows), schema)


class DistributedCounter:
    """Sums the per-block key counts from `count_keys` across all `blocks`."""

    def __init__(self, blocks: BlockedCorpus, count_keys: KeyCounter) -> None:
        max_fan_out = int(
            blocks.rows.sparkSession.conf.get(FAN_OUT_SETTING, str(MAX_FAN_OUT))
        )
        num_hops = next(
            num_hops for num_hops in count(1) if max_fan_out**num_hops >= blocks.count
        )
        fan_out = next(
            fan_out for fan_out in count(1) if fan_out**num_hops >= blocks.count
        )
        self._hops = [
            blocks.map(
                partial(_build_count_requests, count_keys, fan_out),
                from_arrow_schema(_MESSAGE_SCHEMA),
            )
        ]
        for hop in range(1, num_hops):
            self._hops.append(
                _apply_per_node(
                    self._hops[-1],
                    partial(_forward_counts, fan_out, hop),
                    _MESSAGE_SCHEMA,
                )
            )

    def replies(self) -> DataFrame:
        """Return reply rows for `BlockedCorpus.map_with`. Use `totals` to decode the counts for a block's keys."""
        *intermediate_hops, final_hop = self._hops
        replies = _apply_per_node(final_hop, _build_replies, _REPLY_SCHEMA)
        for messages in reversed(intermediate_hops):
            cogrouped = _group_by(messages, "kind", "node").cogroup(
                _group_by(replies, "kind", "node")
            )
            replies = cogrouped.applyInArrow(
                lambda requests, answers: _build_replies(requests, answers),
                from_arrow_schema(_REPLY_SCHEMA),
            )
        return replies.withColumnRenamed("node", "block")

    def census(self, kind: int) -> Column:
        """Return a scalar subquery for one `kind`: a struct of `n_keys` (keys with non-zero counts) and their `total`."""

        def summarise_node(messages: pa.Table) -> pa.Table:
            # A Spark filter would be pushed down below the shuffle, preventing exchange reuse with `replies`.
            sums = (
                _aggregate_counts(messages).sums
                if messages["kind"][0].as_py() == kind
                else np.zeros(0, np.int64)
            )
            return pa.table({"n_keys": [np.count_nonzero(sums)], "total": [sums.sum()]})

        per_node = _apply_per_node(
            self._hops[-1],
            summarise_node,
            pa.schema({"n_keys": pa.int64(), "total": pa.int64()}),
        )
        return per_node.agg(
            struct(F.sum("n_keys").alias("n_keys"), F.sum("total").alias("total"))
        ).scalar()


def totals(replies: pa.Table, kind: int = 0) -> np.ndarray:
    """Decode the corpus-wide counts for a block's keys of one `kind`, in the order the keys were sent."""
    payloads = (
        replies.filter(pc.equal(replies["kind"], kind))
        .sort_by("sender")["totals"]
        .to_pylist()
    )
    return np.concatenate(
        [np.zeros(0, np.uint64), *map(_decompress_uint64, payloads)]
    ).view(np.int64)


@dataclass(frozen=True)
class _AggregatedCounts:
    """A node's distinct `keys` and their `sums`. `places` holds each message's indices into `keys`."""

    keys: np.ndarray
    sums: np.ndarray
    places: list[np.ndarray]


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("key"), lit(num_blocks))


def _group_by(df: DataFrame, *keys: str) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when cogrouping with a DataFrame derived from `df`.
    return df.toDF(*df.columns).groupBy(*keys)


def _apply_per_node(
    messages: DataFrame, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    return _group_by(messages, "kind", "node").applyInArrow(
        lambda rows: func(rows), from_arrow_schema(schema)
    )


def _build_count_requests(
    count_keys: KeyCounter, fan_out: int, block: pa.Table
) -> pa.Table:
    sender = block["block"][0].as_py()
    counts_by_kind = enumerate(count_keys(block))
    return pa.concat_tables(
        _route_counts(kind, sender, keys, counts, fan_out, 0)
        for kind, (keys, counts) in counts_by_kind
    )


def _forward_counts(fan_out: int, hop: int, messages: pa.Table) -> pa.Table:
    aggregated = _aggregate_counts(messages)
    return _route_counts(
        messages["kind"][0].as_py(),
        messages["node"][0].as_py(),
        aggregated.keys,
        aggregated.sums,
        fan_out,
        hop,
    )


def _route_counts(
    kind: int, sender: int, keys: np.ndarray, counts: np.ndarray, fan_out: int, hop: int
) -> pa.Table:
    """Route counts by key range. In base `fan_out`, hop i replaces digit i of `sender` with the key's leading digit i."""
    key_ranges = ((keys >> 32) * fan_out ** (hop + 1) >> 32).view(np.int64)
    range_starts = np.flatnonzero(np.diff(key_ranges, prepend=-1))
    place_value = fan_out**hop
    nodes = (
        sender
        + (key_ranges[range_starts] % fan_out - sender // place_value % fan_out)
        * place_value
    )
    parts = [slice(*bounds) for bounds in pairwise([*range_starts, len(keys)])]
    packed_deltas = [
        _compress_uint64(np.diff(keys[part], prepend=np.uint64(0))) for part in parts
    ]
    packed_counts = [_compress_uint64(counts[part]) for part in parts]
    return pa.table(
        [
            [kind] * len(parts),
            nodes,
            [sender] * len(parts),
            packed_deltas,
            packed_counts,
        ],
        schema=_MESSAGE_SCHEMA,
    )


def _build_replies(messages: pa.Table, answers: pa.Table | None = None) -> pa.Table:
    """Build each sender's reply from this node's sums, or from the next hop's `answers` if the sums were forwarded."""
    aggregated = _aggregate_counts(messages)
    sums = (
        aggregated.sums
        if answers is None
        else totals(answers, messages["kind"][0].as_py())
    )
    packed = [_compress_uint64(sums[indices]) for indices in aggregated.places]
    return pa.table(
        [messages["kind"], messages["sender"], messages["node"], packed],
        schema=_REPLY_SCHEMA,
    )


def _aggregate_counts(messages: pa.Table) -> _AggregatedCounts:
    message_keys = [
        np.cumsum(_decompress_uint64(deltas)) for deltas in messages["keys"].to_pylist()
    ]
    keys, indices = np.unique(np.concatenate(message_keys), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(
        sums,
        indices,
        np.concatenate(
            [_decompress_uint64(part) for part in messages["counts"].to_pylist()]
        ).view(np.int64),
    )
    return _AggregatedCounts(
        keys,
        sums,
        np.split(
            indices, lengths_to_offsets([len(part) for part in message_keys])[1:-1]
        ),
    )


def _compress_uint64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, first grouping their bytes by position (byte shuffle) for a better ratio."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_uint64(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view(np.uint64)
    )
