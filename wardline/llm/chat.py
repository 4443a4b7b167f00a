"""Format conversations for training with a declarative chat template, turn order validation and a loss mask.

The template defines a finite-state machine whose state is the previous turn's role. Finding the state
is therefore a one-row lag, which `Timeline` computes without collecting a whole conversation, and
formatting needs only built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    md5,
    posexplode,
    regexp_replace,
    struct,
    url_encode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.errors import RequestError
from wardline.llm.corpus import empty_if_null, configure_workers
from wardline.operators.timeline import Timeline

# The state before the first turn.
START_STATE = None

_NO_TURN = 2**63 - 1

_ROUND_TRIP_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
        "finished": pa.bool_(),
    }
)
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, the role, `role_end`, the text, `turn_end`, `separator`.

    `transitions` maps each state to the roles allowed next, and a conversation is finished if it ends in
    one of `final_states`. The loss covers the text of `trained_roles`, plus their `turn_end` if
    `train_on_end` is set. Text is escaped by inserting a backslash after the first character of each
    control string and after each backslash. This is reversible and prevents injection of turn delimiters.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    transitions: Mapping[str | None, Collection[str]]
    final_states: Collection[str]
    trained_roles: Collection[str]
    train_on_end: bool = False
    other_controls: Collection[str] = ()

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps_itself = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise RequestError(
                    f"The control string {control!r} cannot be told from escaped text."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.other_controls

    def escape(self, text: Column) -> Column:
        control_patterns = [
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the state machine has a transition from `state` on `role`."""
        matches = [
            state.eqNullSafe(source) & role.isin(list(roles))
            for source, roles in self.transitions.items()
        ]
        return array_contains(array(lit(False), *matches), True)

    def segments(self, role: Column, text: Column) -> Column:
        """Format a turn as an array of (`text`, `loss`) structs. The role is URL-encoded, a no-op for typical roles."""
        is_trained = role.isin(list(self.trained_roles))
        no_loss = lit(False)
        parts = [
            (
                concat(lit(self.turn_start), url_encode(role), lit(self.role_end)),
                no_loss,
            ),
            (self.escape(text), is_trained),
            (lit(self.turn_end), is_trained & lit(self.train_on_end)),
            (lit(self.separator), no_loss),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield each turn's role and text from formatted text, which may be chunked at arbitrary positions."""
        buffer = ""
        for chunk in chunks:
            *turns, buffer = (buffer + chunk).split(self.turn_end)
            for turn in turns:
                role, _, text = turn.partition(self.turn_start)[2].partition(
                    self.role_end
                )
                yield unquote_plus(role), self.unescape(text)


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    transitions={
        START_STATE: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant", "tool"],
    },
    final_states=["assistant"],
    trained_roles=["assistant"],
    other_controls=["<|endoftext|>"],
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as ordered segments that make up each conversation.

    A segment has `conv_id`, zero-based `turn_index` and `segment_index`, `role`, `text`, `loss`, and
    `allowed`, which indicates whether its turn is a valid transition. Invalid turns are still
    formatted, so that the caller can choose what to drop.

    A null role or text is treated as empty, and a null `turn` sorts last. Rows with a null `conv_id` form
    one conversation. Rows with the same `turn` are all kept, ordered by role and the MD5 of their text. Other
    columns are ignored. `turns` is read more than once, so materialize it first unless it is a plain scan.
    """
    normalized_turns = turns.select(
        col("conv_id").cast("long"),
        coalesce("turn", lit(_NO_TURN)).alias("turn"),
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
        md5(empty_if_null("text")).alias("tie"),
    )
    timeline = Timeline.of(normalized_turns, "conv_id", ["turn", "role", "tie"])
    role = col("role")
    return (
        timeline.previous("state", "role")
        .sum_before("turns_before", lit(1))
        .rows.select(
            "conv_id",
            coalesce("turns_before", lit(0)).alias("turn_index"),
            "role",
            template.allows(col("state.role"), role).alias("allowed"),
            posexplode(template.segments(role, col("text"))).alias(
                "segment_index", "segment"
            ),
        )
        .select(
            "conv_id", "turn_index", "segment_index", "role", "segment.*", "allowed"
        )
    )


def summarize_round_trip(
    segments: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse and summarize each formatted conversation, for verifying that formatting round-trips exactly.

    - `conv_id`, `n_turns`, and `turns_sha256` of each turn's role and text, both followed by a line feed
    - `loss_chars` and `loss_sha256` of the unescaped text included in the loss
    - `formatted_chars`
    - `in_order`: every transition was valid; `finished`: the conversation ended in a final state

    Hashing is order-dependent, so a single task streams each conversation, buffering one turn at a time.
    """
    configure_workers(segments.sparkSession)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _summarize_conversation(conv_id, group, template)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while summary_batch := list(islice(summaries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(summary_batch, _ROUND_TRIP_SCHEMA)

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn_index", "segment_index"
    )
    return sorted_segments.select("conv_id", "text", "loss", "allowed").mapInArrow(
        summarize_partition, from_arrow_schema(_ROUND_TRIP_SCHEMA)
    )


def _summarize_conversation(
    conv_id: int | None, segments: Iterable[dict], template: ChatTemplate
) -> dict:
    summary = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "in_order": True,
    }
    turns_hash, loss_hash = sha256(), sha256()

    def iter_texts() -> Iterator[str]:
        for segment in segments:
            summary["formatted_chars"] += len(segment["text"])
            summary["in_order"] &= segment["allowed"]
            if segment["loss"]:
                loss_text = template.unescape(segment["text"])
                summary["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
            yield segment["text"]

    for role, text in template.parse(iter_texts()):
        summary["n_turns"] += 1
        summary["finished"] = role in template.final_states
        turns_hash.update(f"{role}\n{text}\n".encode())
    return summary | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
