"""Remove boilerplate lines whose template recurs across documents, such as "Posted by ann on day 12".

Lines are parsed with a fixed-depth tree, as in He, Zhu, Zheng and Lyu, "Drain: an online log
parsing approach with fixed depth tree" (ICWS 2017). Tokens containing a digit are first masked as
wildcards. Each line is then routed to a leaf by its token count and leading tokens.

Drain merges a leaf's lines sequentially, which is order-dependent and requires them on one machine.
This implementation uses token support instead: the number of lines in the leaf with the same token at
the same position. A line keeps its highest-support tokens and the rest become wildcards. Support is
computed by a `DistributedCounter`, so even very large leaves are never collected.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, size, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.errors import RequestError
from wardline.llm.corpus import empty_if_null, select_texts, to_utf8_bytes
from wardline.llm.tally import BlockedCorpus, DistributedCounter, totals
from wardline.llm.words import (
    WordSpans,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from wardline.operators.combine import join_lookup

_WILDCARD_HASH = np.uint64(1)
_IS_DIGIT = bytes(byte in b"0123456789" for byte in range(256))

# A hash collision merges two tokens' support counts, which can only affect which tokens become wildcards.
_SPARE_BITS = 15

_LINES_SCHEMA = "key struct<doc_id: long, text_hash: long>, line int, template long"
_CLEANED_SCHEMA = "doc_id long, text string, n_lines long, dropped_lines array<int>"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for grouping lines into templates and dropping recurring ones.

    A template keeps a line's first `depth` tokens and at least a `similarity` fraction of the rest,
    including ties in support. It is recurring if it appears in at least `min_documents` distinct texts.
    Exact duplicates count once, since document deduplication is handled by a separate operator.
    `keep_first` keeps the first occurrence in the document with the smallest id, so no template is
    removed from the corpus entirely.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    keep_first: bool = False

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 <= self.similarity <= 1 or self.min_documents < 2:
            raise RequestError(
                "Templates need a depth from 1, a similarity from 0 to 1, and two documents or more."
            )


def dedup_lines(docs: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """Return `doc_id`, the cleaned `text`, the original `n_lines` and `dropped_lines` for each input row.

    Lines are split on line feeds and numbered from 0; tokens are split on ASCII whitespace. Blank lines
    are kept, and all-numeric lines require an exact match. Null or empty text counts as one blank
    line. Duplicate rows get the same result, and null ids sort first.
    """
    return _clean_documents(select_texts(docs), rules)


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(keep_first=True)
) -> DataFrame:
    """Clean `text` as in `dedup_lines`, preserving all other columns and dropping rows that become blank."""
    original = struct("*").withField("text", when(col("text").isNotNull(), ""))
    df = docs.select(
        col("doc_id").cast("long"),
        empty_if_null("text").alias("text"),
        original.alias("original"),
    )
    cleaned = _clean_documents(df, rules).where(
        (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    )
    text = when(col("original.text").isNotNull(), col("text"))
    return cleaned.select(col("original").withField("text", text).alias("row")).select(
        "row.*"
    )


def _clean_documents(df: DataFrame, rules: TemplateRules) -> DataFrame:
    """Remove recurring lines and return the `_CLEANED_SCHEMA` columns followed by any extra columns of `df`."""
    blocks = BlockedCorpus.of(df)
    mask = blocks.hash_mask(_SPARE_BITS)
    counter = DistributedCounter(blocks, partial(_count_tokens, rules, mask))
    # The aggregation and the join reuse this shuffle, which avoids parsing the text for each of them.
    lines = blocks.map_with(
        counter.replies(), partial(_assign_templates, rules, mask), _LINES_SCHEMA
    ).repartition("key")
    recurring = (
        lines.groupBy("template")
        .agg(
            count_distinct("key.text_hash").alias("texts"),
            F.min(struct("key", "line")).alias("first"),
        )
        .where(col("texts") >= rules.min_documents)
    )
    matches = join_lookup(lines, recurring, "template", "inner")
    marks = matches.select(
        "key", "line", (struct("key", "line") == col("first")).alias("is_first")
    )
    schema = StructType(
        [*StructType.fromDDL(_CLEANED_SCHEMA), *df.drop("doc_id", "text").schema]
    )
    return blocks.map_with(
        blocks.locate(marks), partial(_rewrite, rules, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class _Lines:
    """A block's non-blank lines, with row indices (`rows`), line numbers (`numbers`) and token counts (`lengths`).

    `tokens` holds a hash of each token's leaf, position and value.
    """

    rows: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @staticmethod
    def of(block: pa.Table, depth: int) -> _Lines:
        words = WordSpans.of(to_utf8_bytes(block["text"]))
        line_starts = (
            np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
        )
        token_offsets = words.starts.searchsorted(line_starts)
        lines = np.flatnonzero(np.diff(token_offsets))
        token_offsets, lengths = token_offsets[lines], np.diff(token_offsets)[lines]
        rows = words.text_starts.searchsorted(line_starts[lines], "right") - 1

        hashes = _mask_numbers(words, lengths)
        leaves = lengths.astype(np.uint64)
        for level in range(depth):
            leaves = combine_hashes(
                leaves, hashes[token_offsets + np.minimum(level, lengths - 1)]
            )
        tokens = combine_hashes(
            np.repeat(leaves, lengths) + concat_ranges(0, lengths).view(np.uint64),
            hashes,
        )
        return _Lines(
            rows,
            lines - line_starts.searchsorted(words.text_starts)[rows],
            lengths,
            tokens,
        )


def _mask_numbers(words: WordSpans, line_lengths: np.ndarray) -> np.ndarray:
    digit_offsets = np.flatnonzero(np.frombuffer(words.data.translate(_IS_DIGIT), bool))
    has_digit = np.zeros(len(words.starts), bool)
    has_digit[words.starts.searchsorted(digit_offsets, "right") - 1] = True
    has_words = segment_sums(has_digit, line_lengths) < line_lengths
    return np.where(
        has_digit & np.repeat(has_words, line_lengths), _WILDCARD_HASH, words.hashes()
    )


def _count_tokens(
    rules: TemplateRules, mask: np.uint64, block: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [np.unique(_Lines.of(block, rules.depth).tokens & mask, return_counts=True)]


def _assign_templates(
    rules: TemplateRules, mask: np.uint64, block: pa.Table, replies: pa.Table
) -> pa.Table:
    lines = _Lines.of(block, rules.depth)
    _, inverse = np.unique(lines.tokens & mask, return_inverse=True)
    supports = np.minimum(totals(replies), 2**32 - 1)[inverse]
    suffix_lengths = np.maximum(lines.lengths - rules.depth, 0)
    max_wildcards = suffix_lengths - np.ceil(
        np.round(rules.similarity * suffix_lengths, 6)
    ).astype(np.int64)
    sorted_supports = np.sort(segment_ids(lines.lengths) << 32 | supports).astype(
        np.uint32
    )
    min_support = sorted_supports[
        lengths_to_offsets(lines.lengths)[:-1] + max_wildcards
    ]
    constants = lines.tokens * (supports >= np.repeat(min_support, lines.lengths))
    keys = (
        block["key"]
        .cast(pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}))
        .take(lines.rows)
    )
    templates = segment_sums(constants, lines.lengths).view(np.int64)
    return pa.table(
        {"key": keys, "line": lines.numbers.astype(np.int32), "template": templates}
    )


def _rewrite(
    rules: TemplateRules, schema: pa.Schema, block: pa.Table, marks: pa.Table
) -> pa.Table:
    dropped_by_key = defaultdict(set)
    for mark in marks.to_pylist():
        if not (rules.keep_first and mark["is_first"]):
            dropped_by_key[tuple(mark["key"].values())].add(mark["line"])
    texts, n_lines, dropped_lines = [], [], []
    for key, text in zip(
        block["key"].to_pylist(), to_utf8_bytes(block["text"]), strict=True
    ):
        lines, dropped = text.split(b"\n"), dropped_by_key[tuple(key.values())]
        texts.append(
            b"\n".join(
                line
                for line_number, line in enumerate(lines)
                if line_number not in dropped
            )
        )
        n_lines.append(len(lines))
        dropped_lines.append(sorted(dropped))
    cleaned = {
        "text": pa.array(texts).view(pa.string()),
        "n_lines": n_lines,
        "dropped_lines": dropped_lines,
    }
    return pa.table(
        [cleaned[name] if name in cleaned else block[name] for name in schema.names],
        schema=schema,
    )
