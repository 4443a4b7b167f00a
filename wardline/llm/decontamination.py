"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

Items and documents are converted to templates (`slots`), whose sliding windows are joined on their hashes.
Windows that place an item at the same offset in a document form an alignment. An alignment is valid only
if its slot substitution is consistent: each item value always maps to the same document value, and
distinct names stay distinct. Verbatim matches skip this check.

A fixed-size Bloom filter drops nearly all windows of clean text before the join. It has no false
negatives, so a larger benchmark only lets more rows through.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardline.errors import RequestError
from wardline.llm.corpus import (
    document_key,
    empty_if_null,
    iter_chunks,
    configure_workers,
)
from wardline.llm.slots import SLOT_BITS, CanonicalTokens, SlotLexicon, SlotType
from wardline.llm.words import GOLDEN_RATIO_64
from wardline.operators.combine import join_lookup
from wardline.sources.scratch import materialize

_WINDOW_SCHEMA = (
    "n_words long, position long, hash long, verbatim boolean, words array<long>"
)

# The Bloom filter has 2 ** 20 cells of 64 bits. A hash's top bits select the cell, and the 6-bit fields
# at these shifts select the bits within it.
_CELL_BITS = 20
_BIT_SHIFTS = (26, 32, 38)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding that a document contains a benchmark item.

    Each window has `window` words. Matching windows must cover `min_words` of the item's words, or the
    fraction `min_share` if that is fewer. A window that is mostly slots must match verbatim; otherwise
    any two tables of numbers would match. Items shorter than a window are matched whole, and items with
    fewer than `shortest_item` words are skipped as too generic to indicate a leak.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.5
    shortest_item: int = 4
    lexicon: SlotLexicon = SlotLexicon()

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_item <= self.window:
            raise RequestError(
                "The shortest item must have between one word and a whole window."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and matching item of `benchmark` (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, the item's `matched_words` and `coverage`, `first_word` (where the
    match starts in the document) and `reparameterised` (whether any slot value differs).
    Words are split on whitespace and compared ignoring case and surrounding punctuation. Null and
    empty texts match nothing. Items with the same text are reported under their smallest id.
    """
    return (
        _match_benchmark_items(docs, benchmark, rules)
        .select("key.doc_id", "*")
        .drop("key")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage match (see `find_leaks`) per input row.

    Ties go to the longer match and then the higher `item_id`. Each row is evaluated on its own text,
    even if its id is null or duplicated. With an empty benchmark no row is contaminated.
    """
    best_match = F.max(
        struct("coverage", "matched_words", "item_id", "reparameterised")
    ).alias("best")
    per_document = (
        _match_benchmark_items(docs, benchmark, rules)
        .groupBy("key")
        .agg(count("*").alias("n_items"), best_match)
    )
    return (
        docs.select(document_key().alias("key"))
        .join(per_document, "key", "left")
        .select(
            "key.doc_id", isnotnull("best").alias("contaminated"), "n_items", "best.*"
        )
        .fillna(
            {
                "n_items": 0,
                "coverage": 0.0,
                "matched_words": 0,
                "reparameterised": False,
            }
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows of `docs` that contain no `benchmark` item, preserving all columns."""
    contaminated_keys = materialize(
        _match_benchmark_items(docs, benchmark, rules).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    configure_workers(docs.sparkSession)
    item_windows = materialize(_item_windows(benchmark, rules))
    widths = [
        row[0] for row in item_windows.select(size("item_words")).distinct().collect()
    ]
    texts = docs.select(
        document_key().alias("key"), empty_if_null("text").alias("text")
    )
    doc_windows = _extract_windows(
        texts, widths, rules.lexicon, _build_bloom_filter(item_windows)
    ).drop("n_words")
    slot_pairs = F.filter(
        arrays_zip("item_words", "words"),
        lambda pair: _slot_type(pair) != SlotType.NONE.value,
    )
    covered_positions = sequence(
        "item_position", col("item_position") + size("words") - 1
    )
    alignments = (
        join_lookup(doc_windows, item_windows, ["hash", "verbatim"], "inner")
        .groupBy(
            "key",
            "item",
            "item_length",
            "verbatim",
            col("position") - col("item_position"),
        )
        .agg(
            _collect_union(covered_positions).alias("covered"),
            _collect_union(slot_pairs).alias("slots"),
            F.min("position").alias("position"),
        )
        .where(col("verbatim") | _is_consistent_substitution(col("slots")))
    )
    has_changed_slot = ~col("verbatim") & exists(
        "slots", lambda pair: pair["item_words"] != pair["words"]
    )
    return (
        alignments.groupBy("key", "item", "item_length")
        .agg(
            size(_collect_union(col("covered"))).cast("long").alias("matched_words"),
            F.min("position").alias("first_word"),
            bool_or(has_changed_slot).alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_words") / col("item_length"))
        .where(
            (col("matched_words") >= rules.min_words)
            | (col("coverage") >= rules.min_share)
        )
        .select(
            "key",
            "item.item_id",
            "matched_words",
            "coverage",
            "first_word",
            "reparameterised",
        )
    )


def _item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    unique_items = benchmark.groupBy(empty_if_null("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = unique_items.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("key"), "text"
    )
    windows = _extract_windows(
        items, range(rules.shortest_item, rules.window + 1), rules.lexicon
    )
    n_non_slot_words = size(
        F.filter(
            "words", lambda value: value.bitwiseAND(SLOT_BITS) == SlotType.NONE.value
        )
    )
    return (
        windows.where(size("words") == least("n_words", lit(rules.window)))
        .where(col("verbatim") | (2 * n_non_slot_words >= size("words") - 1))
        .toDF("item", "item_length", "item_position", "hash", "verbatim", "item_words")
    )


def _extract_windows(
    texts: DataFrame,
    widths: Collection[int],
    lexicon: SlotLexicon,
    select_candidates: Callable[[np.ndarray], np.ndarray] = lambda hashes: np.arange(
        len(hashes)
    ),
) -> DataFrame:
    """Extract the literal and template windows chosen by `select_candidates`.

    The input has `key` and `text`. The output has `key` and the `_WINDOW_SCHEMA` columns.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            canonical = CanonicalTokens.of(chunk["text"], lexicon)
            for verbatim, tokens in (
                (True, canonical.literal),
                (False, canonical.template),
            ):
                hashes = np.zeros(len(tokens) + 1, np.uint64)
                for width in range(1, max(widths, default=0) + 1):
                    hashes = hashes[:-1] * GOLDEN_RATIO_64 + tokens[width - 1 :]
                    if width in widths:
                        yield _window_rows(
                            chunk["key"],
                            canonical,
                            hashes,
                            select_candidates(hashes),
                            width,
                            verbatim,
                        )

    return texts.mapInArrow(
        generate_windows,
        StructType([texts.schema["key"], *StructType.fromDDL(_WINDOW_SCHEMA)]),
    )


def _window_rows(
    keys: pa.Array,
    canonical: CanonicalTokens,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    verbatim: bool,
) -> pa.RecordBatch:
    rows = canonical.offsets.searchsorted(starts, "right") - 1
    within_text = starts + width <= canonical.offsets[rows + 1]
    rows = rows[within_text]
    starts = starts[within_text]
    values = canonical.values[starts[:, None] + np.arange(width)].ravel().view(np.int64)
    return pa.record_batch(
        {
            "key": keys.take(rows),
            "n_words": np.diff(canonical.offsets)[rows],
            "position": starts - canonical.offsets[rows],
            "hash": hashes[starts].view(np.int64),
            "verbatim": np.full(len(rows), verbatim),
            "words": pa.ListArray.from_arrays(np.arange(len(rows) + 1) * width, values),
        }
    )


def _build_bloom_filter(windows: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the indexes of hashes that may occur in `windows`. Always broadcasts 8 MB."""
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    populated_cells = (
        windows.groupBy(shiftrightunsigned("hash", 64 - _CELL_BITS))
        .agg(bit_or(bit_mask))
        .toArrow()
    )
    cells = np.zeros(2**_CELL_BITS, np.int64)
    cells[populated_cells[0].to_numpy()] = populated_cells[1].to_numpy()
    broadcast_cells = windows.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def select_candidates(hashes: np.ndarray) -> np.ndarray:
        cell_values = broadcast_cells.value[(hashes >> 64 - _CELL_BITS).view(np.int64)]
        candidates = np.flatnonzero(cell_values)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                cell_values[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

    return select_candidates


def _collect_union(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Here their size is bounded by one benchmark item's length."""
    return array_distinct(flatten(collect_set(arrays)))


def _slot_type(pair: Column) -> Column:
    return pair["item_words"].bitwiseAND(SLOT_BITS)


def _is_consistent_substitution(pairs: Column) -> Column:
    """Check whether distinct (item, document) slot value pairs could come from a single substitution."""

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    non_pronoun_pairs = F.filter(
        pairs, lambda pair: _slot_type(pair) != SlotType.PRONOUN.value
    )
    name_pairs = F.filter(pairs, lambda pair: _slot_type(pair) == SlotType.NAME.value)
    return all_distinct(non_pronoun_pairs["item_words"]) & all_distinct(
        name_pairs["words"]
    )
