"""Detect license names and notices in documents using built-in Spark functions.

Names are matched as exact phrases. Notices are matched by an exact containment join between text blocks
and templates, which tolerates rewrapping, reordering, insertions and a few missing words.

A word is a run of ASCII letters, digits and non-ASCII characters, compared in lowercase. A block is
a paragraph that ends at a blank line or at a line break after ".", "!" or "?". Other line breaks
are treated as line wrapping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardline.llm.containment import containment_join
from wardline.llm.corpus import document_key, empty_if_null
from wardline.llm.license_notices import NOTICES, PHRASES, Notice

THRESHOLD = 0.8

_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: DataFrame | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Match `phrases` (lowercase phrase to label) and `notices`, returning one row per input row.

    - `doc_id`, `n_words`
    - `n_base`, `first_word`, `last_word`: the number of phrase matches and the zero-based word positions
      where the first and last match start; the positions are null if there is no match
    - `base_labels` (phrases only), `labels` (phrases and notices): distinct, sorted and comma-separated
    - `score`: 1 if a phrase matches, otherwise the highest notice containment, or 0 if nothing matches

    Null or empty text has no words and empty labels. Each row is matched on its own text, even if its
    id is null or duplicated. Within each block and family, the notice with the highest containment
    determines the label, with ties going to the longest notice.
    """
    best_match = F.max(struct("containment", "overlap", "label")).alias("best")
    notice_matches = (
        _match_notices(docs, notices, threshold)
        .groupBy("key", "block", "family")
        .agg(best_match)
        .groupBy("key")
        .agg(
            collect_set("best.label").alias("declared"),
            F.max("best.containment").alias("containment"),
        )
    )
    phrase_labels = col("places.label")
    return (
        _find_phrase_positions(docs, phrases)
        .join(notice_matches, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            size("places").cast("long").alias("n_base"),
            array_min("places.start").cast("long").alias("first_word"),
            array_max("places.start").cast("long").alias("last_word"),
            _listed(phrase_labels).alias("base_labels"),
            _listed(concat(phrase_labels, coalesce("declared", array()))).alias(
                "labels"
            ),
            when(size("places") > 0, 1.0)
            .otherwise(coalesce("containment", lit(0.0)))
            .alias("score"),
        )
    )


def find_notices(
    docs: DataFrame, notices: DataFrame | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per block and notice whose containment is at least `threshold`.

    Containment is the fraction of the notice's distinct words found in the block. `notices` has the
    columns of `Notice` and defaults to `NOTICES`. The output columns are `doc_id`, `block` (zero-based
    index), `label`, `family`, `overlap` and `containment`.
    """
    return (
        _match_notices(docs, notices, threshold).select("key.doc_id", "*").drop("key")
    )


def notice_table(spark: SparkSession, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Build a DataFrame of notices from literals, avoiding the Python worker that a list of rows would need."""
    rows = spark.range(1, numPartitions=1).select(
        explode(lit([list(notice) for notice in notices])).alias("row")
    )
    return rows.select(
        *(col("row")[index].alias(name) for index, name in enumerate(Notice._fields))
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _listed(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _match_notices(
    docs: DataFrame, notices: DataFrame | None, threshold: float
) -> DataFrame:
    notices = notice_table(docs.sparkSession) if notices is None else notices
    template = struct("label", "family", xxhash64("text").alias("wording"))
    templates = notices.select(
        template.alias("template"),
        _extract_words(empty_if_null("text")).alias("tokens"),
    )
    blocks = (
        docs.select(document_key().alias("key"), empty_if_null("text").alias("text"))
        .select(
            "key", posexplode(split("text", _BLOCK_END_PATTERN)).alias("number", "text")
        )
        .select(
            struct("key", "number").alias("block"),
            _extract_words(col("text")).alias("tokens"),
        )
    )
    matches = containment_join(blocks, templates, threshold)
    block_index = col("block.number").alias("block")
    return matches.select(
        "block.key",
        block_index,
        "template.label",
        "template.family",
        "overlap",
        "containment",
    )


def _find_phrase_positions(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Return each row's `key`, `n_words` and `places`, an array of (`start`, `label`) phrase matches."""
    first_words = [phrase.split()[0] for phrase in phrases]

    def match_phrases_at(start: Column) -> Column:
        matches = [
            when(
                F.slice("words", start + 1, len(phrase.split())) == lit(phrase.split()),
                struct(start.alias("start"), lit(label).alias("label")),
            )
            for phrase, label in phrases.items()
        ]
        return array(*matches).cast("array<struct<start: int, label: string>>")

    starts = array_compact(
        transform("words", lambda word, index: when(word.isin(first_words), index))
    )
    return docs.select(
        document_key().alias("key"),
        _extract_words(empty_if_null("text")).alias("words"),
    ).select(
        "key",
        size("words").cast("long").alias("n_words"),
        array_compact(flatten(transform(starts, match_phrases_at))).alias("places"),
    )
