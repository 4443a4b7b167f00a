"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. All stages except the last preserve the document columns. See each stage's operator for
how it handles null or duplicate ids, null or empty text, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from wardline.llm.corpus import read_table
from wardline.llm.decontamination import drop_contaminated
from wardline.llm.jaccard import drop_near_duplicates
from wardline.llm.line_dedup import drop_recurring_lines
from wardline.llm.packing import pack_documents
from wardline.llm.quality import (
    drop_low_quality,
    fit_quality,
    compute_document_statistics,
)
from wardline.llm.queries import tokenizer_file, training_labels
from wardline.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs,
        fit_quality(compute_document_statistics(docs), training_labels(spark, sf_dir)),
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each recurring line template and drop documents left empty.

    Recomputes `n_chars` if the column is present.
    """
    cleaned = drop_recurring_lines(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, returning each piece with a checksum."""
    return pack_documents(docs, tokenizer_file()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
