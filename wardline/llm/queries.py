"""Jobs that run each operator on a directory of `documents`, `pages`, `conversations`, `labels` and `benchmark`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, size

from wardline.errors import ConfigurationError
from wardline.llm import quality
from wardline.llm.chat import format_conversations
from wardline.llm.corpus import read_table
from wardline.llm.decontamination import flag_contaminated
from wardline.llm.exact_dedup import find_exact_duplicates
from wardline.llm.extraction import extract_main_text
from wardline.llm.jaccard import JaccardJoin
from wardline.llm.language_model import score_documents
from wardline.llm.licenses import scan_licenses
from wardline.llm.line_dedup import dedup_lines
from wardline.llm.packing import pack_documents

TOKENIZER_FILENAME = "byte_bpe_50k.json"


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts, comments and other boilerplate."""
    return extract_main_text(
        read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect license names and notices in each document."""
    return scan_licenses(read_table(spark, input_dir, "documents"))


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(
        read_table(spark, input_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def chat_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format all conversations as ChatML segments, each with a loss mask flag."""
    return format_conversations(read_table(spark, input_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, input_dir, "documents"), tokenizer_file(tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of the corpus."""
    scores = score_documents(
        read_table(spark, input_dir, "documents"), train_on=_fold(10) != 0
    )
    return scores.select("doc_id", expr("not trained as held_out"), *scores.columns[2:])


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin.of(
        read_table(spark, input_dir, "documents"), width=3, threshold=0.9
    ).components()


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a classifier trained on 75% of the labels."""
    doc_stats = quality.compute_document_statistics(
        read_table(spark, input_dir, "documents")
    )
    model = quality.fit_quality(doc_stats, training_labels(spark, input_dir))
    held_out = _fold(4).eqNullSafe(2).alias("held_out")
    scored = doc_stats.select(
        "doc_id", held_out, model.probability("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines whose template is repeated across documents."""
    cleaned = dedup_lines(read_table(spark, input_dir, "documents"))
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training split of the quality labels; the rest are held out for evaluation."""
    return read_table(spark, folder, "labels").where(_fold(4) != 2)


def tokenizer_file(folder: str | None = None) -> Path:
    """Return the path of the tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}."
        )
    return Path(folder, TOKENIZER_FILENAME)


def _fold(num_folds: int) -> Column:
    """Assign a fold by hashing `doc_id`, so assignments are stable as the corpus grows."""
    return crc32(col("doc_id").cast("string")) % num_folds
