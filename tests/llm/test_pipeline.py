"""End-to-end tests of the five-stage pipeline on a synthetic corpus with test cases for each stage."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_as_dict
from tests.llm.texts import edge_case_rows, random_text
from wardline.llm.corpus import read_table
from wardline.llm.queries import tokenizer_file
from wardline.llm.tokenizing import TOKEN_ID_DTYPE
from wardline.sources.scratch import materialize


@pytest.fixture
def folder_with(table, tmp_path):
    def write_inputs(documents, labels, benchmark) -> str:
        docs_df = table("doc_id long, text string", documents).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs_df.select(*reversed(docs_df.columns)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table("doc_id long, quality int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table("item_id long, text string", benchmark).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_filters_expected_content_and_remaining_docs_are_packed(
    spark, folder_with
):
    rng = Random(0)
    clean = {n: random_text(rng, rng.randint(80, 160)) for n in range(60)}
    benchmark_text = random_text(rng, 20)
    low_quality = {
        n: random_text(rng, 100).upper().replace(" ", "!! ") for n in range(100, 140)
    }
    with_footer = {n: f"{clean[n]}\nsent from phone number {n}" for n in range(20)}
    duplicates = {200: clean[30], 201: f"{clean[31]} indeed"}
    contaminated = {300: f"{random_text(rng, 90)} {benchmark_text}"}
    documents = clean | with_footer | low_quality | duplicates | contaminated
    input_dir = folder_with(
        documents.items(),
        [(n, int(n < 100)) for n in range(135)],
        [(1, benchmark_text)],
    )

    final_texts = clean | {0: with_footer[0]}
    expected = [
        clean | with_footer | duplicates | contaminated,
        final_texts | duplicates | contaminated,
        final_texts | contaminated,
        final_texts,
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    docs_df = input_df = read_table(spark, input_dir, "documents")
    for (_, stage), expected_texts in zip(filter_stages, expected, strict=True):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_as_dict(docs_df, "doc_id", "text") == expected_texts
        assert docs_df.where("n_chars != length(text)").isEmpty()

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    for piece in pack(spark, docs_df, input_dir).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == final_texts


@pytest.mark.parametrize(
    ("documents", "kept"), [([], 0), (edge_case_rows(), len(set(edge_case_rows())))]
)
def test_removes_only_duplicate_row_without_labels_or_benchmark(
    spark, folder_with, documents, kept
):
    assert (
        corpus_pipeline.run(spark, folder_with(documents, [], []))
        .where("start = 0")
        .count()
        == kept
    )
