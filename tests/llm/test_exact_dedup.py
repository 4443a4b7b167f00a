"""Tests for exact deduplication against its SQL definition, including hash collisions."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import length, spark_partition_id

from tests.compare import assert_same_table, rows, sorted_rows
from tests.llm.texts import edge_case_rows, read
from tests.usage import measured
from wardline.llm.definitions import EXACT_DUPLICATES_SQL
from wardline.llm.exact_dedup import find_exact_duplicates, sha256
from wardline.llm.queries import exact_copies

VARIANTS = [
    (5, "ab c"),
    (4, "a\tb\nc"),
    (3, "a b\rc"),
    (None, "a b c"),
    (2, "Abc"),
    (1, "ab c"),
    (6, "abd"),
]


def run_reference_sql(documents):
    return (
        duckdb.connect()
        .register("documents", documents)
        .sql(EXACT_DUPLICATES_SQL)
        .to_arrow_table()
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(corpus):
    assert rows(find_exact_duplicates(corpus(VARIANTS)).drop("digest")) == [
        (1, 1, 1, True),
        (2, 2, 1, True),
        (3, 3, 4, True),
        (4, 3, 4, False),
        (5, 3, 4, False),
        (6, 6, 1, True),
        (None, 3, 4, False),
    ]


@pytest.mark.parametrize("digest", [sha256, lambda content: length(content) % 2])
@pytest.mark.parametrize("docs", [[], VARIANTS + edge_case_rows()])
def test_groups_by_content_despite_hash_collisions(corpus, digest, docs):
    expected = run_reference_sql(
        corpus(docs).select("doc_id", "text").toArrow()
    ).drop_columns("text_sha256")
    assert rows(
        find_exact_duplicates(corpus(docs), digest=digest, salts=2).drop("digest")
    ) == sorted_rows(expected)


def test_duplicate_text_is_shuffled_once_per_task(spark):
    docs = spark.range(0, 10_000, 1, 8).selectExpr(
        "id as doc_id", "'same' || space(int(id % 3)) as text"
    )
    with measured(spark) as metrics:
        duplicates_df = find_exact_duplicates(docs, salts=4)
    assert metrics["rows shuffled"] == 8 + 4
    assert rows(duplicates_df.select("keep_id", "group_size").distinct()) == [
        (2, 10_000)
    ]


def test_duplicates_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    duplicates_df = find_exact_duplicates(
        spark.range(10_000).selectExpr("id as doc_id", "'same' as text")
    )
    assert (
        max(
            count
            for _, count in duplicates_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 3_000
    )


def test_sample_matches_sql_definition(spark, sample):
    assert_same_table(
        exact_copies(spark, sample).toArrow(),
        run_reference_sql(read(sample, "documents")),
    )
