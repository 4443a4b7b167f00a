"""Tests for detecting benchmark items, verbatim or with substituted values. All questions are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.compare import collect_as_dict, rows
from tests.llm.texts import in_order, edge_case_rows, random_text, read
from wardline.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from wardline.llm.queries import contaminated_documents

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market every morning and {3} walks {4} {5} further than that with {6} dog. "
    "How many {7} do {8} and {9} walk in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bob", "two", "miles", "his", "miles", "Ann", "Bob"
)


@pytest.fixture
def benchmark(table):
    return lambda records: table("item_id long, text string", records)


def test_matches_only_consistent_substitutions(corpus, benchmark):
    variants = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper().replace(" ", " \n "),
        BENCHMARK_ITEM.lower().replace(".", " |"),
        QUESTION_TEMPLATE.format(
            "Émile", "$4.5", "km", "Zoe", 17, "km", "her", "km", "Émile", "Zoe"
        ),
        QUESTION_TEMPLATE.format(
            "Bob", 1, "yard", "Ann", 1, "yard", "her", "yards", "Bob", "Ann"
        ),
        QUESTION_TEMPLATE.format(
            "Cy", 4, "km", "Zoe", 17, "km", "her", "km", "Max", "Zoe"
        ),
        QUESTION_TEMPLATE.format(
            "Cy", 4, "km", "Cy", 17, "km", "her", "km", "Cy", "Cy"
        ),
        QUESTION_TEMPLATE.format(
            "Cy", 4, "km", "Zoe", 17, "hours", "her", "km", "Cy", "Zoe"
        ),
        QUESTION_TEMPLATE.format(
            "nobody",
            "many",
            "dogs",
            "someone",
            "few",
            "cats",
            "a",
            "birds",
            "cats",
            "dogs",
        ),
    ]
    rng = Random(0)
    docs = corpus(
        (n, f"{random_text(rng, 5)} {text} {random_text(rng, 30)}")
        for n, text in enumerate(variants)
    )
    leaks = find_leaks(docs, benchmark([(7, BENCHMARK_ITEM), (8, BENCHMARK_ITEM)]))
    assert rows(leaks) == [
        (n, 7, len(BENCHMARK_ITEM.split()), 1, 5, n >= 3) for n in range(5)
    ]


def test_partial_match_requires_thirteen_words_or_half_of_item(corpus, benchmark):
    long, short, tiny, trivial = (
        random_text(Random(size), size).split() for size in (60, 18, 5, 3)
    )
    excerpts = [
        long[9:22],
        long[:8] + ["other"] * 3 + long[9:17],
        short[:9],
        ["so", *tiny],
    ]
    excerpts += [long[9:21], long[:12] * 5, short[:8], tiny[:4], trivial]
    items = benchmark(enumerate(map(" ".join, (long, short, tiny, trivial))))
    leaks = find_leaks(corpus(enumerate(map(" ".join, excerpts))), items)
    assert rows(leaks, "doc_id", "item_id", "matched_words") == [
        (0, 0, 13),
        (1, 0, 16),
        (2, 1, 9),
        (3, 2, 5),
    ]


def test_numeric_items_require_exact_match_and_windows_do_not_span_documents(
    corpus, benchmark
):
    numbers = " ".join(map(str, range(20)))
    words = random_text(Random(0), 14).split()
    docs = [
        (1, numbers),
        (2, numbers[::-1]),
        (3, " ".join(words[:7])),
        (4, " ".join(words[7:])),
    ]
    single_partition_df = corpus(docs).repartition(1).sortWithinPartitions("doc_id")
    assert rows(
        find_leaks(
            single_partition_df, benchmark([(1, numbers), (2, " ".join(words))])
        ),
        "doc_id",
    ) == [(1,)]


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(corpus, benchmark):
    contaminated = [
        (907, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, f"{edge_case_rows()[4][1]} {BENCHMARK_ITEM}"),
    ]
    docs = corpus(edge_case_rows() + contaminated)
    items = benchmark([(None, BENCHMARK_ITEM), (1, None), (2, ""), (2, "?")])
    expected = [
        (doc_id, (doc_id, text) in contaminated)
        for doc_id, text in edge_case_rows() + contaminated
    ]
    assert rows(flag_contaminated(docs, items), "doc_id", "contaminated") == in_order(
        expected
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "text") == in_order(edge_case_rows())


def test_handles_empty_corpus_or_benchmark(corpus, benchmark):
    assert flag_contaminated(corpus([]), benchmark([(1, BENCHMARK_ITEM)])).isEmpty()
    assert rows(flag_contaminated(corpus([(1, BENCHMARK_ITEM)]), benchmark([]))) == [
        (1, False, 0, 0, 0, None, False)
    ]


def test_sample_matches_brute_force_substring_search(spark, sample):
    items = [" ".join(text.split()) for text in read(sample, "benchmark").text]
    texts = {
        doc.doc_id: " ".join(doc.text.split())
        for doc in read(sample, "documents").itertuples()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_as_dict(contaminated_documents(spark, sample), "doc_id", "contaminated")
        == expected
    )
