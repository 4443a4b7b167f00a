"""Test template-based line deduplication on handwritten cases and against a reference. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import create_map, expr, lit

from tests.compare import collect_as_dict, rows
from tests.llm.texts import in_order, edge_case_rows, random_text, read
from tests.usage import measured
from wardline.errors import RequestError
from wardline.llm.line_dedup import TemplateRules, dedup_lines, drop_recurring_lines
from wardline.llm.queries import deduplicated_lines


def reference_dedup(docs: list[tuple], rules: TemplateRules) -> list[tuple]:
    def parse_line(line: str) -> list[tuple]:
        words = re.findall(r"[^ \t-\r]+", line)
        masked = [None if re.search("[0-9]", word) else word for word in words]
        tokens = masked if any(masked) else words
        return [
            (len(tokens), *tokens[: rules.depth], position, token)
            for position, token in enumerate(tokens)
        ]

    def extract_template(line: str) -> tuple:
        tokens = parse_line(line)
        n_constants = rules.depth + ceil(
            round(rules.similarity * max(len(tokens) - rules.depth, 0), 6)
        )
        top_counts = sorted((support[token] for token in tokens), reverse=True)[
            :n_constants
        ]
        return tuple(token for token in tokens if support[token] >= top_counts[-1])

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    support = Counter(
        token for _, lines in doc_lines for line in lines for token in parse_line(line)
    )
    docs_by_template = defaultdict(set)
    for _, lines in doc_lines:
        for template in filter(None, map(extract_template, lines)):
            docs_by_template[template].add(tuple(lines))
    result = []
    for doc_id, lines in doc_lines:
        dropped_indices = [
            n
            for n, line in enumerate(lines)
            if len(docs_by_template[extract_template(line)]) >= rules.min_documents
        ]
        retained_lines = [
            line for n, line in enumerate(lines) if n not in dropped_indices
        ]
        result.append((doc_id, "\n".join(retained_lines), len(lines), dropped_indices))
    return in_order(result)


def generate_forum_posts(count: int) -> tuple[list[tuple[int, str]], dict[int, str]]:
    """Return posts with unique templated headers and footers, and the post bodies keyed by document ID."""
    rng = Random(0)
    bodies = {
        n: f"{random_text(rng, 8)}\n\n{random_text(rng, 8)}" for n in range(count)
    }
    header = "Posted by {} on 2020-01-{} in the {} forum"
    return [
        (
            n,
            f"{header.format(random_text(rng, 1), n, random_text(rng, 1))}\n{bodies[n]}\nPage {n}",
        )
        for n in bodies
    ], bodies


def test_removes_lines_when_template_reaches_min_documents(corpus):
    docs, bodies = generate_forum_posts(5)
    assert collect_as_dict(dedup_lines(corpus(docs)), "doc_id", "text") == bodies
    assert collect_as_dict(dedup_lines(corpus(docs[:4])), "doc_id", "text") == dict(
        docs[:4]
    )


def test_preserves_duplicate_docs_intra_doc_repeats_numeric_lines_and_shared_prefixes(
    corpus,
):
    rng = Random(0)
    docs = [(n, "the same text again") for n in range(10)] + [
        (10, "the chorus of a song\n" * 10)
    ]
    docs += [(n, f"{n} {n + 1} 3\nIt is {random_text(rng, 2)}") for n in range(20, 30)]
    assert collect_as_dict(dedup_lines(corpus(docs)), "doc_id", "text") == dict(docs)


@pytest.mark.parametrize(
    "rules", [TemplateRules(), TemplateRules(depth=1, similarity=0.4, min_documents=2)]
)
def test_dedup_matches_reference(corpus, tiny_blocks, rules):
    rng = Random(0)

    def generate_line() -> str:
        return " ".join(
            rng.choices(
                ["a", "b", "é", "7", "x9", "\r"],
                [9, 3, 1, 1, 1, 1],
                k=rng.randint(0, 7),
            )
        )

    docs = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for n in range(150)
    ] + edge_case_rows()
    assert rows(dedup_lines(corpus(docs), rules)) == reference_dedup(docs, rules)


def test_drop_recurring_lines_preserves_first_occurrence_extra_columns_and_already_blank_rows(
    corpus,
):
    docs, bodies = generate_forum_posts(6)
    extra_columns = {
        "seen": expr("timestamp '2020-01-01 10:00'"),
        "tags": create_map(lit("a"), lit(1)),
    }
    input_df = corpus([*docs, (7, "Page 99\n"), *edge_case_rows()]).withColumns(
        extra_columns
    )
    result_df = drop_recurring_lines(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert rows(result_df, "doc_id", "text") == in_order(
        [*(bodies | dict(docs[:1])).items(), *edge_case_rows()]
    )
    assert (
        result_df.drop("doc_id", "text").first()
        == input_df.drop("doc_id", "text").first()
    )


def test_handles_empty_corpus_and_rejects_invalid_rules(corpus):
    assert dedup_lines(corpus([])).isEmpty()
    with pytest.raises(RequestError):
        TemplateRules(min_documents=1)


def test_sample_matches_reference_with_single_scan_and_reused_exchange(spark, sample):
    docs = list(read(sample, "documents")[["doc_id", "text"]].itertuples(index=False))
    result_df = deduplicated_lines(spark, sample).drop("n_dropped")
    with measured(spark) as metrics:
        assert rows(result_df) == reference_dedup(docs, TemplateRules())
    assert metrics["rows read"] == len(docs)
    assert re.search(
        r"ReusedExchange \[key#\d+, line#",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
