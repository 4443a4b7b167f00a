"""Compare license scanning and the containment join with brute-force reference implementations."""

from __future__ import annotations

import re
from fractions import Fraction
from random import Random
from textwrap import fill

import pytest

from tests.compare import rows
from tests.llm.texts import in_order, edge_case_rows, random_text, read, split_words
from wardline.errors import RequestError
from wardline.llm.containment import containment_join
from wardline.llm.license_notices import NOTICES, PHRASES, Notice
from wardline.llm.licenses import find_notices, notice_table, scan_licenses
from wardline.llm.queries import document_licenses

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"


def reference_scan(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(split_words(text)))
    matches = {
        start: label
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_containment_join_matches_brute_force(table, threshold):
    rng = Random(0)
    blocks, templates = (
        [
            (n, rng.choices(range(25), range(25), k=rng.randint(0, max_length)))
            for n in range(count)
        ]
        for count, max_length in ((200, 30), (30, 14))
    )
    expected = [
        (block_id, template_id, len({*block_tokens} & {*template_tokens}))
        for block_id, block_tokens in blocks
        for template_id, template_tokens in templates
        if template_tokens
        and len({*block_tokens} & {*template_tokens})
        >= Fraction(threshold) * len({*template_tokens})
    ]
    input_dfs = (
        table("id int, tokens array<int>", records).selectExpr(f"id as {key}", "tokens")
        for key, records in (("block", blocks), ("template", templates))
    )
    assert (
        rows(containment_join(*input_dfs, float(threshold)).drop("containment"))
        == expected
    )


def test_phrase_scan_matches_reference_on_edge_cases(corpus):
    docs = [
        (1, "CC-BY and cc_by; the MIT\nLicense, GNU general public license"),
        (2, "submit license, apache licenses, MİT license, cc by, cc"),
        (907, "Apache License"),
        (None, "cc by"),
        (3, edge_case_rows()[4][1] + " mit license"),
        *edge_case_rows(),
    ]
    assert rows(scan_licenses(corpus(docs)), *BASE_COLUMNS) == in_order(
        reference_scan(*doc) for doc in docs
    )


def test_labels_every_line_wrapped_notice_embedded_in_text(corpus):
    rng = Random(0)
    docs = [
        (n, f"{random_text(rng, 9)}.\n{fill(notice.text, 30)}\n\nThe end")
        for n, notice in enumerate(NOTICES)
    ]
    actual = rows(scan_licenses(corpus(docs), phrases={}), "doc_id", "labels", "score")
    assert actual == [(n, notice.label, 1) for n, notice in enumerate(NOTICES)]


def test_notice_match_requires_80_percent_containment_in_one_block(spark, corpus):
    notices_df = notice_table(
        spark, [Notice("house", "house", "share this with any friend")]
    )
    docs_df = corpus(
        [
            (1, "First.\nShare this with any!"),
            (1, "share this with"),
            (None, "Share this with.\nAny friend"),
        ]
    )
    assert rows(find_notices(docs_df, notices_df)) == [(1, 1, "house", "house", 4, 0.8)]
    actual = rows(
        scan_licenses(docs_df, notices=notices_df), "doc_id", "labels", "score"
    )
    assert actual == [(1, "", 0), (1, "house", 0.8), (None, "", 0)]


def test_handles_empty_corpus_or_notices_and_rejects_invalid_threshold(spark, corpus):
    assert scan_licenses(corpus([])).isEmpty()
    assert rows(
        scan_licenses(corpus([(1, "CC BY")]), notices=notice_table(spark).limit(0)),
        "labels",
    ) == [("cc-by",)]
    with pytest.raises(RequestError):
        find_notices(corpus([]), threshold=0)


def test_sample_matches_reference_scan_and_notices_add_labels(spark, sample):
    docs = read(sample, "documents")
    result_df = document_licenses(spark, sample)
    assert rows(result_df, *BASE_COLUMNS) == [
        reference_scan(doc.doc_id, doc.text) for doc in docs.itertuples()
    ]
    for doc in result_df.toPandas().merge(docs).itertuples():
        notice_labels = {
            "All rights reserved.": "all-rights-reserved",
            "Licensed under CC BY-NC": "cc-by-nc",
        }
        expected = {
            *doc.base_labels.split(","),
            *(label for text, label in notice_labels.items() if text in doc.text),
        }
        assert doc.labels == ",".join(sorted(expected - {""}))
