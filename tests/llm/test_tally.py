"""Compare word tokenization and corpus-wide counts with pure Python equivalents."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm.texts import in_order, edge_case_rows
from wardline.llm import corpus as corpus_module
from wardline.llm.corpus import iter_chunks, select_texts, to_utf8_bytes
from wardline.llm.tally import (
    BLOCK_BYTES_SETTING,
    FAN_OUT_SETTING,
    BlockedCorpus,
    DistributedCounter,
    totals,
)
from wardline.llm.words import WordSpans, segment_sums


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"A", b"\0", b" ", b"\n", "é".encode(), b"a" * 15])
        ).map(b"".join)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = WordSpans.of(texts, lower=True)
    expected = [word for text in texts for word in text.lower().split()]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_chunks_are_bounded_and_never_split_texts(monkeypatch):
    monkeypatch.setattr(corpus_module, "CHUNK_BYTES", 640)
    texts = ["", "x" * 5000, *[""] * 50]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert max(map(len, chunks)) == 10


@pytest.mark.parametrize("fan_out", [100, 7, 3])
def test_totals_match_corpus_wide_counts_for_any_fan_out(
    spark, corpus, configure, fan_out
):
    def count_words(block):
        return [
            np.unique(
                WordSpans.of(to_utf8_bytes(block["text"])).hashes(), return_counts=True
            )
        ]

    def sum_counts(block, replies):
        words = WordSpans.of(to_utf8_bytes(block["text"]))
        counts = totals(replies)[np.unique(words.hashes(), return_inverse=True)[1]]
        return pa.table(
            {"doc_id": block["doc_id"], "total": segment_sums(counts, words.counts)}
        )

    configure({BLOCK_BYTES_SETTING: 3000, FAN_OUT_SETTING: fan_out})
    rng = Random(0)
    docs = [
        (n, " ".join(str(int(rng.paretovariate(0.5))) for _ in range(40)))
        for n in range(100)
    ] + edge_case_rows()
    blocks = BlockedCorpus.of(select_texts(corpus(docs)))
    counter = DistributedCounter(blocks, count_words)
    counts = Counter(word for _, text in docs for word in (text or "").encode().split())
    expected = [
        (doc_id, sum(counts[word] for word in (text or "").encode().split()))
        for doc_id, text in docs
    ]
    assert rows(
        blocks.map_with(counter.replies(), sum_counts, "doc_id long, total long")
    ) == in_order(expected)
    assert tuple(spark.range(1).select(counter.census(0)).first()[0]) == (
        len(counts),
        counts.total(),
    )
