"""Test that sequence packing preserves every token, fills sequences and balances attention cost."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import rows
from tests.llm.texts import edge_case_rows, random_text, read
from wardline.errors import RequestError
from wardline.llm.packing import (
    AttentionCost,
    assemble_sequences,
    balance,
    pack_documents,
)
from wardline.llm.queries import packed_pieces, tokenizer_file
from wardline.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, shared_encoder

COST = AttentionCost(quadratic=0.05)
FRAGMENTS = [*"  \n\t.,'s1é😀  　\x1c\x85", "'ll", "word", "The", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(ids_of, texts):
    encoded = shared_encoder(tokenizer_file().read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert list(map(unpacked, encoded)) == list(map(ids_of, texts))


def test_falls_back_to_full_text_encoding_for_other_tokenizer_configs():
    tokenizer_path = tokenizer_file().with_name("word_bpe_49k.json")
    text = "Two  Words, and more.\n"
    (encoded,) = Encoder(tokenizer_path.read_text(encoding="utf-8")).encode(
        pa.array([text])
    )
    assert (
        unpacked(encoded)
        == Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70)))
def test_assigns_pieces_longest_first_to_lowest_cost_sequence_with_capacity(lengths):
    sequence_lengths = [0] * ceil(sum(lengths) / 32)
    sequence_costs = Counter()
    queue = [
        (min(32, size - offset), index, offset)
        for index, size in enumerate(lengths)
        for offset in range(0, size, 32)
    ]
    for placement in balance(lengths, 32, COST):
        queue.sort(key=lambda piece: (-piece[0], piece))
        length, doc_index, start = queue.pop(0)
        fit_length = min(length, 32 - min(sequence_lengths))
        target_index = min(
            (i for i, size in enumerate(sequence_lengths) if size + fit_length <= 32),
            key=sequence_costs.__getitem__,
        )
        assert placement == (
            doc_index,
            start,
            fit_length,
            target_index,
            sequence_lengths[target_index],
        )
        sequence_lengths[target_index] += fit_length
        sequence_costs[target_index] += COST(fit_length)
        queue += [(length - fit_length, doc_index, start + fit_length)] * (
            fit_length < length
        )
    assert not queue


def test_long_and_short_documents_are_mixed():
    assert [
        placement.sequence for placement in balance([4, 4, 2, 2, 2, 2], 8, COST)
    ] == [0, 1, 0, 1, 0, 1]


def test_packs_each_token_once_into_contiguous_padded_sequences_with_edge_cases(
    corpus, ids_of
):
    rng = Random(0)
    docs = [
        (n, random_text(rng, rng.randint(0, 30))) for n in range(100)
    ] + edge_case_rows()
    pieces_df = pack_documents(
        corpus(docs), tokenizer_file(), capacity=64, end_id=7, pool_tokens=500
    )
    token_counts = Counter()
    sequences = defaultdict(list)
    for piece in pieces_df.orderBy("offset").collect():
        ids = unpacked(piece.token_ids)
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        sequences[piece.sequence_id] += ids
        token_counts.update(
            (piece.doc_id, *token) for token in enumerate(ids, piece.start)
        )
    assert token_counts == Counter(
        (doc_id, *token)
        for doc_id, text in docs
        for token in enumerate([*ids_of(text), 7])
    )
    assembled = {
        row.sequence_id: unpacked(row.token_ids)
        for row in assemble_sequences(pieces_df, 64, 9).collect()
    }
    assert assembled == {
        sequence_id: ids + [9] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_packing_is_independent_of_row_order_within_partition(corpus):
    docs_df = corpus((n, "word " * (n % 9)) for n in range(50)).repartition(1)
    asc_df, desc_df = (
        docs_df.sortWithinPartitions("doc_id", ascending=ascending).limit(50)
        for ascending in (True, False)
    )
    assert rows(pack_documents(asc_df, tokenizer_file(), 16)) == rows(
        pack_documents(desc_df, tokenizer_file(), 16)
    )


def test_handles_empty_corpus_and_rejects_invalid_capacity(corpus):
    assert pack_documents(corpus([]), tokenizer_file()).isEmpty()
    with pytest.raises(RequestError):
        pack_documents(corpus([]), tokenizer_file(), capacity=0)


def test_sample_has_correct_checksums_and_minimal_padding(spark, sample, ids_of):
    tokens_by_doc = {
        doc.doc_id: np.array([*ids_of(doc.text), 0], TOKEN_ID_DTYPE)
        for doc in read(sample, "documents").itertuples()
    }
    pieces = packed_pieces(spark, sample).toPandas()
    for piece in pieces.itertuples():
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            crc32(tokens[piece.start : piece.start + piece.length]),
            len(tokens),
        )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024
    assert sequence_lengths.mean() > 1020
