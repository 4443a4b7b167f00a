"""Compare automaton-based language model scores with a word-by-word reference interpolation formula."""

from __future__ import annotations

from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_as_dict, rows
from tests.llm.texts import in_order, edge_case_rows, read, split_words
from tests.usage import measured
from wardline.errors import RequestError
from wardline.llm.language_model import Smoothing, score_documents
from wardline.llm.queries import language_model_scores

END_TOKEN = " "


class ReferenceModel:
    def __init__(self, training_texts: list[str | None], order: int) -> None:
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in training_texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.grams[history[start:], word] += 1
                    self.contexts[history[start:]] += 1
        self.vocabulary = [word for history, word in self.grams if not history]

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history: tuple, word: str) -> float:
        context_count = self.contexts[history]
        if not history:
            return (self.grams[history, word] + 0.1) / (
                context_count + 0.1 * (len(self.vocabulary) + 1)
            )
        backoff = Smoothing.novelty * max(context_count, 1) ** Smoothing.growth
        return (
            self.grams[history, word] + backoff * self.probability(history[1:], word)
        ) / (context_count + backoff)

    def figures(self, text: str | None) -> tuple:
        events = self.events(text)
        n_in_vocab = sum(self.grams[(), word] > 0 for _, word in events)
        unigram_score = sum(log10(self.probability((), word)) for _, word in events)
        return (
            len(events),
            n_in_vocab,
            self.contexts[()],
            unigram_score,
            sum(log10(self.probability(*event)) for event in events),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(corpus, tiny_blocks, order):
    rng = Random(order)
    words = ["a", "A", "b", "c", "é", "É", "dd"]
    docs = [
        (n, " ".join(rng.choices([*words, f"w{n}"], k=rng.choice([1, 2, 9, 300]))))
        for n in range(60)
    ]
    docs += edge_case_rows()
    train_ids = {doc_id for doc_id, _ in docs if doc_id is not None and doc_id % 4}
    model = ReferenceModel(
        [text for doc_id, text in docs if doc_id in train_ids], order
    )
    expected = in_order(
        (doc_id, doc_id in train_ids, *model.figures(text)) for doc_id, text in docs
    )
    actual = rows(score_documents(corpus(docs), col("doc_id") % 4 != 0, order))
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    assert [row[-2:] for row in actual] == [
        pytest.approx(row[-2:], rel=1e-9) for row in expected
    ]


def test_reference_probabilities_sum_to_one_for_any_history():
    model = ReferenceModel(["a b a c", "a b b", ""], order=3)
    for history in [
        (),
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "b"),
        ("new", "new"),
    ]:
        assert sum(
            model.probability(history, word) for word in [*model.vocabulary, "new"]
        ) == pytest.approx(1)


def test_word_order_affects_held_out_scores(corpus):
    docs = [*enumerate(["the cat sat on a mat"] * 21), (21, "mat the on cat a sat")]
    scores_df = score_documents(corpus(docs), col("doc_id") < 20)
    unigram_scores = collect_as_dict(scores_df, "doc_id", "base_score")
    ngram_scores = collect_as_dict(scores_df, "doc_id", "score")
    assert unigram_scores[20] == pytest.approx(unigram_scores[21])
    assert ngram_scores[20] > unigram_scores[20] > ngram_scores[21]


def test_handles_empty_training_set_or_corpus_and_rejects_invalid_order(corpus):
    assert rows(score_documents(corpus([(1, "a b")]), train_on=False)) == [
        (1, False, 3, 0, 0, 0, 0)
    ]
    assert score_documents(corpus([])).isEmpty()
    with pytest.raises(RequestError):
        score_documents(corpus([]), order=0)


def test_sample_scores_match_reference_and_beat_unigram_baseline_on_held_out_text(
    spark, sample
):
    docs = read(sample, "documents")
    docs["held_out"] = [crc32(str(doc_id).encode()) % 10 == 0 for doc_id in docs.doc_id]
    model = ReferenceModel(docs.text[~docs.held_out], order=3)
    with measured(spark) as metrics:
        actual = rows(language_model_scores(spark, sample))
    assert actual == [
        pytest.approx((doc.doc_id, doc.held_out, *model.figures(doc.text)))
        for doc in docs.itertuples()
    ]
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0
    assert metrics["rows read"] == 2 * len(docs)
