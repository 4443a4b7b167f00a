"""Score documents with an n-gram language model represented as a weighted backoff automaton.

The representation follows Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical
language models" (ACL 2003). States are contexts seen in training, arcs are n-grams seen in training,
and failure arcs back off to the context that is one word shorter.

The model is not pruned, so it is never materialized on a single machine. A `DistributedCounter` gives
each block of documents the global counts of its n-grams, which are enough to build exactly the part
of the automaton reachable from that block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardline.errors import RequestError
from wardline.llm.corpus import empty_if_null, to_utf8_bytes
from wardline.llm.tally import BlockedCorpus, DistributedCounter, totals
from wardline.llm.words import WordSpans, combine_hashes, concat_ranges, segment_sums

_SCORES_SCHEMA = """
    doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double
"""

_ROOT_STATE = 0
_END_HASH = 1

# Unigrams use full 64-bit hashes. Fewer than one in 2 ** 19 higher-order n-grams has a hash collision.
_SPARE_BITS = 19

# Number of tokens scored by each lane of the vectorized traversal.
_LANE = 128


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation with additive smoothing at the unigram level.

    P(w | h) = t * c(h w) / c(h) + (1 - t) * P(w | h without its first word), where the interpolation
    weight is t = c(h) / (c(h) + novelty * c(h) ** growth). This is the Witten-Bell weight, with the
    number of distinct successors estimated by Heaps' law. P(w) = (c(w) + added) / (N + added * (V + 1)),
    where the 1 accounts for all out-of-vocabulary words.
    """

    added: float = 0.1
    novelty: float = 6.0
    growth: float = 0.8

    def of_words(
        self, counts: np.ndarray, n_tokens: int, vocab_size: int
    ) -> np.ndarray:
        return (counts + self.added) / (n_tokens + self.added * (vocab_size + 1))

    def trust(self, counts: np.ndarray) -> np.ndarray:
        return counts / (counts + self.novelty * np.maximum(counts, 1) ** self.growth)


def score_documents(
    docs: DataFrame,
    train_on: Column | bool = True,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train an n-gram model of the given `order` on rows where `train_on` is true, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so null or empty
    text has one token. Duplicate rows and rows with a null id count in training like any other.
    Returns one row per input row:

    - `doc_id`, `trained`: the id and whether the row was used for training (false if `train_on` is null)
    - `n_tokens`, `n_known`: the total and in-vocabulary token counts
    - `train_tokens`: the total number of training tokens
    - `base_score`, `score`: the log10 probability under the unigram model and the full model

    If there are no training rows, every token is out of vocabulary and both scores are 0.
    """
    if order < 1:
        raise RequestError("The order of a language model must be at least 1.")
    trained = coalesce(lit(train_on), lit(False)).alias("trained")
    blocks = BlockedCorpus.of(
        docs.select(
            col("doc_id").cast("long"), empty_if_null("text").alias("text"), trained
        )
    )
    mask = blocks.hash_mask(_SPARE_BITS)
    counter = DistributedCounter(blocks, partial(_count_ngrams, order, mask))
    replies = counter.replies().withColumn("words", counter.census(kind=0))
    return blocks.map_with(
        replies, partial(_score_block, order, mask, smoothing), _SCORES_SCHEMA
    )


@dataclass(frozen=True)
class _Ngrams:
    """A block's distinct n-grams of one order: their sorted `hashes` and a lookup by end position."""

    hashes: np.ndarray
    ends: np.ndarray
    ending_at: np.ndarray

    def an_end_of_each(self) -> np.ndarray:
        positions = np.empty(len(self.hashes), np.int32)
        positions[self.ending_at[self.ends]] = self.ends
        return positions


def _hash_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's token hashes and the token count of each document."""
    words = WordSpans.of(to_utf8_bytes(block["text"]), lower=True)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), words.counts + 1


def _iter_ngrams(
    tokens: np.ndarray, lengths: np.ndarray, order: int, mask: np.uint64
) -> Iterator[_Ngrams]:
    """Yield the n-grams of each order, lowest first. The preceding end token acts as a document's start token."""
    positions = concat_ranges(0, lengths)
    hashes = tokens
    for size in range(1, order + 1):
        if size > 1:
            hashes = combine_hashes(np.roll(hashes, 1), tokens) & mask
        ends = np.flatnonzero(positions >= size - 2).astype(np.int32)
        ending_at = np.zeros(len(tokens), np.int32)
        unique_hashes, ending_at[ends] = np.unique(hashes[ends], return_inverse=True)
        yield _Ngrams(unique_hashes, ends, ending_at)


def _count_ngrams(
    order: int, mask: np.uint64, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count n-grams in training rows. Others are emitted with count 0 so the block still receives their totals."""
    tokens, lengths = _hash_tokens(block)
    trained = np.repeat(block["trained"].to_numpy(), lengths)
    for grams in _iter_ngrams(tokens, lengths, order, mask):
        yield grams.hashes, np.bincount(
            grams.ending_at[grams.ends[trained[grams.ends]]],
            minlength=len(grams.hashes),
        )


def _score_block(
    order: int,
    mask: np.uint64,
    smoothing: Smoothing,
    block: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    tokens, lengths = _hash_tokens(block)
    grams = list(_iter_ngrams(tokens, lengths, order, mask))
    counts = [totals(replies, kind) for kind in range(order)]
    vocab_stats = replies["words"][0].as_py()
    unigram_probs = smoothing.of_words(
        counts[0], vocab_stats["total"], vocab_stats["n_keys"]
    )
    labels = grams[0].ending_at
    automaton = _build_automaton(grams, counts, unigram_probs, smoothing)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": lengths,
            "n_known": segment_sums(counts[0][labels] > 0, lengths),
            "train_tokens": np.full(len(block), vocab_stats["total"]),
            "base_score": segment_sums(np.log10(unigram_probs)[labels], lengths),
            "score": segment_sums(automaton.read(labels), lengths),
        }
    )


@dataclass(frozen=True)
class _Automaton:
    """Backoff automaton with arcs keyed by `source_state << 32 | label`. The root has an arc for every label."""

    memory: int
    arcs: pd.Index
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until an arc matches the label, then take it. Return the next states and weights."""
        arcs = self.arcs.get_indexer(states << 32 | labels)
        weights = np.zeros(len(states))
        lanes = np.flatnonzero(arcs < 0)
        backoff_states = states[lanes]
        while len(lanes):
            weights[lanes] += self.failure_weights[backoff_states]
            backoff_states = self.failure_targets[backoff_states]
            arcs[lanes] = matches = self.arcs.get_indexer(
                backoff_states << 32 | labels[lanes]
            )
            lanes = lanes[matches < 0]
            backoff_states = backoff_states[matches < 0]
        return self.targets[arcs], weights + self.weights[arcs]

    def read(self, labels: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability from a left-to-right traversal of the concatenated documents.

        The input is split into lanes that advance together, so each step is one vectorized operation.
        A state depends only on the last `memory` tokens, so starting a lane that many tokens early
        reproduces the final state of the previous lane.
        """
        starts = np.arange(0, len(labels), _LANE)
        states = np.full(len(starts), _ROOT_STATE)
        weights = np.empty((len(starts), self.memory + _LANE))
        for step in range(self.memory + _LANE):
            states, weights[:, step] = self.step(
                states, labels.take(starts + step - self.memory, mode="wrap")
            )
        return weights[:, self.memory :].ravel()[: len(labels)]


def _build_automaton(
    grams: list[_Ngrams],
    counts: list[np.ndarray],
    unigram_probs: np.ndarray,
    smoothing: Smoothing,
) -> _Automaton:
    """Build the states and their outgoing arcs, one context length at a time."""
    labels = grams[0].ending_at
    end_label = labels[-1]
    arcs = [np.arange(len(unigram_probs))]
    weights = [np.log10(unigram_probs)]
    targets = []
    failure_weights = [np.zeros(1)]
    failure_targets = [np.full(1, _ROOT_STATE)]
    # For each n-gram of the current order, track its frequency, probability, suffix state and whether it is an arc.
    freqs, probs = counts[0], unigram_probs
    is_arc = np.ones(len(freqs), bool)
    suffix_state = np.full(len(freqs), _ROOT_STATE)
    for contexts, next_grams, next_freqs in zip(
        grams, grams[1:], counts[1:], strict=False
    ):
        state = np.where(
            freqs > 0,
            _total_length(failure_targets) + np.arange(len(freqs)),
            _ROOT_STATE,
        )
        interp_weight = smoothing.trust(freqs)
        targets.append(state[is_arc])
        failure_weights.append(np.log10(1 - interp_weight))
        failure_targets.append(suffix_state)

        end = next_grams.an_end_of_each()
        context = contexts.ending_at[end - 1]
        suffix = contexts.ending_at[end]
        occurrence_weight = (interp_weight / np.maximum(freqs, 1))[context]
        # Cap each n-gram's count at those of its context and suffix so the model stays valid if hashes collide.
        freqs = np.minimum(next_freqs, np.minimum(freqs[context], freqs[suffix]))
        probs = occurrence_weight * freqs + (1 - interp_weight)[context] * probs[suffix]
        is_arc, suffix_state = freqs > 0, state[suffix]
        arcs.append((state[context] << 32 | labels[end])[is_arc])
        weights.append(np.log10(probs[is_arc]))
    targets.append(suffix_state[is_arc])

    all_arcs = np.concatenate(arcs)
    all_targets = np.concatenate(targets)
    # Reset the context at document boundaries: every end-token arc leads to the end token's unigram state.
    all_targets[all_arcs.astype(np.int32) == end_label] = all_targets[end_label]
    failures = np.concatenate(failure_weights), np.concatenate(failure_targets)
    return _Automaton(
        len(grams) - 1,
        pd.Index(all_arcs),
        np.concatenate(weights),
        all_targets,
        *failures,
    )


def _total_length(arrays: Iterable[np.ndarray]) -> int:
    return sum(map(len, arrays))
