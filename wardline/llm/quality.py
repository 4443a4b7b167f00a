"""A language-agnostic quality classifier that uses text statistics instead of a vocabulary.

Random Fourier features (Rahimi and Recht, "Random features for large-scale kernel machines", NIPS
2007) approximate Gaussian kernel ridge regression as a fixed-size linear problem. Each partition
accumulates its own normal equations, so all labelled rows are used and only small matrices leave the
executors. Isotonic regression on out-of-fold scores then calibrates the scores into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    spark_partition_id,
    stddev_pop,
    xxhash64,
)

from wardline.llm.corpus import (
    empty_if_null,
    iter_chunks,
    configure_workers,
    select_texts,
    to_utf8_bytes,
)
from wardline.llm.words import WordSpans, combine_hashes
from wardline.sources.scratch import materialize

# Minimum predicted probability of good quality required to keep a document.
THRESHOLD = 0.7

# Byte classes. The fraction of a text's bytes in each class is one statistic.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_STATISTICS = (
    "words",
    "mean_length",
    "length_spread",
    "short_words",
    "distinct",
    "top_word",
    "stutter",
    "echo",
)
STATISTICS = (*_BYTE_CLASSES, *_WORD_STATISTICS)
_IN_CLASS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

_NUM_FOLDS = 4
_ROWS_PER_SUM = 50_000

# Ridge scores are clipped to this range and rounded, which bounds the size of the calibration input.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_DIGITS = 3


@dataclass(frozen=True)
class FourierFeatures:
    """An intercept plus random Fourier features that approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @staticmethod
    def draw(
        mean: np.ndarray, stddev: np.ndarray, count: int, bandwidth: float, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(mean), count)) / (
            bandwidth * stddev[:, None]
        )
        return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        samples = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        features = np.ones((len(samples), 1 + len(self.phases)))
        projection = np.matmul(
            samples - self.centre, self.frequencies, out=features[:, 1:]
        )
        projection += self.phases
        np.cos(projection, out=projection)
        projection *= np.sqrt(2 / len(self.phases))
        return features


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over `features`, with an isotonic calibration curve from `scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column | str) -> Column:
        """Return the calibrated probability of label 1 for a `text_statistics` column."""

        @arrow_udf("double")
        def predict_probability(samples: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(samples) @ self.weights,
                    self.scores,
                    self.probabilities,
                )
            )

        return predict_probability(statistics)


def text_statistics(text: Column) -> Column:
    """Compute the `STATISTICS` of a non-null text column as an array. An empty text yields all zeros."""

    @arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            [
                row
                for chunk in chunks
                for row in _compute_text_statistics(to_utf8_bytes(chunk["text"]))
            ],
            pa.list_(pa.float32()),
        )

    return compute_statistics(text)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize the `doc_id` and `statistics` of each input row. Null text is treated as empty."""
    configure_workers(docs.sparkSession)
    return materialize(
        select_texts(docs).select(
            "doc_id", text_statistics(col("text")).alias("statistics")
        )
    )


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a binary `quality` classifier on `compute_document_statistics` output joined to `labels` on `doc_id`.

    Scores depend only on text statistics. Null labels and null ids are ignored, and multiple labels
    for one id are averaged. If all labels agree, the model always predicts that label; with no
    labels, it always predicts 1 and accepts every text. `bandwidth` is in standard deviations.
    """
    features = FourierFeatures.draw(
        *_fit_scaler(doc_stats), n_features, bandwidth, seed
    )
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    # Duplicates have identical statistics and land in the same fold, which prevents leakage across folds.
    fold = pmod(xxhash64("statistics"), lit(_NUM_FOLDS)).alias("fold")
    examples = materialize(
        doc_stats.join(mean_labels, "doc_id").select("statistics", "label", fold)
    )
    num_partitions = ceil(examples.count() / _ROWS_PER_SUM)
    if not num_partitions:
        return QualityModel(features, np.zeros(n_features + 1), np.zeros(1), np.ones(1))
    fold_equations = _normal_equations(
        examples.coalesce(num_partitions), features, isqrt(num_partitions)
    )
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.stack(
        [_solve_ridge(total_equations - held_out, ridge) for held_out in fold_equations]
    )
    calibration = fit_isotonic(
        _out_of_fold_scores(examples, features, out_of_fold_weights)
        .orderBy("score")
        .collect()
    )
    return QualityModel(features, _solve_ridge(total_equations, ridge), *calibration)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` that score at least `threshold`. Preserves all columns and needs no shuffle."""
    configure_workers(docs.sparkSession)
    return docs.where(
        model.probability(text_statistics(empty_if_null("text"))) >= threshold
    )


def fit_isotonic(
    points: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return isotonic regression knots for (x, mean y, weight) points sorted by x, using pool adjacent violators."""
    pools = []
    for x_max, mean, weight in points:
        x_min = x_max
        while pools and pools[-1][2] >= mean:
            x_min, _, prev_mean, prev_weight = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight += prev_weight
        pools.append((x_min, x_max, mean, weight))
    knots = {x: mean for x_min, x_max, mean, _ in pools for x in (x_min, x_max)}
    return np.array(list(knots)), np.array(list(knots.values()))


def _compute_text_statistics(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Yield each text's statistics, taking the log of sizes and square root of ratios to spread out small values."""
    words = WordSpans.of(texts, lower=True)
    word_hashes = words.hashes()
    bigram_hashes = combine_hashes(word_hashes[:-1], word_hashes[1:])
    for text, start, end in zip(
        texts, words.offsets[:-1], words.offsets[1:], strict=True
    ):
        byte_ratios = (
            _IN_CLASS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1)
        )
        word_stats = np.zeros(len(_WORD_STATISTICS))
        if end > start:
            word_stats = _compute_word_statistics(
                words.lengths[start:end],
                word_hashes[start:end],
                bigram_hashes[start : end - 1],
            )
        yield np.concatenate([np.sqrt(byte_ratios), word_stats], dtype=np.float32)


def _compute_word_statistics(
    lengths: np.ndarray, hashes: np.ndarray, bigram_hashes: np.ndarray
) -> np.ndarray:
    _, occurrences = np.unique(hashes, return_counts=True)
    short_words = np.count_nonzero(lengths <= 3)
    adjacent_repeats = np.count_nonzero(hashes[1:] == hashes[:-1])
    duplicate_bigrams = np.count_nonzero(np.diff(np.sort(bigram_hashes)) == 0)
    counts = np.array(
        [
            short_words,
            len(occurrences),
            occurrences.max() - 1,
            adjacent_repeats,
            duplicate_bigrams,
        ]
    )
    return np.concatenate(
        [
            np.log1p([len(hashes), lengths.mean(), lengths.std()]),
            np.sqrt(counts / len(hashes)),
        ]
    )


def _fit_scaler(doc_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return corpus-wide means and standard deviations, flooring the latter so no near-constant statistic dominates."""
    stat_cols = [col("statistics")[index] for index in range(len(STATISTICS))]
    row = doc_stats.agg(
        array(*map(avg, stat_cols)), array(*map(stddev_pop, stat_cols))
    ).first()
    mean, stddev = np.nan_to_num(np.array(row, float))
    return mean, np.maximum(stddev, 0.05)


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, num_groups: int
) -> np.ndarray:
    """Tree-aggregate each fold's augmented matrix [Z'Z | Z'y]: per partition, per partition group, then globally."""
    shape = (_NUM_FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += (fold_rows.T @ fold_rows)[:-1]
        yield pa.record_batch({"sums": [sums.ravel()]})

    total = (
        examples.mapInArrow(aggregate_partition, "sums array<double>")
        .groupBy((spark_partition_id() % num_groups).alias("group"))
        .agg(Summarizer.sum(array_to_vector(col("sums"))).alias("sums"))
        .agg(Summarizer.sum(col("sums")))
    )
    return total.first()[0].toArray().reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _out_of_fold_scores(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> DataFrame:
    """Return the mean label and example count for each rounded out-of-fold score."""

    @arrow_udf("double")
    def rounded_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (features(statistics) @ weights.T)[
            np.arange(len(folds)), folds.to_numpy()
        ]
        return pa.array(scores.clip(*_SCORE_RANGE).round(_SCORE_DIGITS))

    return examples.groupBy(rounded_score("statistics", "fold").alias("score")).agg(
        avg("label"), F.count("*")
    )
