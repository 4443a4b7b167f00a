"""Test the quality classifier's components against reference formulas and its accuracy on held-out labels."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm.texts import edge_case_rows, random_text, read
from wardline.llm import quality
from wardline.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality,
    fit_isotonic,
    compute_document_statistics,
)
from wardline.llm.queries import quality_scores


@pytest.fixture
def labels(table):
    return lambda records: table("doc_id long, quality int", records)


def generate_mixed_quality_docs(count: int) -> list[tuple[int, str]]:
    """Generate clean text for odd IDs and deliberately corrupted text for even IDs."""
    rng = Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: f"{text.split()[0]} " * 40,
    ]
    texts = [random_text(rng, rng.randint(20, 60)) for _ in range(count)]
    return [
        (n, text if n % 2 else rng.choice(corruptions)(text))
        for n, text in enumerate(texts)
    ]


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scale = np.array([1, 2, 0.5])
    features = FourierFeatures.draw(np.ones(3), scale, 20_000, 2, seed=0)(
        pa.array(list(points))
    )[:, 1:]
    squared_distances = (((points[:, None] - points) / scale) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 5)), min_size=1, max_size=10))
def test_isotonic_regression_matches_max_min_formula(points):
    means, weights = np.array(points).T
    indices = range(len(points))
    expected = [
        max(
            min(
                np.average(means[a : b + 1], weights=weights[a : b + 1])
                for b in indices[x:]
            )
            for a in indices[: x + 1]
        )
        for x in indices
    ]
    assert np.interp(
        indices, *fit_isotonic(zip(indices, means, weights, strict=True))
    ) == pytest.approx(expected)


def test_aggregated_normal_equations_match_ridge_solution(corpus, labels, monkeypatch):
    monkeypatch.setattr(quality, "_ROWS_PER_SUM", 10)
    stats_df = compute_document_statistics(corpus(generate_mixed_quality_docs(80)))
    model = fit_quality(
        stats_df, labels((n, n % 2) for n in range(80)), n_features=30, ridge=0.5
    )
    features = model.features(
        stats_df.orderBy("doc_id").toArrow()["statistics"].combine_chunks()
    )
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(31), features.T @ (np.arange(80) % 2)
    )
    assert model.weights == pytest.approx(expected)


def test_drops_unlabelled_low_quality_docs_with_edge_case_rows_and_labels(
    corpus, labels
):
    docs_df = corpus(generate_mixed_quality_docs(200) + edge_case_rows())
    label_rows = [
        *((n, n % 2) for n in range(140)),
        (1, 1),
        (150, None),
        (None, 0),
        (906, 0),
        (906, 1),
        (5000, 0),
    ]
    stats_df = compute_document_statistics(docs_df)
    model = fit_quality(stats_df, labels(label_rows))
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df.where("doc_id between 140 and 200"), "doc_id") == [
        (n,) for n in range(141, 200, 2)
    ]
    scores = rows(stats_df.select("doc_id", model.probability("statistics")))
    assert len(scores) == docs_df.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[901] == dict(scores)[902]


@pytest.mark.parametrize(
    ("known", "expected"), [([], 1), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    corpus, labels, known, expected
):
    stats_df = compute_document_statistics(corpus(generate_mixed_quality_docs(4)))
    assert (
        rows(
            stats_df.select(
                fit_quality(stats_df, labels(known)).probability("statistics")
            )
        )
        == [(expected,)] * 4
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scores = quality_scores(spark, sample).toPandas().sort_values("doc_id")
    labelled = scores.merge(read(sample, "labels"))
    assert (labelled.predicted == labelled.quality)[labelled.held_out].mean() > 0.97
    read(sample, "documents").assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    labelled.assign(
        quality=(labelled.quality ^ labelled.held_out).astype(int)
    ).to_parquet(tmp_path / "labels.parquet")
    retrained_scores = (
        quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert retrained_scores.score.values == pytest.approx(scores.score.values)
