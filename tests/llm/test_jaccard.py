"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import pytest

from tests.compare import assert_same_table, collect_as_dict, rows
from tests.llm.texts import edge_case_rows, random_text, read, split_words
from tests.usage import measured
from wardline.errors import RequestError
from wardline.llm.definitions import NEAR_DUPLICATES_SQL
from wardline.llm.jaccard import JaccardJoin, drop_near_duplicates
from wardline.llm.queries import near_copies


def shingles(text: str | None, width: int) -> frozenset:
    words = tuple(split_words(text))
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def generate_near_duplicates(rng: Random) -> list[tuple[int, str]]:
    """Generate clusters of texts, each a few edits from an earlier one. A small vocabulary makes clusters overlap."""
    vocabulary = random_text(rng, 60).split()
    texts = [rng.choices(vocabulary, k=size) for size in (1, 2, 4, 12, 30, 30, 60, 150)]
    while len(texts) < 160:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(-200, 200), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5"), (2, "1")]
)
def test_edges_and_components_match_brute_force(corpus, tiny_blocks, width, threshold):
    docs = generate_near_duplicates(Random(width))
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    edges = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b, _ in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )

    join = JaccardJoin.of(corpus(docs), width, float(threshold), part_sets=5)
    expected = [
        (a, len(sets[a]), min(components[a]), sum(a in edge[:2] for edge in edges))
        for a in sorted(sets)
    ]
    assert rows(join.components()) == expected
    assert rows(join.groups()) == [row[:3] for row in expected]

    rep_ids = collect_as_dict(join.membership(), "doc_id", "representative")
    assert rep_ids == {
        a: min(b for b in sets if rep_ids[b] == rep_ids[a]) for a in sets
    }
    assert all(rep_ids[a] == rep_ids[b] for a, b, _ in edges if sets[a] == sets[b])
    pairs = rows(join.pairs(), "doc_id", "other_id", "intersection")
    assert pairs == [edge for edge in edges if set(edge[:2]) <= set(rep_ids.values())]
    class_edges = {frozenset(pair[:2]) for pair in pairs} | {
        frozenset([a]) for a in sets
    }
    expanded = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if {rep_ids[a], rep_ids[b]} in class_edges
    ]
    assert expanded == [edge[:2] for edge in edges]


def test_duplicates_with_unique_suffixes_share_a_class_only_if_threshold_is_met(corpus):
    rng = Random(0)
    long_text = random_text(rng, 8)
    short_text = random_text(rng, 7)
    docs = [(n, f"{long_text if n < 4 else short_text} stamp{n}") for n in range(6)] + [
        (6, f"{long_text} two stamps")
    ]
    join = JaccardJoin.of(corpus(docs), width=1, threshold=0.8)
    assert collect_as_dict(join.membership(), "doc_id", "representative") == {
        0: 0,
        1: 0,
        2: 0,
        3: 0,
        4: 4,
        5: 5,
        6: 6,
    }
    assert collect_as_dict(join.components(), "doc_id", "n_links") == {
        0: 3,
        1: 3,
        2: 3,
        3: 3,
        4: 0,
        5: 0,
        6: 0,
    }


def test_groups_large_near_duplicate_cluster_without_comparing_all_pairs(spark, corpus):
    words = random_text(Random(0), 36).split()
    variants = [
        " ".join(word for word in words if word not in omitted)
        for omitted in combinations(words, 2)
    ]
    join = JaccardJoin.of(
        corpus(enumerate(variants)), width=1, threshold=0.8, part_sets=2
    )
    with measured(spark) as metrics:
        assert rows(join.groups(), "component_id") == [(0,)] * len(variants)
    all_pairs_shuffle_rows = len(variants) ** 2 / 2
    assert metrics["rows shuffled"] < all_pairs_shuffle_rows / 5


def test_similarity_threshold_is_inclusive(corpus):
    words = random_text(Random(0), 12).split()
    docs = [(1, " ".join(words)), (2, " ".join(words[:11])), (3, " ".join(words[:10]))]
    assert rows(JaccardJoin.of(corpus(docs), 3, 0.9).pairs()) == [(1, 2, 9, 0.9)]


def test_handles_edge_case_rows(corpus):
    docs = corpus(
        [
            *edge_case_rows(),
            (1, "THIS row has\tno id"),
            (908, edge_case_rows()[4][1] + " and more"),
        ]
    )
    assert rows(JaccardJoin.of(docs).components()) == [
        (1, 1, 1, 0),
        (901, 0, 901, 0),
        (902, 0, 902, 0),
        (903, 0, 903, 0),
        (904, 1, 904, 0),
        (905, 5996, 905, 1),
        *[(906, 1, 906, 1)] * 2,
        (907, 1, 907, 0),
        (907, 3, 907, 0),
        (908, 5998, 905, 1),
        (None, 0, None, 0),
        (None, 1, None, 0),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        1,
        *range(901, 908),
        907,
        None,
        None,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(corpus):
    assert JaccardJoin.of(corpus([])).components().isEmpty()
    with pytest.raises(RequestError):
        JaccardJoin.of(corpus([]), threshold=0)


def test_sample_matches_sql_definition(spark, sample):
    expected = (
        duckdb.connect()
        .register("documents", read(sample, "documents"))
        .sql(NEAR_DUPLICATES_SQL)
    )
    assert_same_table(near_copies(spark, sample).toArrow(), expected.to_arrow_table())
