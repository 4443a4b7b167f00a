"""Test distributed operators against brute force, exercising the slicing and iteration used for large inputs."""

from __future__ import annotations

from decimal import Decimal
from random import Random
from statistics import median_low

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, ntile, nullif, row_number, struct

from tests.compare import collect_as_dict, rows
from wardline.operators import claims, components
from wardline.operators.claims import resolve_claims_in_order
from wardline.operators.combine import latest_per_key
from wardline.operators.components import connected_components
from wardline.operators.groups import group_concat, lower_median
from wardline.operators.numbering import (
    with_row_number,
    ntile_from_row_number,
    with_prefix_sum,
)
from wardline.operators.slices import (
    MAX_ROWS_SETTING,
    SLICE,
    sample_slice_boundaries,
    with_slice,
)
from wardline.operators.timeline import Timeline
from wardline.sources.scratch import materialize


@pytest.fixture
def frame(spark):
    def create_df(column_names: str, records: list[tuple]):
        columns = dict(
            zip(
                column_names.split(), map(list, zip(*records, strict=True)), strict=True
            )
        )
        return spark.createDataFrame(pa.table(columns)).repartition(3)

    return create_df


@pytest.fixture
def events(frame):
    """Return skewed events with two hot keys among many rare ones, ties on day and long runs of null values."""
    rng = Random(0)

    def make_event(event_id: int) -> tuple:
        value = rng.randint(-50, 50) if rng.random() < 0.05 else None
        return (
            rng.choice([7, 7, 20, rng.randrange(40)]),
            rng.randrange(5),
            event_id,
            value,
        )

    return frame("key day id value", [make_event(n) for n in range(1500)])


def track_passes(monkeypatch, module) -> list:
    writes = []
    monkeypatch.setattr(
        module, "materialize", lambda df: writes.append(df) or materialize(df)
    )
    return writes


def test_slices_are_ordered_and_roughly_balanced(events, tiny_slices):
    order_by = ["key", "day", "id"]
    boundaries = sample_slice_boundaries(events, order_by)
    slice_ids = [
        row[-1]
        for row in rows(with_slice(events, order_by, boundaries), *order_by, SLICE)
    ]
    assert slice_ids == sorted(slice_ids)
    assert set(slice_ids) == set(range(len(boundaries) + 1))
    assert max(map(slice_ids.count, set(slice_ids))) < 3 * len(slice_ids) / len(
        boundaries
    )


def test_slice_count_scales_with_row_count(spark):
    assert [
        len(sample_slice_boundaries(spark.range(count), ["id"])) + 1
        for count in (0, 1000, 2**16, 2**22)
    ] == [1, 1, 8, 64]


def test_timeline_matches_native_windows_when_splitting_hot_keys(events, configure):
    configure({MAX_ROWS_SETTING: 47})
    value = col("value")
    timeline = Timeline.of(events, "key", ["day", "id"])
    assert timeline.hot_keys == [7, 20]
    window = Window.partitionBy("key").orderBy("day", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    cases = [
        (
            timeline.previous("found", "id", "value"),
            lag(struct("id", "value")).over(window),
        ),
        (
            timeline.following("found", "id", "value"),
            lead(struct("id", "value")).over(window),
        ),
        (timeline.max_before("found", value), F.max(value).over(preceding_window)),
        (timeline.min_after("found", value), F.min(value).over(following_window)),
        (timeline.sum_before("found", value), F.sum(value).over(preceding_window)),
    ]
    for actual, expected_col in cases:
        assert collect_as_dict(actual.rows, "id", "found") == collect_as_dict(
            events.withColumn("found", expected_col), "id", "found"
        )


def test_timeline_splits_hot_null_key(events, tiny_slices):
    null_key_df = events.withColumn("key", nullif("key", lit(7)))
    timeline = Timeline.of(null_key_df, "key", ["id"])
    assert None in timeline.hot_keys
    expected_df = null_key_df.withColumn(
        "found", lag(struct("id")).over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_as_dict(
        timeline.previous("found", "id").rows, "id", "found"
    ) == collect_as_dict(expected_df, "id", "found")


def test_timeline_finds_no_hot_keys_without_skew(spark, tiny_slices):
    uniform_df = spark.range(3000).withColumn("key", col("id") % 1000)
    assert Timeline.of(uniform_df, "key", ["id"]).hot_keys == []


def test_row_numbers_and_prefix_sums_continue_across_slices(events, tiny_slices):
    expected_df = events.withColumns(
        {
            "number": row_number().over(Window.orderBy("value", "id")) + 99,
            "total": F.sum("key").over(Window.orderBy("day", "id")) - col("key"),
        }
    )
    numbered_df = with_row_number(events, ["value", "id"], "number", start=100)
    assert collect_as_dict(numbered_df, "id", "number") == collect_as_dict(
        expected_df, "id", "number"
    )
    assert [row.number for row in numbered_df.collect()] == list(range(100, 1600))
    totals_df = with_prefix_sum(events, ["day", "id"], col("key"), "total")
    assert collect_as_dict(totals_df, "id", "total") == collect_as_dict(
        expected_df, "id", "total"
    )


@pytest.mark.parametrize("count", [1, 3, 4, 5, 10, 11])
def test_ntile_from_row_number_matches_native_ntile(spark, count):
    ntiles_df = spark.range(1, count + 1).select(
        ntile_from_row_number(col("id"), count, 4), ntile(4).over(Window.orderBy("id"))
    )
    assert all(actual == expected for actual, expected in ntiles_df.collect())


def test_latest_per_key_returns_entire_row_including_nulls(frame):
    versions_df = frame(
        "version key value",
        [(1, 1, "old"), (3, 1, None), (2, 1, "late"), (1, 2, "only")],
    )
    assert rows(latest_per_key(versions_df, ["key"], "version")) == [
        (1, 2, "only"),
        (3, 1, None),
    ]


@pytest.mark.parametrize("max_bytes", [19, 20, 21])
def test_group_concat_matches_truncated_full_concatenation(frame, max_bytes):
    groups = {
        1: ["b", "a"],
        2: [""] * 100,
        3: ["😀é"] * 100,
        4: ["", "", "", "", "x", "y"],
    }
    df = frame(
        "key place text",
        [
            (key, n, text)
            for key, texts in groups.items()
            for n, text in enumerate(texts)
        ],
    )
    concatenated_df = df.groupBy("key").agg(
        group_concat("text", ["place"], " → ", max_bytes).alias("text")
    )
    expected = {
        key: " → ".join(texts).encode()[:max_bytes].decode(errors="ignore")
        for key, texts in groups.items()
    }
    assert collect_as_dict(concatenated_df, "key", "text") == expected


def test_lower_median_is_exact(frame):
    rng = Random(0)
    edge_values = [
        -9_999_999_999,
        -100_001,
        -100_000,
        -1,
        0,
        99_999,
        100_000,
        9_999_999_999,
    ]
    groups = {
        key: [
            Decimal(rng.choice([*edge_values, rng.randint(-(10**6), 10**6)])) / 100
            for _ in range(key % 9 + 1)
        ]
        for key in range(200)
    }
    amounts_df = frame(
        "key amount",
        [(key, amount) for key, group in groups.items() for amount in group],
    )
    medians_df = lower_median(
        amounts_df.selectExpr("key", "cast(amount as decimal(10,2))"),
        ["key"],
        "amount",
        "mid",
    )
    assert collect_as_dict(medians_df, "key", "mid") == {
        key: median_low(group) for key, group in groups.items()
    }


def test_connected_components_match_brute_force_and_converge_quickly_on_long_chain(
    frame, monkeypatch
):
    rng = Random(0)
    chain = [(n, n + 1) for n in range(1000, 2000)]
    star = [(5000, n) for n in range(3000, 3300)]
    edges = (
        chain
        + star
        + [(7, 7)]
        + [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(140)]
    )
    expected: list[set] = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]
    writes = track_passes(monkeypatch, components)
    actual: dict[int, set] = {}
    for node, component in collect_as_dict(
        connected_components(frame("a b", edges)), "node", "component"
    ).items():
        actual.setdefault(component, set()).add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert len(writes) < 50


def test_claim_resolution_matches_sequential_result_and_converges_quickly_on_long_chain(
    frame, monkeypatch
):
    rng = Random(0)
    requests = {
        n: {rng.choice([-1, rng.randrange(150)]) for _ in range(rng.randint(1, 3))}
        for n in range(150)
    }
    requests |= {n: {n, n + 1} for n in range(1000, 1200)} | {
        n: {n, n + 2} for n in range(2000, 2200)
    }
    expected, allocated = [], set()
    for claimant, resources in sorted(requests.items()):
        if not allocated & resources:
            allocated |= resources
            expected.append((claimant,))
    writes = track_passes(monkeypatch, claims)
    df = frame(
        "claimant resource",
        [
            (claimant, resource)
            for claimant in requests
            for resource in requests[claimant]
        ],
    )
    assert rows(resolve_claims_in_order(df)) == expected
    assert len(writes) < 20
