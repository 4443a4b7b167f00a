"""Test column expressions against plain Python reference implementations."""

from __future__ import annotations

import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from wardline.functions.dates import utc_day, years_between
from wardline.functions.money import mean, percent
from wardline.functions.text import (
    truncate_to_bytes,
    fold_case_and_accents,
    matches_pattern,
    normalize_case_and_spaces,
)


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: Column, **columns: list) -> list:
        return (
            spark.createDataFrame(pa.table(columns))
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_expression


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def test_years_between_truncates_toward_zero(evaluate):
    cases = {
        ("2000-06-30", "2025-06-29"): 24,
        ("2000-06-30", "2025-06-30"): 25,
        ("2000-02-29", "2025-02-28"): 24,
        ("2000-02-29", "2025-03-01"): 25,
        ("2026-06-29", "2025-06-30"): 0,
        ("2026-06-30", "2025-06-30"): -1,
        # Midnight on this birth date falls in a DST gap in the session time zone.
        ("2018-11-04", "2019-11-04"): 1,
    }
    starts, ends = (
        [date.fromisoformat(day) for day in days] for days in zip(*cases, strict=True)
    )
    assert evaluate(years_between("start", "end"), start=starts, end=ends) == list(
        cases.values()
    )


def test_utc_day_returns_utc_date_of_timestamp(evaluate):
    timestamps = [
        datetime(2025, 7, 1, 0, 0, tzinfo=UTC),
        datetime(2025, 6, 30, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate(utc_day("instant"), instant=timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_mean_avoids_double_rounding(evaluate):
    # The first mean is just under half a cent, so an intermediate result with scale 6 would round it up.
    sums = [
        Decimal("500.00"),
        Decimal("0.01"),
        Decimal("-0.01"),
        Decimal("2.01"),
        Decimal("99999999999999.99"),
    ]
    counts = [100_001, 2, 2, 2, 10**10 + 1]
    expected = [
        round_half_away_from_zero(Fraction(total) / count, 2)
        for total, count in zip(sums, counts, strict=True)
    ]
    assert evaluate(mean(col("sum"), col("count")), sum=sums, count=counts) == expected


def test_percent_is_exact_for_high_precision_decimals(evaluate):
    rng = Random(0)
    totals = [Decimal(rng.randrange(1, 10**15) * 20_000) / 100 for _ in range(200)]
    midpoints = [
        total * (2 * rng.randrange(-5000, 5000) + 1) / 20_000 for total in totals
    ]
    parts = [midpoint + Decimal(rng.choice([-1, 0, 1])) / 100 for midpoint in midpoints]
    percentage = percent(
        col("part").cast("decimal(24,2)"), col("whole").cast("decimal(24,2)"), 18, 2
    )
    expected = [
        round_half_away_from_zero(100 * Fraction(p) / Fraction(t), 2)
        for p, t in zip(parts, totals, strict=True)
    ]
    assert evaluate(
        percentage, part=[*parts, Decimal(1)], whole=[*totals, Decimal(0)]
    ) == [*expected, None]


@pytest.mark.parametrize("limit", [1, 4, 5, 6, 7, 8])
def test_truncate_to_bytes_respects_character_boundaries(evaluate, limit):
    texts = ["", "abcdefghi", "é" * 5, "→" * 3, "😀" * 3, "a😀é→b", "ab\ufffd\ufffdcd"]
    expected = [text.encode()[:limit].decode(errors="ignore") for text in texts]
    assert evaluate(truncate_to_bytes(col("text"), limit), text=texts) == expected


def test_case_and_accent_folding_matches_unicode_decomposition(evaluate):
    def fold(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    # Python may support a newer Unicode version than the JVM, so only use characters from Unicode 3.2.
    stable_chars = (
        char
        for char in map(chr, range(0x30000))
        if unicodedata.ucd_3_2_0.category(char)[0] != "C"
    )
    texts = [f"x{char}y" for char in stable_chars if fold(char) != char]
    texts += ["QUÓRVANE", "Quo\u0301rvane", "Ζέλμα", "İz", "Søren Groß", "한국 é😀", ""]
    assert evaluate(fold_case_and_accents(col("text")), text=texts) == [
        fold(text) for text in texts
    ]


def test_folded_greek_name_contains_folded_prefix(evaluate):
    assert evaluate(
        fold_case_and_accents(col("name")).contains(fold_case_and_accents(lit("ΚΩΣ"))),
        name=["Κώστας"],
    ) == [True]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AB", [1, 0, 0, 0, 0]),
        ("a_b", [0, 1, 1, 1, 0]),
        ("a%b", [1, 1, 1, 1, 0]),
        ("a\\", [0, 0, 1, 0, 0]),
    ],
)
def test_patterns_ignore_case_but_not_accents(evaluate, pattern, expected):
    assert (
        evaluate(
            matches_pattern("name", pattern),
            name=["xaby", "A😀B", "a\\b", "a\nb", "áb"],
        )
        == expected
    )


def test_normalization_changes_only_case_and_spaces(evaluate):
    assert evaluate(
        normalize_case_and_spaces("name"), name=["  Ann   É  ", "a\t b", " "]
    ) == ["ann é", "a\t b", ""]
