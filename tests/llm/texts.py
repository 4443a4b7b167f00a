"""Synthetic text data and helpers for tests."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pandas as pd

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_text(rng: Random, n_words: int) -> str:
    """Generate random words, making shared word n-grams between texts very unlikely."""
    return " ".join(
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(4, 12)))
        for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, and null and duplicate IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\v\f"),
        (904, "É 😀\x00 " + "x" * 5000),
        (905, random_text(Random(905), 6000)),
        (906, "one row, delivered twice"),
        (906, "one row, delivered twice"),
        (907, "an id with two texts"),
        (907, "and here is the other of them"),
        (None, "this row has no id"),
        (None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_TO_LOWER))


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls last, matching the order of `tests.compare.rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read(input_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{input_dir}/{table_name}.parquet")
