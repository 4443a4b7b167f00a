"""Helpers for comparing a job's output with its SQL definition."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.jobs import Job, all_jobs
from wardline.sql_definitions import sql_definitions

definitions = cache(sql_definitions)


def get_runnable_job(name: str) -> Job:
    """Return the named job, or its sample variant if it needs arguments beyond an input directory."""
    jobs = all_jobs()
    return jobs.get(f"sample_{name}", jobs[name])


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the tables in `input_dir`, each a Parquet file or a directory of Parquet files."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as from read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(
    result: DataFrame, name: str, input_dir: str | Path
) -> None:
    assert_same_table(result.toArrow(), run_sql(definitions()[name], input_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, expected {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all columns by default) as a sorted list of tuples."""
    return sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def sorted_rows(table: pa.Table) -> list[tuple]:
    values = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
