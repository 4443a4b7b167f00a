"""Insert, update and delete on any stored table. Each enforces all schema constraints and commits one version."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardline.changes.statements import delete_rows, insert_rows, update_rows
from wardline.integrity.keys import blocking_rows
from wardline.sources.warehouse import Warehouse, read_tables


def insert_from_files(
    spark: SparkSession,
    input_dir: str,
    table: str,
    rows_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Atomically insert the Parquet rows in `rows_dir` into a table and return them as stored."""
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as transaction:
        return insert_rows(transaction, table, spark.read.parquet(rows_dir))


def update_where(
    spark: SparkSession,
    input_dir: str,
    table: str,
    where: str,
    values: Mapping[str, str],
    output_dir: str | None = None,
) -> DataFrame:
    """Set columns to SQL expressions in rows matching the SQL predicate `where` and return those rows."""
    assignments = {column: expr(value) for column, value in values.items()}
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as transaction:
        return (
            update_rows(transaction, table, expr(where), assignments)
            .where("updated")
            .drop("updated")
        )


def delete_where(
    spark: SparkSession,
    input_dir: str,
    table: str,
    where: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete rows matching the SQL predicate `where` and return the row counts of the changed tables.

    If `delete_restrict_check` reports any matching row as blocked, nothing is deleted.
    """
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as transaction:
        return transaction.row_counts(delete_rows(transaction, table, expr(where)))


def delete_restrict_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether `delete_where` can delete each parent row, and how many referencing rows block it."""
    return blocking_rows(read_tables(spark, input_dir))
