"""Distributed validation of every file in an input table against the declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from wardline.errors import SchemaError
from wardline.schema import Field, TableSpec


def check_file_schemas(
    spark: SparkSession, folders: Sequence[str], spec: TableSpec
) -> None:
    """Raise `SchemaError` if any file has a missing column or a type mismatch.

    Reading with the declared schema alone would silently fill a missing column with nulls.
    """
    errors = folders and (
        _find_schema_mismatches(spark, folders, spec)
        or _find_partially_missing_columns(spark, folders, spec)
    )
    if errors:
        raise SchemaError(f"Cannot load {spec.name}: {'; '.join(errors)}.")


def _find_schema_mismatches(
    spark: SparkSession, folders: Sequence[str], spec: TableSpec
) -> list[str]:
    try:
        merged_schema = spark.read.option("mergeSchema", True).parquet(*folders).schema
    except Py4JJavaError as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        return ["its files give a column different types"]
    actual_types = {
        field.name: field.dataType.simpleString() for field in merged_schema
    }
    return [
        f"{field.name} is {actual_types.get(field.name, 'missing')} but should be {field.type.simpleString()}"
        for field in spec.fields
        if actual_types.get(field.name) != field.type.simpleString()
    ]


def _find_partially_missing_columns(
    spark: SparkSession, folders: Sequence[str], spec: TableSpec
) -> list[str]:
    """Compare null counts with and without sentinel defaults; they differ only if a file lacks the column."""
    if not _contains_sentinel(spark, folders, spec):
        return []
    total_nulls = _null_counts(spark.read.schema(spec.struct).parquet(*folders))
    candidates = [
        _with_sentinel_default(field)
        for field in spec.fields
        if total_nulls[field.name]
    ]
    stored_nulls = (
        _null_counts(spark.read.schema(StructType(candidates)).parquet(*folders))
        if candidates
        else {}
    )
    return [
        f"{name} is missing from the files that hold {total_nulls[name] - stored_count} of its rows"
        for name, stored_count in stored_nulls.items()
        if stored_count < total_nulls[name]
    ]


def _contains_sentinel(
    spark: SparkSession, folders: Sequence[str], spec: TableSpec
) -> bool:
    """Return whether any column contains its sentinel. Parquet statistics usually rule this out without a scan."""
    df = spark.read.schema(
        StructType([_with_sentinel_default(field) for field in spec.fields])
    ).parquet(*folders)
    is_sentinel = (
        col(field.name) == expr(_sentinel_sql(field)) for field in spec.fields
    )
    return df.where(reduce(or_, is_sentinel)).count() > 0


def _with_sentinel_default(field: Field) -> StructField:
    return StructField(
        field.name, field.type, metadata={"EXISTS_DEFAULT": _sentinel_sql(field)}
    )


def _sentinel_sql(field: Field) -> str:
    """Return SQL for a value outside the column's usual range. A collision with real data only slows the check."""
    if isinstance(field.type, DecimalType):
        value = "9" * (field.type.precision - field.type.scale)
    elif isinstance(field.type, IntegralType):
        value = "-128"
    elif isinstance(field.type, StringType):
        value = "\uffff"
    else:
        value = "9999-01-01 00:00:00Z"
    return f"cast('{value}' as {field.type.simpleString()})"


def _null_counts(df: DataFrame) -> dict[str, int]:
    return (
        df.agg(*(count_if(isnull(name)).alias(name) for name in df.columns))
        .first()
        .asDict()
    )
