"""Column-level constraints: defaults, required values, types, allowed values and lengths.

A violation is reported as a reason string of the form "<column>: <rule>".
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from dataclasses import field as dataclass_field
from datetime import UTC, datetime
from getpass import getuser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, concat, length, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from wardline.schema import Field, DynamicDefault, TableSpec

REASON_SEPARATOR = ": "

# Accepted string formats for each type. Spark's casts alone would also accept padding,
# exponents, extra decimal places and partial dates.
_DATE_PATTERN = r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS: dict[type[DataType], str] = {
    IntegralType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]{1,2})?",
    DateType: _DATE_PATTERN,
    TimestampType: _DATE_PATTERN + r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?",
}


@dataclass(frozen=True)
class AuditStamp:
    """The user and timestamp of a change, captured up front so that task retries write the same values."""

    user: str = dataclass_field(default_factory=getuser)
    time: datetime = dataclass_field(default_factory=lambda: datetime.now(UTC))


def default_value(field: Field, audit_stamp: AuditStamp | None = None) -> Column:
    """Return the default for an omitted column. User and time defaults are null without an `audit_stamp`."""
    dynamic_defaults = {
        DynamicDefault.USER: audit_stamp and audit_stamp.user,
        DynamicDefault.TIME: audit_stamp and audit_stamp.time,
    }
    return lit(dynamic_defaults.get(field.default, field.default)).cast(field.type)


def with_defaults(df: DataFrame, spec: TableSpec, audit_stamp: AuditStamp) -> DataFrame:
    """Add missing columns, except the id, with their default values. Explicit nulls are preserved."""
    missing_fields = [
        field for field in spec.fields[1:] if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: default_value(field, audit_stamp) for field in missing_fields}
    )


def reason(column: str, rule: str) -> str:
    return f"{column}{REASON_SEPARATOR}{rule}"


def collect_reasons(violations: Iterable[Column]) -> Column:
    """Return an array of the non-null violation reasons."""
    return array_compact(array(*violations))


def value_violation(field: Field, value: Column) -> Column:
    """Return the violation reason for an already typed value, or null if it is valid."""
    violation = when(
        value.isNull(), reason(field.name, "required") if field.required else None
    )
    if field.values:
        violation = violation.when(
            ~value.isin(*field.values), reason(field.name, "list")
        )
    if field.max_length:
        violation = violation.when(
            length(value) > field.max_length, reason(field.name, "length")
        )
    return violation.cast("string")


def parse_text(field: Field, text: Column) -> Column:
    """Parse a string as the field's type, returning null if it is invalid. Timestamps are parsed as UTC."""
    if isinstance(field.type, StringType):
        return text
    normalized = text
    if isinstance(field.type, TimestampType):
        normalized = concat(text, when(text.contains(" "), "Z").otherwise(" 00:00:00Z"))
    return when(_has_valid_format(field, text), normalized.try_cast(field.type))


def text_violation(field: Field, text: Column) -> Column:
    """Return the first violation reason for a raw string value, or null if it is valid."""
    if isinstance(field.type, StringType):
        return value_violation(field, text)
    parse_error = lit(reason(field.name, "type"))
    if isinstance(field.type, NumericType):
        parse_error = when(
            _has_valid_format(field, text), reason(field.name, "range")
        ).otherwise(parse_error)
    return when(text.isNull(), value_violation(field, text)).when(
        parse_text(field, text).isNull(), parse_error
    )


def _has_valid_format(field: Field, text: Column) -> Column:
    pattern = next(
        pattern
        for data_type, pattern in _TYPE_PATTERNS.items()
        if isinstance(field.type, data_type)
    )
    return text.rlike(rf"\A{pattern}\z")
