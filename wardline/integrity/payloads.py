"""Parse and validate the JSON payloads of raw insert requests, producing typed rows or rejection reasons."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_contains_key,
    transform,
    when,
    xxhash64,
)

from wardline.integrity.columns import (
    default_value,
    parse_text,
    reason,
    collect_reasons,
    text_violation,
)
from wardline.schema import (
    ADMISSIONS,
    DOCTORS,
    PATIENTS,
    TREATMENTS,
    Field,
    DynamicDefault,
    TableSpec,
)

INTAKE_TARGETS = (PATIENTS, ADMISSIONS, TREATMENTS, DOCTORS)

# Placeholder column name for record-level rejection reasons.
WHOLE_RECORD = "*"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_payloads(
    records: DataFrame, targets: Iterable[TableSpec] = INTAKE_TARGETS
) -> DataFrame:
    """Add `fields`, the payload parsed as a map, and `reasons`, which is empty for a valid record."""
    targets = list(targets)
    target = col("target_table")
    fields = col("fields")
    is_known_target = coalesce(
        target.isin(*(spec.name for spec in targets)), lit(False)
    )
    reasons = when(~is_known_target, array(lit(reason(WHOLE_RECORD, "unknown_target"))))
    reasons = reasons.when(
        fields.isNull(), array(lit(reason(WHOLE_RECORD, "malformed")))
    )
    for spec in targets:
        violations = [
            text_violation(field, fields[field.name])
            for field in spec.fields[1:]
            if _is_payload_field(field)
        ]
        reasons = reasons.when(target == spec.name, collect_reasons(violations))
    # The `explode` stops the optimizer from inlining the JSON parsing into each check of a downstream filter.
    parsed = records.withColumn(
        "fields", explode(array(_parse_json_object(col("payload"))))
    )
    return parsed.withColumn("reasons", reasons)


def typed_columns(spec: TableSpec) -> list[Column]:
    """Return the typed non-id columns for a valid `validate_payloads` record. Creation time is `received_at`."""
    fields = col("fields")

    def build_column(field: Field) -> Column:
        if not _is_payload_field(field):
            return col("received_at")
        parsed = parse_text(field, fields[field.name])
        if field.default is None:
            return parsed
        return when(map_contains_key(fields, field.name), parsed).otherwise(
            default_value(field)
        )

    return [build_column(field).alias(field.name) for field in spec.fields[1:]]


def _is_payload_field(field: Field) -> bool:
    return field.default is not DynamicDefault.TIME


def _parse_json_object(text: Column) -> Column:
    """Parse the text as a map, returning null unless it is exactly one JSON object.

    `from_json` ignores trailing content. To detect it, the text is parsed as the first element of an
    array and must be followed directly by a sentinel that it cannot contain: its own hash.
    """
    sentinel = xxhash64(text).cast("string")
    json_array = concat(lit("["), text, lit(',{"end":"'), sentinel, lit('"}]'))
    parsed = from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return transform(
        array(parsed),
        lambda elements: when(get(elements, 1)["end"] == sentinel, elements[0]),
    )[0]
