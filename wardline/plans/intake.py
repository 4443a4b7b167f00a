"""Validate raw insert requests and append the valid ones to their target tables.

Each request is processed once. Its verdict is committed to a ledger together with the resulting rows,
quarantine records and audit entries, so a rerun processes only new requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, size, split, when

from wardline.changes.audit import log_admissions
from wardline.changes.ids import join_ledger_rows, with_new_ids
from wardline.integrity.columns import REASON_SEPARATOR, reason
from wardline.integrity.keys import repeats, with_orphan_reasons
from wardline.integrity.payloads import validate_payloads, typed_columns
from wardline.schema import (
    ADMISSIONS,
    DOCTORS,
    INTAKE_RECORDS,
    PATIENTS,
    TREATMENTS,
    Field,
    TableSpec,
)
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables
from wardline.sources.warehouse import DraftVersion, Warehouse, read_tables

INTAKE_QUARANTINE = "intake_quarantine"


def ledger_table(table: str) -> str:
    """Return the ledger name for `table`. The ledger holds each request's `intake_id`, `verdict` and assigned id."""
    return f"{table}_intake_ledger"


def quarantine_table(table: str) -> str:
    """Return the quarantine name for `table`. It holds raw rejected requests with their `verdict` and `reasons`."""
    return f"{table}_intake_quarantine"


def intake_violations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid insert requests and return the first rule violation per request and column."""
    validated = validate_payloads(read_tables(spark, input_dir).intake_records)
    # Few records are invalid, so deduplicating after validation shuffles far less data.
    invalid = validated.where("size(reasons) > 0").drop("fields").distinct()
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        draft.append_unseen(INTAKE_QUARANTINE, invalid, "intake_id")
    reason_parts = split("reason", REASON_SEPARATOR)
    return (
        draft[INTAKE_QUARANTINE]
        .withColumn("reason", explode("reasons"))
        .select(
            "intake_id",
            reason_parts[0].alias("column_name"),
            "target_table",
            reason_parts[1].alias("rule"),
        )
    )


def patient_intake_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append and return valid patient registrations, without matching them to existing patients."""
    return (
        _load_intake(spark, input_dir, output_dir, PATIENTS)
        .where("verdict = 'accepted'")
        .drop("verdict")
    )


def admission_intake_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append and audit-log valid new stays whose foreign keys resolve; return each request's verdict and row."""
    return _load_intake(spark, input_dir, output_dir, ADMISSIONS)


def treatment_intake_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid new treatments whose stay exists; return each request's verdict and row."""
    return _load_intake(spark, input_dir, output_dir, TREATMENTS)


def doctor_intake_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid new doctors with a unique email address; return each request's verdict and row."""
    return _load_intake(spark, input_dir, output_dir, DOCTORS)


def _load_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None, spec: TableSpec
) -> DataFrame:
    requests = (
        read_tables(spark, input_dir)
        .intake_records.where(col("target_table") == spec.name)
        .distinct()
    )
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        validated = _validate_requests(
            draft.unseen(ledger_table(spec.name), requests, "intake_id"), spec, draft
        )
        rejected = validated.where("verdict != 'accepted'").select(
            *INTAKE_RECORDS.columns, "verdict", "reasons"
        )
        inserted = _append_accepted(
            draft, spec, validated.where("verdict = 'accepted'")
        )
        ledger = inserted.unionByName(rejected, allowMissingColumns=True).select(
            "intake_id", "verdict", spec.id
        )
        draft.append_each(
            {quarantine_table(spec.name): rejected, ledger_table(spec.name): ledger}
        )
    return join_ledger_rows(draft[ledger_table(spec.name)], draft, spec.name)


def _validate_requests(
    requests: DataFrame, spec: TableSpec, tables: Tables
) -> DataFrame:
    """Return each request with its typed columns, the first applicable `verdict` and its `reasons`."""
    typed = validate_payloads(requests, [spec]).select(
        *INTAKE_RECORDS.columns, "reasons", *typed_columns(spec)
    )
    is_invalid = size("reasons") > 0
    verdict = (
        when(is_invalid, "invalid")
        .when(size("orphan_reasons") > 0, "orphan")
        .otherwise("accepted")
    )
    reasons = when(is_invalid, col("reasons")).otherwise(col("orphan_reasons"))
    validated = with_orphan_reasons(typed, spec, tables).withColumns(
        {"verdict": verdict, "reasons": reasons}
    )
    validated = materialize(validated.drop("orphan_reasons"))
    for field in spec.fields:
        if field.unique:
            validated = materialize(
                _reject_duplicates(validated, field, tables[spec.name])
            )
    return validated


def _reject_duplicates(
    validated: DataFrame, field: Field, existing: DataFrame
) -> DataFrame:
    """Enforce uniqueness of `field`. Only otherwise accepted requests can make later ones duplicates."""
    duplicates = repeats(
        validated.where("verdict = 'accepted'"), field, "intake_id", existing
    ).withColumn("taken", lit(True))
    rejection = {"verdict": "duplicate", "reasons": [reason(field.name, "duplicate")]}
    overrides = {
        name: when(col("taken"), lit(value)).otherwise(col(name))
        for name, value in rejection.items()
    }
    return (
        validated.join(duplicates, "intake_id", "left")
        .withColumns(overrides)
        .drop("taken")
    )


def _append_accepted(
    draft: DraftVersion, spec: TableSpec, accepted: DataFrame
) -> DataFrame:
    """Append accepted rows with new ids. New stays are audit-logged with their submitter and time of receipt."""
    with_ids = with_new_ids(accepted, draft, spec.name, ["intake_id"])
    inserted = draft.append(
        spec.name,
        with_ids.select(*spec.columns, "intake_id", "verdict", "submitted_by"),
    )
    if spec is ADMISSIONS:
        log_admissions(draft, inserted, col("submitted_by"), col("created_at"))
    return inserted
