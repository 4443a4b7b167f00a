"""Search for patients by name or condition and retrieve their records.

Spark cannot estimate a search's selectivity in advance and would shuffle whole tables for the joins,
so matching rows are materialized first. A small result is then broadcast, and the large tables are
scanned without a shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from wardline.changes.audit import AUDITED_TABLE
from wardline.errors import RequestError
from wardline.functions.dates import age_on
from wardline.functions.stays import condition_key, length_of_stay
from wardline.functions.text import fold_case_and_accents, matches_pattern
from wardline.operators.combine import join_lookup
from wardline.schema import STORED_TABLES
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables

NAME_IS_EMPTY = "Error: Patient name cannot be empty."


def patient_history(
    tables: Tables,
    name: str | None,
    as_of: date,
    start: date | None = None,
    end: date | None = None,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return all treatments in the billed stays of patients whose name contains the pattern `name`, sorted by date.

    Bill amounts repeat for each treatment of a stay. Raises `RequestError` for a blank name, which
    would match every patient.
    """
    stays = _stays_by_name(tables, _require_name(name), start, end, ignore_accents)
    treatments = tables.treatments.join(stays, "admission_id", "left_semi")
    return (
        join_lookup(
            treatments,
            stays.join(tables.billing, "admission_id"),
            "admission_id",
            "inner",
        )
        .join(
            tables.doctors.selectExpr(
                "doctor_id", "full_name as doctor_name", "specialization"
            ),
            "doctor_id",
        )
        .join(tables.hospitals.select("hospital_id", "hospital_name"), "hospital_id")
        .orderBy("admission_date", "treatment_date", "treatment_id")
        .select(
            "treatment_id",
            "patient_id",
            col("full_name").alias("patient_name"),
            age_on(as_of).alias("age"),
            "blood_type",
            "admission_id",
            "admission_date",
            "discharge_date",
            length_of_stay(as_of).alias("los_days"),
            "admission_type",
            "medical_condition",
            "test_results",
            col("status").alias("admission_status"),
            "doctor_name",
            "specialization",
            "hospital_name",
            "treatment_name",
            "medication",
            "treatment_cost",
            col("outcome").alias("treatment_outcome"),
            "total_amount",
            "insurance_covered",
            "patient_paid",
            "payment_status",
        )
    )


def patient_bill_search(
    tables: Tables,
    name: str,
    start: date | None = None,
    end: date | None = None,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return billed stays of patients whose name contains the pattern, within an inclusive admission date range."""
    billed_stays = _stays_by_name(tables, name, start, end, ignore_accents).join(
        tables.billing, "admission_id"
    )
    return billed_stays.select(
        "admission_id",
        "full_name",
        "admission_date",
        "medical_condition",
        "total_amount",
    )


def patient_name_search(tables: Tables, name: str) -> DataFrame:
    """Return patients whose name contains `name` as a literal substring, ignoring case and accents."""
    name_filter = fold_case_and_accents(col("full_name")).contains(
        fold_case_and_accents(lit(name))
    )
    return tables.patients.where(name_filter).select(
        "patient_id", "full_name", "dob", "blood_type"
    )


def patients_with_condition(tables: Tables, condition: str) -> DataFrame:
    """Return the distinct patients ever admitted for `condition`."""
    matched_stays = tables.admissions.where(condition_key() == lower(lit(condition)))
    # Deduplicate patient IDs first, because Spark cannot split skewed partitions on the right side of a semi join.
    return tables.patients.join(
        matched_stays.select("patient_id").distinct(), "patient_id", "left_semi"
    ).select("patient_id", "full_name", "blood_type")


def patient_records(tables: Tables, name: str | None) -> dict[str, DataFrame]:
    """Return all rows, keyed by table, for patients whose name contains the pattern, ignoring case and accents."""
    matches = materialize(
        tables.patients.where(
            matches_pattern("full_name", _require_name(name), ignore_accents=True)
        )
    )
    stays = materialize(tables.admissions.join(matches, "patient_id", "left_semi"))
    audit_entries = tables.audit_log.where(col("table_name") == AUDITED_TABLE)
    records = {
        "patients": matches,
        "admissions": stays,
        "treatments": tables.treatments.join(stays, "admission_id", "left_semi"),
        "billing": tables.billing.join(stays, "admission_id", "left_semi"),
        "audit_log": audit_entries.join(
            stays, col("record_id") == col("admission_id"), "left_semi"
        ),
    }
    return {
        table: df.select(*STORED_TABLES[table].columns) for table, df in records.items()
    }


def _require_name(name: str | None) -> str:
    if name is None or not name.strip(" "):
        raise RequestError(NAME_IS_EMPTY)
    return name


def _stays_by_name(
    tables: Tables,
    name: str,
    start: date | None,
    end: date | None,
    ignore_accents: bool,
) -> DataFrame:
    matches = tables.patients.where(matches_pattern("full_name", name, ignore_accents))
    patients = materialize(
        matches.select("patient_id", "full_name", "dob", "blood_type")
    )
    return materialize(tables.admitted_between(start, end).join(patients, "patient_id"))
