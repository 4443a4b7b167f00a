"""Sample requests for each lookup, for demos or for smoke testing a newly loaded hospital network.

The SQL definitions of the lookups give the expected results for these requests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.combine import union_all
from wardline.plans import lookups, patients
from wardline.schema import STORED_TABLES
from wardline.sources.tables import empty
from wardline.sources.warehouse import read_tables

YEAR = 2023
PERIOD = (date(2022, 1, 1), date(2024, 12, 31))

# Schemas for the empty results returned when the network has no hospital or patient to look up.
_STAYS_SCHEMA = "admission_id bigint, patient_id bigint, admission_date date, medical_condition string"
_TOTALS_SCHEMA = """
    hospital_id bigint, hospital string, report_year int, total_admissions bigint,
    gross_revenue decimal(24,2), insured_amount decimal(24,2), collected_from_patients decimal(24,2),
    uncollected decimal(24,2), fully_paid_bills bigint, outstanding_bills bigint
"""
_MONTHLY_REVENUE_SCHEMA = """
    hospital_id bigint, month string, admissions bigint,
    revenue decimal(24,2), insured decimal(24,2), collected decimal(24,2)
"""
_DONOR_MATCHES_SCHEMA = """
    recipient_id bigint, donor_id bigint, donor_hospital_id bigint, recipient_hospital_id bigint,
    recipient_name string, recipient_blood_type string, donor_name string, donor_blood_type string,
    donor_age int, same_hospital int, donor_hospital string, match_priority string
"""


def sample_patient_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up three years of patient history by a lowercase surname."""
    return lookups.patient_history(spark, input_dir, "quorvane", *PERIOD)


def sample_patient_bill_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search three years of bills by a surname with a single-character wildcard."""
    return lookups.patient_bill_search(spark, input_dir, "qu_rvane", *PERIOD)


def sample_patient_name_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search patients by an uppercase, accented surname."""
    return lookups.patient_name_search(spark, input_dir, "QUÓRVANE")


def sample_patient_record_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export records for an uppercase, accented surname with a single-character wildcard."""
    return patients.patient_record_export(spark, input_dir, "QUÓR_ANE")


def sample_patients_with_condition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return patients admitted for a bronchial infection."""
    return lookups.patients_with_condition(spark, input_dir, "Bronchial Infection")


def sample_admissions_in_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return admissions in the sample year."""
    return lookups.admissions_in_year(spark, input_dir, YEAR)


def sample_patient_admissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return three years of admissions for the patient with the lowest ID."""
    patient_ids = _lowest_ids(spark, input_dir, "patients", 1)
    return _union_or_empty(
        spark,
        [
            lookups.patient_admissions(spark, input_dir, patient_id, *PERIOD)
            for patient_id in patient_ids
        ],
        _STAYS_SCHEMA,
    )


def sample_hospital_revenue_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return revenue totals for the fourth hospital by ID (sample year) and the first (all time)."""
    requests = _revenue_requests(spark, input_dir)
    return _union_or_empty(
        spark,
        [
            lookups.hospital_revenue_summary(spark, input_dir, *request)
            for request in requests
        ],
        _TOTALS_SCHEMA,
    )


def sample_hospital_revenue_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly revenue for the fourth hospital by ID (sample year) and the first (all time)."""
    requests = _revenue_requests(spark, input_dir)
    return _union_or_empty(
        spark,
        [
            lookups.hospital_revenue_monthly(spark, input_dir, *request)
            for request in requests
        ],
        _MONTHLY_REVENUE_SCHEMA,
    )


def sample_blood_donor_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return donor matches for the fourth and fifth patients by ID."""
    recipient_ids = _lowest_ids(spark, input_dir, "patients", 5)[3:]
    return _union_or_empty(
        spark,
        [
            lookups.blood_donor_match(spark, input_dir, recipient_id)
            for recipient_id in recipient_ids
        ],
        _DONOR_MATCHES_SCHEMA,
    )


def _revenue_requests(
    spark: SparkSession, input_dir: str
) -> list[tuple[int, int | None]]:
    hospital_ids = _lowest_ids(spark, input_dir, "hospitals", 4)
    return [(hospital_id, YEAR) for hospital_id in hospital_ids[3:]] + [
        (hospital_id, None) for hospital_id in hospital_ids[:1]
    ]


def _lowest_ids(
    spark: SparkSession, input_dir: str, table: str, limit: int
) -> list[int]:
    id_column = STORED_TABLES[table].id
    return [
        row[0]
        for row in read_tables(spark, input_dir)[table]
        .select(id_column)
        .orderBy(id_column)
        .take(limit)
    ]


def _union_or_empty(
    spark: SparkSession, dfs: list[DataFrame], schema: str
) -> DataFrame:
    return union_all(dfs) if dfs else empty(spark, schema)
