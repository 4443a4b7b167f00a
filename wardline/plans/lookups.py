"""Lookup jobs that run against an input directory. See the underlying report functions for output details."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.defaults import AS_OF
from wardline.reports import donors, hospitals, search, stays
from wardline.sources.warehouse import read_tables


def patient_history(
    spark: SparkSession,
    input_dir: str,
    name: str,
    start: date | None = None,
    end: date | None = None,
    as_of: date = AS_OF,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return treatment history for patients matching a partial name, optionally filtered by admission date."""
    return search.patient_history(
        read_tables(spark, input_dir), name, as_of, start, end, ignore_accents
    )


def patient_bill_search(
    spark: SparkSession,
    input_dir: str,
    name: str,
    start: date | None = None,
    end: date | None = None,
    ignore_accents: bool = False,
) -> DataFrame:
    """Return billed stays for patients matching a name pattern, optionally filtered by admission date."""
    return search.patient_bill_search(
        read_tables(spark, input_dir), name, start, end, ignore_accents
    )


def patient_name_search(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Return patients matching a partial name, ignoring case and accents."""
    return search.patient_name_search(read_tables(spark, input_dir), name)


def patients_with_condition(
    spark: SparkSession, input_dir: str, condition: str
) -> DataFrame:
    """Return patients who were ever admitted for the given condition."""
    return search.patients_with_condition(read_tables(spark, input_dir), condition)


def admissions_in_year(spark: SparkSession, input_dir: str, year: int) -> DataFrame:
    """Return all admissions in the given calendar year."""
    return stays.admissions_in_year(read_tables(spark, input_dir), year)


def patient_admissions(
    spark: SparkSession,
    input_dir: str,
    patient_id: int,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return a patient's stays, optionally filtered by admission date."""
    return stays.patient_admissions(
        read_tables(spark, input_dir), patient_id, start, end
    )


def hospital_revenue_summary(
    spark: SparkSession, input_dir: str, hospital_id: int, year: int | None = None
) -> DataFrame:
    """Return a hospital's revenue totals, optionally filtered by admission year."""
    return hospitals.hospital_revenue_summary(
        read_tables(spark, input_dir), hospital_id, year
    )


def hospital_revenue_monthly(
    spark: SparkSession, input_dir: str, hospital_id: int, year: int | None = None
) -> DataFrame:
    """Return a hospital's monthly revenue, optionally filtered by admission year."""
    return hospitals.hospital_revenue_monthly(
        read_tables(spark, input_dir), hospital_id, year
    )


def blood_donor_match(
    spark: SparkSession, input_dir: str, patient_id: int, as_of: date = AS_OF
) -> DataFrame:
    """Return compatible blood donors for a patient, ranking donors from the same hospital first."""
    return donors.blood_donor_match(read_tables(spark, input_dir), patient_id, as_of)
