"""Admission volume and revenue per hospital. Only billed stays are included."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    lit,
    trunc,
)

from wardline.errors import RequestError
from wardline.functions.dates import month_label, month_start, year_bounds
from wardline.functions.labels import (
    count_matching,
    first_matching_label,
    alias_columns,
)
from wardline.functions.money import average, total, uncollected
from wardline.functions.stays import length_of_stay
from wardline.sources.tables import Tables

HOSPITAL_NOT_FOUND = "Error: Hospital not found."


def hospital_scorecard(
    tables: Tables, as_of: date, min_admissions: int = 3
) -> DataFrame:
    """Return volume, length of stay, revenue and acuity per hospital, sorted by revenue descending.

    Hospitals with fewer than `min_admissions` billed stays are excluded.
    """
    metrics = (
        tables.billed_stays()
        .groupBy("hospital_id")
        .agg(
            count("*").alias("total_admissions"),
            count_distinct("patient_id").alias("unique_patients"),
            average(length_of_stay(as_of), 10, 1).alias("avg_los_days"),
            total("total_amount").alias("total_revenue"),
            average("total_amount").alias("avg_bill_per_admission"),
            total("insurance_covered").alias("total_insured"),
            total("patient_paid").alias("total_patient_paid"),
            count_matching("status", "Critical").alias("critical_cases"),
            count_matching("test_results", "Abnormal").alias("abnormal_results"),
        )
        .where(col("total_admissions") >= min_admissions)
    )
    return (
        _select_hospital_attributes(tables)
        .join(metrics, "hospital_id")
        .orderBy(desc("total_revenue"), "hospital_id")
    )


def hospital_revenue(tables: Tables) -> DataFrame:
    """Return each hospital's revenue by payer and its outstanding balance."""
    metrics = (
        tables.billed_stays()
        .groupBy("hospital_id")
        .agg(
            count("*").alias("total_admissions"),
            count_distinct("patient_id").alias("unique_patients"),
            count_distinct("doctor_id").alias("active_doctors"),
            total("total_amount").alias("gross_revenue"),
            total("insurance_covered").alias("insurance_revenue"),
            total("patient_paid").alias("patient_revenue"),
            uncollected().alias("total_outstanding"),
            average("total_amount").alias("avg_bill"),
            count_matching("payment_status", "Pending").alias("pending_payments"),
            count_matching("status", "Critical").alias("critical_patients"),
        )
    )
    return _select_hospital_attributes(tables, "bed_capacity").join(
        metrics, "hospital_id"
    )


def hospital_revenue_summary(
    tables: Tables, hospital_id: int | None, year: int | None = None
) -> DataFrame:
    """Return one row of totals for a hospital's admissions in `year`, or in all years if `year` is None.

    Every status other than Paid counts as outstanding. Raises `RequestError` for an unknown hospital.
    """
    hospital_name, stays = _get_hospital_stays(tables, hospital_id, year)
    return stays.agg(
        lit(hospital_id).cast("long").alias("hospital_id"),
        lit(hospital_name).alias("hospital"),
        lit(year).cast("int").alias("report_year"),
        count("*").alias("total_admissions"),
        total("total_amount").alias("gross_revenue"),
        total("insurance_covered").alias("insured_amount"),
        total("patient_paid").alias("collected_from_patients"),
        uncollected().alias("uncollected"),
        count_matching("payment_status", "Paid").alias("fully_paid_bills"),
        count_if(col("payment_status") != "Paid").alias("outstanding_bills"),
    )


def hospital_revenue_monthly(
    tables: Tables, hospital_id: int | None, year: int | None = None
) -> DataFrame:
    """Aggregate the stays in `hospital_revenue_summary` by admission month, in chronological order."""
    _, stays = _get_hospital_stays(tables, hospital_id, year)
    return (
        stays.groupBy("hospital_id", month_start("admission_date").alias("month"))
        .agg(
            count("*").alias("admissions"),
            total("total_amount").alias("revenue"),
            total("insurance_covered").alias("insured"),
            total("patient_paid").alias("collected"),
        )
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def network_revenue_rollup(tables: Tables) -> DataFrame:
    """Roll up revenue and exact patient counts at hospital-month, hospital-year, hospital and network level."""
    periods = {
        "year": trunc("admission_date", "year"),
        "month": month_start("admission_date"),
    }
    aggregations = {
        "admissions": count("*"),
        "unique_patients": count_distinct("patient_id"),
        "gross_revenue": total("total_amount"),
        "insured_amount": total("insurance_covered"),
        "collected_from_patients": total("patient_paid"),
        "uncollected": uncollected(),
    }
    # The grouping columns are required, so a null in one of them means that it was rolled up.
    levels = {"month": "month", "year": "year", "hospital_id": "hospital"}
    return (
        tables.billed_stays()
        .withColumns(periods)
        .rollup("hospital_id", "year", "month")
        .agg(*alias_columns(aggregations))
        .select(
            first_matching_label(
                levels, lambda column: col(column).isNotNull(), "network"
            ).alias("level"),
            "hospital_id",
            coalesce(
                month_label("month"), date_format("year", "yyyy"), lit("all")
            ).alias("period"),
            *aggregations,
        )
    )


def _select_hospital_attributes(tables: Tables, *extra_columns: str) -> DataFrame:
    return tables.hospitals.selectExpr(
        "hospital_id", "hospital_name", "type as hospital_type", "state", *extra_columns
    )


def _get_hospital_stays(
    tables: Tables, hospital_id: int | None, year: int | None
) -> tuple[str, DataFrame]:
    hospital_filter = col("hospital_id") == lit(hospital_id)
    hospital = tables.hospitals.where(hospital_filter).select("hospital_name").first()
    if hospital is None:
        raise RequestError(HOSPITAL_NOT_FOUND)
    stays = tables.admitted_between(*year_bounds(year)).where(hospital_filter)
    return hospital.hospital_name, stays.join(tables.billing, "admission_id")
