"""Stay-level reports, monthly admission trends and daily bed occupancy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from wardline.functions.dates import age_on, month_label, month_start, year_bounds
from wardline.functions.labels import first_matching_label
from wardline.functions.money import average, zero_if_null, percent
from wardline.functions.stays import is_emergency, is_in_care, length_of_stay
from wardline.sources.tables import Tables

# The next clinical action for each test result. Stays without a result get NO_RESULT_ACTION.
CLINICAL_ACTIONS = {
    "Normal": "Cleared for Discharge",
    "Abnormal": "Needs Immediate Attention",
    "Inconclusive": "Further Tests Required",
}
NO_RESULT_ACTION = "Awaiting Results"


def admission_summary(tables: Tables, as_of: date) -> DataFrame:
    """Return every stay with patient age, care team, length of stay and next clinical action, newest first."""
    hospitals = tables.hospitals.select("hospital_id", "hospital_name", "state")
    doctors = tables.doctors.selectExpr(
        "doctor_id", "full_name as doctor_name", "specialization"
    )
    departments = tables.departments.selectExpr(
        "department_id", "dept_name as department"
    )
    action = first_matching_label(
        CLINICAL_ACTIONS, lambda result: col("test_results") == result, NO_RESULT_ACTION
    )
    sort_keys = [desc("admission_date"), "admission_id"]
    # Range-partition before the joins widen the rows. Broadcast joins preserve the partitioning for the final sort.
    return (
        tables.patient_stays()
        .repartitionByRange(*sort_keys)
        .join(hospitals, "hospital_id")
        .join(doctors, "doctor_id")
        .join(departments, "department_id")
        .select(
            "admission_id",
            "patient_id",
            "patient_name",
            age_on(as_of).alias("current_age"),
            "blood_type",
            "hospital_name",
            "state",
            "doctor_name",
            "specialization",
            "department",
            "admission_date",
            "discharge_date",
            length_of_stay(as_of).alias("los_days"),
            "admission_type",
            "medical_condition",
            "test_results",
            col("status").alias("admission_status"),
            action.alias("clinical_action"),
        )
        .orderBy(*sort_keys)
    )


def critical_patients(tables: Tables, as_of: date) -> DataFrame:
    """Return open, billed stays with status Critical or Admitted, including patient and doctor contact details."""
    patients = tables.patients.selectExpr(
        "patient_id", "full_name as patient_name", "blood_type", "contact_phone"
    )
    doctors = tables.doctors.selectExpr(
        "doctor_id", "full_name as doctor_name", "contact_email as doctor_email"
    )
    return (
        tables.billed_stays()
        .where(is_in_care())
        .join(patients, "patient_id")
        .join(tables.hospitals.select("hospital_id", "hospital_name"), "hospital_id")
        .join(doctors, "doctor_id")
        .select(
            "admission_id",
            "patient_id",
            "patient_name",
            "blood_type",
            "contact_phone",
            "admission_date",
            length_of_stay(as_of).alias("days_admitted"),
            "medical_condition",
            "room_number",
            "admission_type",
            "test_results",
            "hospital_name",
            "doctor_name",
            "doctor_email",
            "total_amount",
            "payment_status",
        )
    )


def admission_trends(tables: Tables, as_of: date) -> DataFrame:
    """Compare monthly admissions with the previous, next, first and peak months, skipping months with none."""
    monthly = tables.admissions.groupBy(
        month_start("admission_date").alias("month")
    ).agg(
        count("*").alias("total_admissions"),
        count_if(is_emergency()).alias("emergency_count"),
        average(length_of_stay(as_of), 10, 1).alias("avg_los"),
    )
    # The aggregation leaves one row per calendar month, so an unpartitioned window is safe.
    month_window = Window.orderBy("month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume = col("total_admissions")
    prev_volume = lag(volume).over(month_window)
    return monthly.select(
        month_label("month").alias("adm_month"),
        volume,
        "emergency_count",
        "avg_los",
        prev_volume.alias("prev_month_admissions"),
        lead(volume).over(month_window).alias("next_month_admissions"),
        (volume - prev_volume).alias("mom_change"),
        percent(volume - prev_volume, prev_volume, 16, 1).alias("mom_change_pct"),
        first(volume).over(unbounded_window).alias("first_month_baseline"),
        F.max(volume).over(unbounded_window).alias("peak_month_admissions"),
    ).orderBy("adm_month")


def admissions_in_year(tables: Tables, year: int) -> DataFrame:
    """Return the unmodified admission rows for one calendar year."""
    return tables.admitted_between(*year_bounds(year))


def patient_admissions(
    tables: Tables,
    patient_id: int | None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return a patient's stays within an inclusive admission date range, or no rows for an unknown patient."""
    return (
        tables.admitted_between(start, end)
        .where(col("patient_id") == lit(patient_id))
        .select("admission_id", "patient_id", "admission_date", "medical_condition")
    )


def daily_bed_occupancy(tables: Tables, start: date, end: date) -> DataFrame:
    """Return admissions, discharges and occupied beds per hospital for each day from `start` to `end`.

    A stay occupies a bed from its admission date (inclusive) to its discharge date (exclusive). The census
    is a running sum over admission and discharge events, so long stays generate no extra rows.
    """
    occupies_bed = coalesce(
        col("discharge_date") > col("admission_date"), lit(True)
    ).cast("int")
    admission = struct(col("admission_date").alias("day"), lit(True).alias("arrives"))
    discharge = struct(col("discharge_date").alias("day"), lit(False).alias("arrives"))
    is_admission = col("arrives")
    in_period = col("day") >= lit(start)
    daily_deltas = (
        tables.admissions.select(
            "hospital_id",
            occupies_bed.alias("beds"),
            inline(array(admission, discharge)),
        )
        .where(col("day") <= lit(end))
        .groupBy("hospital_id", greatest("day", lit(start)).alias("census_date"))
        .agg(
            count_if(in_period & is_admission).alias("admitted"),
            count_if(in_period & ~is_admission).alias("discharged"),
            F.sum(when(is_admission, col("beds")).otherwise(-col("beds"))).alias(
                "beds_taken"
            ),
        )
    )
    date_spine = tables.hospitals.select(
        "hospital_id",
        "bed_capacity",
        explode(sequence(lit(start), lit(end))).alias("census_date"),
    )
    occupied_beds = zero_if_null(
        F.sum("beds_taken").over(
            Window.partitionBy("hospital_id").orderBy("census_date")
        )
    )
    return date_spine.join(daily_deltas, ["hospital_id", "census_date"], "left").select(
        "hospital_id",
        "census_date",
        zero_if_null("admitted").alias("admitted"),
        zero_if_null("discharged").alias("discharged"),
        occupied_beds.alias("occupied_beds"),
        try_divide(occupied_beds, "bed_capacity").alias("occupancy"),
    )
