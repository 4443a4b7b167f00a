"""Reports on returning patients: readmissions, episodes of care and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    struct,
    when,
    year,
)

from wardline.functions.dates import month_label, month_number, month_start
from wardline.functions.labels import first_matching_label
from wardline.functions.money import sum_or_zero
from wardline.functions.stays import READMISSION_DAYS, STAY_ORDER
from wardline.operators.timeline import Timeline
from wardline.sources.tables import Tables

# Flags keyed by maximum days since the last discharge (inclusive). Longer gaps get ROUTINE_FLAG.
READMISSION_FLAGS = {30: "🚨 30-Day Readmission", 90: "⚠️  90-Day Readmission"}
ROUTINE_FLAG = "Routine Admission"


def patient_timeline(tables: Tables) -> Timeline:
    """Return a timeline of each patient's stays in admission order."""
    return Timeline.of(tables.admissions, "patient_id", STAY_ORDER)


def readmissions(
    tables: Tables, flags: dict[int, str] = READMISSION_FLAGS
) -> DataFrame:
    """Return stays whose previous stay has a discharge date, flagged by days since discharge, shortest first."""
    gap_days = datediff("admission_date", "before.discharge_date")
    return (
        patient_timeline(tables)
        .previous("before", "discharge_date", "medical_condition")
        .rows.where(gap_days.isNotNull())
        .join(tables.patients.select("patient_id", "full_name"), "patient_id")
        .select(
            "admission_id",
            "patient_id",
            "full_name",
            "medical_condition",
            "admission_date",
            col("before.discharge_date").alias("prev_discharge_date"),
            gap_days.alias("days_since_last_discharge"),
            col("before.medical_condition").alias("prev_condition"),
            first_matching_label(
                flags, lambda max_days: gap_days <= max_days, ROUTINE_FLAG
            ).alias("readmission_flag"),
        )
        .orderBy("days_since_last_discharge", "admission_id")
    )


def hospital_readmission_rates(tables: Tables) -> DataFrame:
    """Return 30- and 90-day rates of readmission to any hospital, per discharging hospital and year."""
    gap_days = datediff("next.admission_date", "discharge_date")
    is_other_hospital = col("next.hospital_id") != col("hospital_id")
    return (
        patient_timeline(tables)
        .following("next", "admission_date", "hospital_id")
        .rows.where("discharge_date is not null")
        .groupBy("hospital_id", year("discharge_date").alias("discharge_year"))
        .agg(
            count("*").alias("discharges"),
            count_if(gap_days <= 30).alias("readmitted_30"),
            count_if(gap_days <= 90).alias("readmitted_90"),
            count_if((gap_days <= 30) & is_other_hospital).alias(
                "readmitted_30_elsewhere"
            ),
        )
        .selectExpr(
            "*",
            "readmitted_30 / discharges as rate_30",
            "readmitted_90 / discharges as rate_90",
        )
    )


def care_episodes(tables: Tables, max_gap_days: int = READMISSION_DAYS) -> DataFrame:
    """Sessionize each patient's stays into episodes of care.

    A stay continues an episode if it begins within `max_gap_days` of the previous stay's discharge.
    Every stay belongs to exactly one episode. `end_date` is null while any stay in the episode is open.
    """
    continues_episode = (
        datediff("admission_date", "before.discharge_date") <= max_gap_days
    )
    episode_start = when(continues_episode, None).otherwise(struct(*STAY_ORDER))
    stays = (
        patient_timeline(tables)
        .previous("before", "discharge_date")
        .max_before("earlier_first", episode_start)
        .rows.select(
            "admission_id",
            "patient_id",
            "hospital_id",
            "discharge_date",
            coalesce(episode_start, "earlier_first").alias("first"),
        )
    )
    return (
        stays.join(tables.billing, "admission_id", "left")
        .groupBy(
            col("first.admission_id").alias("first_admission_id"),
            "patient_id",
            col("first.admission_date").alias("start_date"),
        )
        .agg(
            when(count("discharge_date") == count("*"), F.max("discharge_date")).alias(
                "end_date"
            ),
            count("*").alias("stays"),
            count_distinct("hospital_id").alias("hospitals"),
            sum_or_zero("total_amount").alias("billed"),
        )
    )


def patient_cohort_returns(tables: Tables) -> DataFrame:
    """Compute monthly return rates and billed amounts for patient cohorts defined by first admission month."""
    # Both windows run after aggregation, so each window partition has at most one row per calendar month.
    patient_months = (
        tables.admissions.join(tables.billing, "admission_id", "left")
        .groupBy("patient_id", month_start("admission_date").alias("month"))
        .agg(count("*").alias("stays"), F.sum("total_amount").alias("billed"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("patient_id")))
    )
    cohort_months = patient_months.groupBy("cohort", "month").agg(
        count("*").alias("active_patients"),
        F.sum("stays").alias("stays"),
        sum_or_zero("billed").alias("billed"),
    )
    cohort_size = first("active_patients").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_months.select(
        month_label("cohort").alias("cohort_month"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_patients",
        "stays",
        (col("active_patients") / cohort_size).alias("return_rate"),
        "billed",
    )
