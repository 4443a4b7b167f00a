"""Denormalized data mart with one row per stay, so analysts need not repeat the same six joins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnull, lit

from wardline.functions.money import balance, zero_if_null
from wardline.functions.stays import length_of_stay
from wardline.integrity.guard import treatment_totals
from wardline.operators.spread import shuffle_partitions
from wardline.sources.tables import Tables

PARTITION_COLUMNS = ("hospital_id", "is_open")

# Above this row count, the doctors table is joined without a broadcast hint.
MAX_BROADCAST_DOCTORS = 100_000

# Above this partition count, Spark tracks only the average shuffle block size, which hides skew from large hospitals.
_MAX_SIZED_PARTITIONS = 2000


def stay_mart(tables: Tables, as_of: date) -> DataFrame:
    """Return every stay with its patient, doctor, treatment and billing details.

    Missing values are null, except treatment counts and totals, which default to 0. Rows are rebalanced
    by `PARTITION_COLUMNS`. Small lookup tables are joined afterwards to keep their columns out of the shuffle.
    """
    insurers = tables.insurance_providers.selectExpr(
        "provider_id", "provider_name as insurer"
    )
    doctors = tables.doctors.selectExpr("doctor_id", "full_name as doctor_name")
    # Join patients last to keep their names out of the admission_id join, which uses the most memory.
    stays = (
        tables.admissions.join(
            treatment_totals(tables.treatments), "admission_id", "left"
        )
        .join(tables.billing, "admission_id", "left")
        .join(
            tables.patients.selectExpr("patient_id", "full_name as patient_name"),
            "patient_id",
            "left",
        )
    )
    if doctors.count() <= MAX_BROADCAST_DOCTORS:
        stays = _rebalance_for_write(stays).join(
            broadcast(doctors), "doctor_id", "left"
        )
    else:
        stays = _rebalance_for_write(stays.join(doctors, "doctor_id", "left"))
    return (
        stays.join(broadcast(insurers), "provider_id", "left")
        .join(
            broadcast(tables.hospitals.select("hospital_id", "hospital_name")),
            "hospital_id",
            "left",
        )
        .select(
            "admission_id",
            lit(as_of).alias("as_of"),
            "hospital_id",
            "hospital_name",
            "patient_id",
            "patient_name",
            "doctor_id",
            "doctor_name",
            "admission_date",
            "discharge_date",
            "is_open",
            length_of_stay(as_of).alias("los_days"),
            "admission_type",
            "medical_condition",
            "test_results",
            "status",
            zero_if_null("num_treatments").alias("num_treatments"),
            zero_if_null("treatment_total").alias("treatment_total"),
            "bill_id",
            "insurer",
            "total_amount",
            "insurance_covered",
            "patient_paid",
            balance().alias("outstanding_balance"),
            "payment_status",
            "payment_date",
        )
    )


def _rebalance_for_write(stays: DataFrame) -> DataFrame:
    """Add `is_open` and rebalance by `PARTITION_COLUMNS`. AQE splits skewed partitions across tasks."""
    num_partitions = min(shuffle_partitions(stays.sparkSession), _MAX_SIZED_PARTITIONS)
    return stays.withColumn("is_open", isnull("discharge_date")).hint(
        "rebalance", num_partitions, *PARTITION_COLUMNS
    )
