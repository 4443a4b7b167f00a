"""Data quality checks for rows that pass schema validation but distort the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    inline,
    lit,
    regexp_replace,
    struct,
    unix_date,
    when,
)

from wardline.functions.labels import matching_labels
from wardline.functions.money import TOTAL_TYPE, known_balance, zero_if_null
from wardline.functions.stays import ACTIVE_STATUSES, ENDED_STATUSES, condition_key
from wardline.functions.text import normalize_case_and_spaces
from wardline.operators.combine import join_lookup
from wardline.operators.components import connected_components
from wardline.operators.timeline import Timeline
from wardline.reports.returns import patient_timeline
from wardline.schema import ADMISSIONS, TREATMENTS
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables


def stay_consistency_checks(tables: Tables) -> DataFrame:
    """Return one row per stay and violated consistency rule. A missing parent row is not a violation."""
    admission_date = col("admission_date")
    discharge_date = col("discharge_date")
    status = col("status")
    rules = {
        "ends_before_start": discharge_date < admission_date,
        "before_birth": admission_date < col("dob"),
        "open_but_ended": discharge_date.isNull() & status.isin(*ENDED_STATUSES),
        "closed_but_active": discharge_date.isNotNull() & status.isin(*ACTIVE_STATUSES),
        "doctor_elsewhere": col("doctor_hospital") != col("hospital_id"),
        "department_elsewhere": col("department_hospital") != col("hospital_id"),
        "overlaps_earlier": col("in_care_until") > admission_date,
    }
    open_end_sentinel = date_add(lit(date.max), 1)
    return (
        patient_timeline(tables)
        .max_before("in_care_until", coalesce(discharge_date, open_end_sentinel))
        .rows.join(tables.patients.select("patient_id", "dob"), "patient_id", "left")
        .join(
            tables.doctors.selectExpr("doctor_id", "hospital_id as doctor_hospital"),
            "doctor_id",
            "left",
        )
        .join(
            tables.departments.selectExpr(
                "department_id", "hospital_id as department_hospital"
            ),
            "department_id",
            "left",
        )
        .select(
            "admission_id",
            explode(matching_labels(rules)).alias("rule"),
            "patient_id",
            "hospital_id",
        )
    )


def bill_consistency_checks(tables: Tables) -> DataFrame:
    """Return one row per bill and violated consistency rule on its amounts, status and dates.

    Null amounts are treated as 0. Rules that depend on a missing stay or insurer are skipped.
    """
    covered = zero_if_null("insurance_covered")
    status = col("payment_status")
    payment_date = col("payment_date")
    rules = {
        "negative_total": col("total_amount") < 0,
        "overpaid": known_balance() < 0,
        "covered_without_insurer": (covered > 0) & col("provider_id").isNull(),
        "covered_over_limit": covered > col("max_coverage"),
        "paid_with_balance": (status == "Paid") & (known_balance() > 0),
        "paid_without_date": (status == "Paid") & payment_date.isNull(),
        "dated_but_unpaid": status.isin("Pending", "Rejected")
        & payment_date.isNotNull(),
        "paid_before_admission": payment_date < col("admission_date"),
    }
    return (
        tables.billing.join(tables.admissions, "admission_id", "left")
        .join(tables.insurance_providers, "provider_id", "left")
        .select(
            "bill_id",
            explode(matching_labels(rules)).alias("rule"),
            "admission_id",
            "hospital_id",
        )
    )


def duplicate_stays(tables: Tables) -> DataFrame:
    """Find groups of duplicate stays with the same patient, hospital, admission date and condition.

    `excess_billed` is the group's total billed amount minus its largest bill.
    """
    return (
        tables.admissions.join(tables.billing, "admission_id", "left")
        .groupBy(
            "patient_id",
            "hospital_id",
            "admission_date",
            condition_key().alias("medical_condition"),
        )
        .agg(
            F.min("admission_id").alias("first_admission_id"),
            count("*").alias("copies"),
            count("bill_id").alias("bills"),
            zero_if_null(F.sum("total_amount") - F.max("total_amount"))
            .cast(TOTAL_TYPE)
            .alias("excess_billed"),
        )
        .where("copies > 1")
    )


def duplicate_treatment_charges(tables: Tables) -> DataFrame:
    """Find groups of treatments that differ only by ID, with the excess cost of the duplicates."""
    return (
        tables.treatments.groupBy(*TREATMENTS.columns[1:])
        .agg(
            F.min("treatment_id").alias("first_treatment_id"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .select(
            "first_treatment_id",
            "admission_id",
            "treatment_name",
            "treatment_date",
            "treatment_cost",
            "copies",
            (col("treatment_cost") * (col("copies") - 1))
            .cast(TOTAL_TYPE)
            .alias("excess_cost"),
        )
    )


def duplicate_patient_clusters(tables: Tables) -> DataFrame:
    """Return each patient with the ID (lowest patient ID) and size of its cluster of duplicate records.

    Records are matched transitively on email, or on date of birth plus either name or phone number.
    Records that share a match key are linked only to the lowest ID among them, so even a placeholder
    value shared by millions produces just one edge per patient.
    """
    key_columns = ["kind", "born", "text"]
    match_keys = tables.patients.select(
        "patient_id", inline(_patient_match_keys())
    ).where("text != ''")
    shared_keys = (
        match_keys.groupBy(*key_columns)
        .agg(F.min("patient_id").alias("lowest_id"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = join_lookup(match_keys, shared_keys, key_columns, "inner").where(
        "patient_id != lowest_id"
    )
    members = connected_components(
        edges.selectExpr("lowest_id as a", "patient_id as b")
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    patient_clusters = join_lookup(
        members, clusters, "component", "inner"
    ).withColumnRenamed("node", "patient_id")
    return tables.patients.join(patient_clusters, "patient_id", "left").select(
        "patient_id",
        coalesce("lowest", "patient_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def resolve_patient_identities(tables: Tables) -> Tables:
    """Return the tables with stays remapped to canonical (lowest) patient IDs, so reports count each person once."""
    duplicates = materialize(
        duplicate_patient_clusters(tables).where("patient_id != cluster_id")
    )
    stays = (
        tables.admissions.join(duplicates, "patient_id", "left")
        .withColumn("patient_id", coalesce("cluster_id", "patient_id"))
        .select(*ADMISSIONS.columns)
    )
    return Tables(lambda name: stays if name == "admissions" else tables[name])


def change_feed_gaps(tables: Tables) -> DataFrame:
    """Find change events that are inconsistent with the prior state, which indicates a missing event.

    The prior state is the stay's previous change or, for its first change, the stored row if there is one.
    """
    changes = tables.admission_changes.select(
        "admission_id", "change_id", "op", "old_status", "status"
    )
    stored = tables.admissions.select(
        "admission_id", struct(lit("INSERT").alias("op"), "status").alias("stored")
    )
    prior_state = coalesce("previous", "stored")
    existed = coalesce(prior_state["op"] != "DELETE", lit(False))
    is_insert = col("op") == "INSERT"
    gap_type = (
        when(is_insert & existed, "delete_missing")
        .when(~is_insert & ~existed, "insert_missing")
        .when(
            ~is_insert & ~col("old_status").eqNullSafe(prior_state["status"]),
            "update_missing",
        )
    )
    timeline = Timeline.of(
        materialize(changes.distinct()), "admission_id", ["change_id"]
    )
    return (
        join_lookup(
            timeline.previous("previous", "op", "status").rows, stored, "admission_id"
        )
        .withColumns({"finding": gap_type, "known_status": prior_state["status"]})
        .where("finding is not null")
        .select("change_id", "admission_id", "finding", "known_status", "old_status")
    )


def unique_key_conflicts(tables: Tables) -> DataFrame:
    """Find stays that would have more than one bill if every submission were inserted into `billing`."""
    return (
        tables.bill_submissions.where("admission_id is not null")
        .groupBy("admission_id")
        .agg(
            count_distinct("submission_id").alias("submissions"),
            F.min("submission_id").alias("first_submission_id"),
            F.max("submission_id").alias("last_submission_id"),
        )
        .join(
            tables.billing.selectExpr("admission_id", "bill_id as stored_bill_id"),
            "admission_id",
            "left",
        )
        .where("submissions > 1 or stored_bill_id is not null")
    )


def _patient_match_keys() -> Column:
    """Build an array of normalized email, name and phone match keys. Unusable keys have empty or null `text`."""
    phone_digits = regexp_replace("contact_phone", "[^0-9]+", "")
    dob_days = unix_date("dob")
    dob_placeholder = lit(0)
    match_keys = {
        "email": (dob_placeholder, normalize_case_and_spaces("contact_email")),
        "name": (dob_days, normalize_case_and_spaces("full_name")),
        "phone": (dob_days, when(col("contact_phone").rlike("[1-9]"), phone_digits)),
    }
    return array(
        *(
            struct(lit(key_type).alias("kind"), dob.alias("born"), value.alias("text"))
            for key_type, (dob, value) in match_keys.items()
        )
    )
