"""Match patients with potential blood donors among the other patients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    min_by,
    nullif,
    row_number,
    when,
)

from wardline.errors import RequestError
from wardline.functions.dates import age_on
from wardline.functions.money import zero_if_null
from wardline.functions.stays import is_in_care
from wardline.operators.combine import join_lookup
from wardline.schema import BLOOD_TYPES
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables

PATIENT_NOT_FOUND = "Error: Patient not found."

# Minimum and maximum donor age (inclusive).
DONOR_AGES = (18, 65)

# Match priority labels, based on whether the donor and recipient were admitted to the same hospital.
SAME_HOSPITAL_LABEL = "⭐ Priority — Same Hospital"
OTHER_HOSPITAL_LABEL = "   Available — Different Hospital"


def compatible_donor_types(recipient_type: str) -> list[str]:
    """Return the blood types that carry no antigen (A, B or Rh) that the recipient lacks."""
    if recipient_type not in BLOOD_TYPES:
        return []
    return [
        donor_type
        for donor_type in BLOOD_TYPES
        if set(donor_type) & set("AB+") <= set(recipient_type)
    ]


def blood_donor_match(tables: Tables, patient_id: int | None, as_of: date) -> DataFrame:
    """Return a patient's potential donors, one row per donor, donor hospital and recipient hospital.

    Same-hospital matches sort first, then by ascending donor age. Raises `RequestError` for an unknown
    patient.
    """
    is_recipient = col("patient_id") == lit(patient_id)
    recipient = (
        tables.patients.where(is_recipient).select("full_name", "blood_type").first()
    )
    if recipient is None:
        raise RequestError(PATIENT_NOT_FOUND)
    # The collected set is bounded by the number of hospitals, regardless of the recipient's stay count.
    recipient_hospitals = (
        tables.admissions.where(is_recipient).agg(collect_set("hospital_id")).scalar()
    )
    donors = tables.patients.where(
        ~is_recipient
        & _is_eligible_donor(as_of)
        & col("blood_type").isin(compatible_donor_types(recipient.blood_type))
    )
    is_same_hospital = col("hospital_id") == col("recipient_hospital_id")
    return (
        _hospitals_visited(tables)
        .join(donors, "patient_id")
        .join(tables.hospitals.select("hospital_id", "hospital_name"), "hospital_id")
        .withColumn("recipient_hospitals", recipient_hospitals)
        .withColumn("recipient_hospital_id", explode("recipient_hospitals"))
        .select(
            lit(patient_id).cast("long").alias("recipient_id"),
            col("patient_id").alias("donor_id"),
            col("hospital_id").alias("donor_hospital_id"),
            "recipient_hospital_id",
            lit(recipient.full_name).alias("recipient_name"),
            lit(recipient.blood_type).alias("recipient_blood_type"),
            col("full_name").alias("donor_name"),
            col("blood_type").alias("donor_blood_type"),
            age_on(as_of).alias("donor_age"),
            is_same_hospital.cast("int").alias("same_hospital"),
            col("hospital_name").alias("donor_hospital"),
            when(is_same_hospital, SAME_HOSPITAL_LABEL)
            .otherwise(OTHER_HOSPITAL_LABEL)
            .alias("match_priority"),
        )
        .orderBy(desc("same_hospital"), "donor_age", "donor_id")
    )


def open_stay_donor_supply(tables: Tables, as_of: date) -> DataFrame:
    """Return network and same-hospital donor counts and the youngest local donor for each patient in care.

    To avoid a pairwise join of recipients and donors, donors are counted per hospital and blood type,
    and a recipient who is an eligible donor is then subtracted from their own counts. The two
    youngest donors are kept in case the youngest is the recipient.
    """
    donors = materialize(
        _hospitals_visited(tables).join(
            tables.patients.where(_is_eligible_donor(as_of)).selectExpr(
                "patient_id", "dob", "blood_type as donor_type"
            ),
            "patient_id",
        )
    )
    exploded_recipient_types = explode(
        _compatible_recipient_types(col("donor_type"))
    ).alias("blood_type")
    group_keys = ["hospital_id", "blood_type"]
    network_counts = (
        donors.groupBy("donor_type")
        .agg(count_distinct("patient_id").alias("count"))
        .select("count", exploded_recipient_types)
        .groupBy("blood_type")
        .agg(F.sum("count").alias("in_network"))
    )
    local_counts = (
        donors.groupBy("hospital_id", "donor_type")
        .count()
        .select("*", exploded_recipient_types)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("in_hospital"))
    )
    candidates = _get_two_youngest_donors(donors, ["hospital_id", "donor_type"]).select(
        "*", exploded_recipient_types
    )
    youngest_donors = (
        _get_two_youngest_donors(candidates, group_keys)
        .groupBy(*group_keys)
        .agg(
            min_by("patient_id", "youth").alias("youngest"),
            F.max(when(col("youth") == 2, col("patient_id"))).alias("next_youngest"),
        )
    )
    recipients = tables.admissions.where(is_in_care()).join(
        tables.patients, "patient_id"
    )
    recipients_with_supply = join_lookup(
        join_lookup(
            recipients, local_counts.join(youngest_donors, group_keys), group_keys
        ),
        network_counts,
        "blood_type",
    )
    self_match_count = _is_eligible_donor(as_of).cast("int")
    return recipients_with_supply.select(
        "admission_id",
        "patient_id",
        "hospital_id",
        "blood_type",
        (zero_if_null("in_network") - self_match_count).alias("network_donors"),
        (zero_if_null("in_hospital") - self_match_count).alias("local_donors"),
        coalesce(nullif("youngest", "patient_id"), "next_youngest").alias(
            "youngest_local_donor_id"
        ),
    )


def _is_eligible_donor(as_of: date) -> Column:
    return age_on(as_of).between(*DONOR_AGES) & col("blood_type").isin(*BLOOD_TYPES)


def _compatible_recipient_types(donor_type: Column) -> Column:
    compatible_types = [
        when(donor_type.isin(compatible_donor_types(recipient_type)), recipient_type)
        for recipient_type in BLOOD_TYPES
    ]
    return array_compact(array(*compatible_types))


def _hospitals_visited(tables: Tables) -> DataFrame:
    return tables.admissions.select("patient_id", "hospital_id").distinct()


def _get_two_youngest_donors(donors: DataFrame, partition_keys: list[str]) -> DataFrame:
    age_rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(desc("dob"), "patient_id")
    )
    return donors.withColumn("youth", age_rank).where("youth <= 2")
