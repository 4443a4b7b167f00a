"""Definitions of length of stay, condition and status shared by the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, lower

ACTIVE_STATUSES = ("Critical", "Admitted")
ENDED_STATUSES = ("Discharged", "Deceased")

# Stays are ordered by admission date, with the id as a tiebreaker.
STAY_ORDER = ("admission_date", "admission_id")

# An admission within this many days of a discharge is a readmission.
READMISSION_DAYS = 30


def length_of_stay(as_of: date) -> Column:
    """Return the days from admission to discharge, or to `as_of` for an open stay. Can be negative."""
    return datediff(coalesce("discharge_date", lit(as_of)), "admission_date")


def condition_key() -> Column:
    """Lowercase the manually entered condition for comparison. Accents and spaces remain significant."""
    return lower("medical_condition")


def is_in_care() -> Column:
    """Return whether the stay has an active status and no discharge date."""
    return col("discharge_date").isNull() & col("status").isin(*ACTIVE_STATUSES)


def is_emergency() -> Column:
    return col("admission_type") == "Emergency"
