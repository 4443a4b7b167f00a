"""Audit log reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    nullif,
    regexp_extract,
    when,
)

from wardline.changes.audit import AUDITED_TABLE, STATUS_NOTE_PATTERN
from wardline.functions.dates import month_label, month_start, utc_day
from wardline.functions.labels import count_matching
from wardline.sources.tables import Tables

UNKNOWN = "unknown"


def recent_audit(tables: Tables, limit: int = 10) -> DataFrame:
    """Return the latest entries, newest first with null timestamps last, breaking ties by descending ID."""
    return tables.audit_log.orderBy(
        desc_nulls_last("changed_at"), desc("log_id")
    ).limit(limit)


def audit_trail_gaps(tables: Tables, audit_start_time: datetime) -> DataFrame:
    """Find stays with orphaned audit entries, duplicate INSERT entries or no INSERT entry.

    A missing entry is only reported for stays created at or after `audit_start_time`.
    """
    entry_counts = (
        _get_admission_audit_entries(tables)
        .groupBy(col("record_id").alias("admission_id"))
        .agg(
            count_matching("operation", "INSERT").alias("insert_entries"),
            count_matching("operation", "UPDATE").alias("update_entries"),
        )
    )
    insert_count = col("insert_entries")
    finding = (
        when(col("stored").isNull(), "stay_gone")
        .when(insert_count > 1, "logged_twice")
        .when(
            (insert_count == 0) & (col("created_at") >= lit(audit_start_time)),
            "not_logged",
        )
    )
    return (
        tables.admissions.selectExpr("admission_id", "created_at", "true as stored")
        .join(entry_counts, "admission_id", "full")
        .fillna(0, ["insert_entries", "update_entries"])
        .select(
            "admission_id", finding.alias("finding"), "insert_entries", "update_entries"
        )
        .where("finding is not null")
    )


def audit_status_transitions(tables: Tables) -> DataFrame:
    """Count stay status transitions per UTC month, parsed from the audit entries' notes."""

    def extract_status(group_index: int) -> Column:
        status = regexp_extract("notes", STATUS_NOTE_PATTERN, group_index)
        return coalesce(nullif(status, lit("")), lit(UNKNOWN))

    return (
        _get_admission_audit_entries(tables)
        .where("operation = 'UPDATE'")
        .groupBy(
            month_start(utc_day("changed_at")).alias("month"),
            extract_status(1).alias("old_status"),
            extract_status(2).alias("new_status"),
        )
        .agg(count("*").alias("entries"), count_distinct("record_id").alias("stays"))
        .withColumn("month", coalesce(month_label("month"), lit(UNKNOWN)))
    )


def _get_admission_audit_entries(tables: Tables) -> DataFrame:
    return tables.audit_log.where(col("table_name") == AUDITED_TABLE)
