"""Jobs that write audit log entries from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardline.changes.audit import LOGGED_CHANGES, log_changes
from wardline.changes.ids import join_ledger_rows
from wardline.sources.warehouse import Warehouse, read_tables


def audit_admission_inserts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append an audit entry for each admission insert in the feed; return the entries with their `change_id`."""
    return _append_audit_entries(spark, input_dir, output_dir, "INSERT")


def audit_status_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append an audit entry for each status change in the feed; return the entries with their `change_id`."""
    return _append_audit_entries(spark, input_dir, output_dir, "UPDATE")


def _append_audit_entries(
    spark: SparkSession, input_dir: str, output_dir: str | None, op: str
) -> DataFrame:
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        log_changes(
            draft,
            read_tables(spark, input_dir).admission_changes.where(col("op") == op),
        )
    return join_ledger_rows(draft[LOGGED_CHANGES], draft, "audit_log").where(
        col("operation") == op
    )
