"""Build and append audit log entries for admission changes.

Inserts and status transitions are logged. Deletes, updates to other columns, and transitions
to or from a null status are not. The expressions here use the change feed's columns and work on
both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from wardline.changes.ids import next_id
from wardline.operators.numbering import with_row_number
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion

# Ledger table mapping each logged `change_id` to its `log_id`.
LOGGED_CHANGES = "logged_changes"

_NEXT_LOG_ID_KEY = "log id after the last append"

# Table name and note templates for audit entries. Placeholders are change feed column names.
AUDITED_TABLE = "Admissions"
ADMISSION_NOTE = (
    "Patient ID {patient_id} admitted to Hospital ID {hospital_id} on {admission_date}"
    " | Condition: {medical_condition} | Type: {admission_type}"
)
STATUS_NOTE = (
    'Status changed from "{old_status}" to "{status}" for Patient ID {patient_id}'
    " | Condition: {medical_condition}"
)

# Extracts the old and new status from a rendered `STATUS_NOTE`.
STATUS_NOTE_PATTERN = r'\AStatus changed from "([^"]+)" to "([^"]+)"'


def is_admission() -> Column:
    return col("op") == "INSERT"


def is_status_change() -> Column:
    return (col("op") == "UPDATE") & (col("old_status") != col("status"))


def status_changes_to(status: str) -> Column:
    """Return a condition matching transitions to `status` from a different status."""
    return is_status_change() & (col("status") == status)


def is_audited() -> Column:
    return coalesce(is_admission() | is_status_change(), lit(False))


def build_audit_entries(changes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return audit entries for the audited `changes`, with `passthrough_columns` first and no `log_id` yet."""
    return changes.where(is_admission() | is_status_change()).select(
        *passthrough_columns,
        lit(AUDITED_TABLE).alias("table_name"),
        col("op").alias("operation"),
        col("admission_id").alias("record_id"),
        "changed_by",
        "changed_at",
        when(is_admission(), _render_template(ADMISSION_NOTE))
        .otherwise(_render_template(STATUS_NOTE))
        .alias("notes"),
    )


def append_entries(
    draft: DraftVersion, entries: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Assign sequential log ids to `entries`, sorted by `order`, and append them to the audit log."""
    first_id = next_id(draft, "audit_log", draft.progress.get(_NEXT_LOG_ID_KEY))
    count = entries.count()
    draft.progress[_NEXT_LOG_ID_KEY] = first_id + count
    return draft.append(
        "audit_log", with_row_number(entries, order, "log_id", first_id, count)
    )


def log_changes(draft: DraftVersion, changes: DataFrame) -> None:
    """Append an audit entry for each audited change that has not been logged yet."""
    entries = build_audit_entries(changes, "change_id").distinct()
    if LOGGED_CHANGES in draft:
        # Ids are mostly increasing, so filtering on the minimum change id lets the scan skip most of the ledger.
        min_change_id = changes.agg(F.min("change_id")).first()[0]
        already_logged = draft[LOGGED_CHANGES].where(
            col("change_id") >= lit(min_change_id)
        )
        entries = entries.join(already_logged, "change_id", "left_anti")
    appended = append_entries(draft, materialize(entries), ["change_id"])
    draft.append(LOGGED_CHANGES, appended.select("change_id", "log_id"))


def log_admissions(
    draft: DraftVersion, admissions: DataFrame, changed_by: Column, changed_at: Column
) -> None:
    """Append an audit entry for each new admission."""
    changes = admissions.withColumns(
        {
            "op": lit("INSERT"),
            "old_status": lit(None),
            "changed_by": changed_by,
            "changed_at": changed_at,
        }
    )
    append_entries(draft, build_audit_entries(changes), ["record_id"])


def log_status_changes(
    draft: DraftVersion, admissions: DataFrame, changed_by: Column, changed_at: Column
) -> None:
    """Append an audit entry for each admission whose `status` differs from its `old_status`."""
    changes = admissions.withColumns(
        {"op": lit("UPDATE"), "changed_by": changed_by, "changed_at": changed_at}
    )
    append_entries(draft, build_audit_entries(changes), ["record_id"])


def _render_template(template: str) -> Column:
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if column:
            parts.append(col(column).cast("string"))
    return concat(*parts)
