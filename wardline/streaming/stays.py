"""Streaming jobs over admission changes: the audit trail, the open stay board and daily patient flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from wardline.changes.audit import build_audit_entries, is_admission, status_changes_to
from wardline.functions.dates import MICROSECONDS_PER_HOUR, utc_day
from wardline.functions.labels import count_matching, alias_columns
from wardline.functions.stays import is_in_care
from wardline.operators.combine import latest_per_key
from wardline.sources.warehouse import DraftVersion, Warehouse
from wardline.streaming.runner import read_feed, run_stream

AUDIT_TRAIL = "audit_trail"
OPEN_STAY_BOARD = "open_stay_board"
DAILY_PATIENT_FLOW = "daily_patient_flow"

# A change is late if it is received more than an hour after it was made.
ON_TIME_THRESHOLD = MICROSECONDS_PER_HOUR

_BOARD_COLUMNS = (
    "admission_id",
    "patient_id",
    "hospital_id",
    "doctor_id",
    "admission_date",
    "room_number",
    "medical_condition",
    "test_results",
    "status",
    "last_change_id",
)


def audit_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append one entry to `AUDIT_TRAIL` for each incoming admission or status change.

    Using `change_id` as `log_id` avoids a counter and keeps IDs stable across replays. To apply the
    changes and write their entries to the stored audit log instead, run `stream_change_apply`.
    """
    changes = read_feed(spark, input_dir, "admission_changes", files_per_batch)
    entries = build_audit_entries(
        changes.withColumn("log_id", col("change_id")), "change_id", "log_id"
    )
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    return run_stream(
        AUDIT_TRAIL,
        entries,
        warehouse,
        _append_audit_trail,
        interval,
        once_per=["change_id"],
    )[AUDIT_TRAIL]


def stream_open_stay_board(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `OPEN_STAY_BOARD`, the table of open stays for critical or admitted patients.

    The board is initialized from the stored admissions. Streaming state retains the latest change for
    every stay, including closed and deleted ones, so an out-of-order change cannot reinsert them.
    """
    changes = read_feed(spark, input_dir, "admission_changes", files_per_batch)
    changes = changes.withColumnRenamed("change_id", "last_change_id").select(
        *_BOARD_COLUMNS, "op", "discharge_date"
    )
    latest_changes = latest_per_key(changes, ["admission_id"], "last_change_id")
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    return run_stream(
        OPEN_STAY_BOARD, latest_changes, warehouse, _update_board, interval
    )[OPEN_STAY_BOARD]


def stream_daily_patient_flow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `DAILY_PATIENT_FLOW`, the counts of each change type per hospital and UTC day.

    Changes are aggregated by event time, so a late-arriving change updates the day it was made.
    """
    changes = read_feed(spark, input_dir, "admission_changes", files_per_batch).select(
        "change_id",
        "hospital_id",
        "op",
        "old_status",
        "status",
        "changed_at",
        "received_at",
    )
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    output_tables = run_stream(
        DAILY_PATIENT_FLOW,
        changes,
        warehouse,
        _update_flow,
        interval,
        once_per=["change_id"],
    )
    return output_tables[DAILY_PATIENT_FLOW]


def _append_audit_trail(draft: DraftVersion, entries: DataFrame) -> None:
    draft.append(AUDIT_TRAIL, entries)


def _update_board(draft: DraftVersion, newest: DataFrame) -> None:
    if OPEN_STAY_BOARD in draft:
        board = draft[OPEN_STAY_BOARD]
    else:
        board = draft.admissions.where(is_in_care()).withColumn(
            "last_change_id", lit(None).cast("long")
        )
    unchanged = board.join(newest, "admission_id", "left_anti").select(*_BOARD_COLUMNS)
    still_open = newest.where(is_in_care() & (col("op") != "DELETE")).select(
        *_BOARD_COLUMNS
    )
    draft.replace(OPEN_STAY_BOARD, unchanged.unionByName(still_open))


def _update_flow(draft: DraftVersion, changes: DataFrame) -> None:
    """Add the batch counts to the totals. With only one row per hospital and day, the table is rewritten in full."""
    count_exprs = {
        "changes": count("*"),
        "admitted": count_if(is_admission()),
        "discharged": count_if(status_changes_to("Discharged")),
        "deceased": count_if(status_changes_to("Deceased")),
        "turned_critical": count_if(status_changes_to("Critical")),
        "deleted": count_matching("op", "DELETE"),
        "late_changes": count_if(
            unix_micros("received_at") - unix_micros("changed_at") > ON_TIME_THRESHOLD
        ),
    }
    batch_counts = changes.groupBy(
        "hospital_id", utc_day("changed_at").alias("change_date")
    ).agg(*alias_columns(count_exprs))
    combined_counts = batch_counts.unionByName(
        draft.get(DAILY_PATIENT_FLOW, batch_counts.schema)
    )
    totals = combined_counts.groupBy("hospital_id", "change_date").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    draft.replace(DAILY_PATIENT_FLOW, totals)
