"""Streaming job that applies the change feed to stored stays and the audit log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardline.changes.audit import AUDITED_TABLE, log_changes
from wardline.changes.feed import LAST_CHANGES, apply_changes, get_latest_changes
from wardline.functions.labels import matching_labels
from wardline.integrity.columns import reason
from wardline.integrity.keys import prune_parent_tables, with_orphan_reasons
from wardline.operators.combine import join_lookup, filter_by_batch_keys
from wardline.schema import ADMISSIONS
from wardline.session import run_concurrently
from wardline.sources.scratch import materialize
from wardline.sources.tables import Tables
from wardline.sources.warehouse import DraftVersion, Version, Warehouse
from wardline.streaming.runner import read_feed, run_stream

REJECTED_CHANGES = "refused_changes"
REFERENCED_STAYS = "referenced_stays"
PATIENT_IDS = "patient_ids"

STILL_REFERENCED_REASON = reason("admission_id", "a treatment or bill refers to it")


def stream_change_apply(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update stored stays and the audit log atomically, rejecting changes that violate referential integrity.

    A stay with a treatment or bill cannot be deleted, and other changes must not reference an unknown patient,
    hospital, doctor or department. Violations go to `REJECTED_CHANGES`. The accepted change with the highest
    id determines a stay's state, and each accepted change is audited like a statement. A stay that is not
    yet stored is treated as created by its earliest change in the micro-batch that introduces it.

    Returns one row per stored or changed stay, with its `present` flag, status, discharge date,
    and counts of rejected changes and audit log entries.
    """
    warehouse = Warehouse(spark, output_dir, copy_of=input_dir)
    warehouse.run_once(
        REFERENCED_STAYS,
        warehouse.current.fingerprint("patients", "treatments", "billing"),
        _partition_tables,
    )
    changes = read_feed(spark, input_dir, "admission_changes", files_per_batch)
    return _get_stay_states(
        run_stream(
            "change_apply",
            changes,
            warehouse,
            _apply_changes,
            interval,
            once_per=["change_id"],
        )
    )


def _partition_tables(draft: DraftVersion) -> None:
    """Partition the lookup and target tables so micro-batches avoid full scans of large tables."""
    stay_count = draft.admissions.count()
    stay_key = ["admission_id"]
    referenced_stays = (
        draft.treatments.select(stay_key)
        .union(draft.billing.select(stay_key))
        .distinct()
    )
    layouts = [
        (REFERENCED_STAYS, referenced_stays, stay_key, stay_count),
        (
            PATIENT_IDS,
            draft.patients.select("patient_id"),
            ["patient_id"],
            draft.patients.count(),
        ),
    ]
    if not draft.entry("admissions").partitioning:
        layouts.append(("admissions", draft.admissions, stay_key, stay_count))
    run_concurrently(
        draft.spark, (partial(draft.arrange, *layout) for layout in layouts)
    )


def _apply_changes(draft: DraftVersion, changes: DataFrame) -> None:
    validated_df = materialize(_with_rejection_reasons(draft, changes))
    accepted_df = validated_df.where("size(reasons) = 0")
    write_rejected = partial(
        draft.append, REJECTED_CHANGES, validated_df.where("size(reasons) > 0")
    )
    run_concurrently(
        draft.spark,
        [
            write_rejected,
            partial(_merge_changes, draft, accepted_df),
            partial(log_changes, draft, accepted_df),
        ],
    )


def _with_rejection_reasons(draft: DraftVersion, changes: DataFrame) -> DataFrame:
    parent_tables = Tables(
        lambda name: (
            draft.around(PATIENT_IDS, changes) if name == "patients" else draft[name]
        )
    )
    referenced_stays = filter_by_batch_keys(
        draft.around(REFERENCED_STAYS, changes), changes, "admission_id"
    )
    validated_df = with_orphan_reasons(
        changes, ADMISSIONS, prune_parent_tables(changes, parent_tables)
    )
    validated_df = join_lookup(
        validated_df,
        referenced_stays.withColumn("referenced", lit(True)),
        "admission_id",
    )
    delete_violations = matching_labels({STILL_REFERENCED_REASON: col("referenced")})
    reasons = when(col("op") == "DELETE", delete_violations).otherwise(
        col("orphan_reasons")
    )
    return validated_df.select(*changes.columns, reasons.alias("reasons"))


def _merge_changes(draft: DraftVersion, changes: DataFrame) -> None:
    applied_changes = None
    if LAST_CHANGES in draft:
        applied_changes = filter_by_batch_keys(
            draft.around(LAST_CHANGES, changes), changes, "admission_id"
        )
    latest_changes = materialize(get_latest_changes(changes, applied_changes))
    draft.rewrite_around(
        "admissions", latest_changes, lambda stays: apply_changes(stays, latest_changes)
    )
    draft.put(LAST_CHANGES, latest_changes, ["admission_id"])


def _get_stay_states(snapshot: Version) -> DataFrame:
    """Return the current state of each stay. Deleted stays are included because they remain in `LAST_CHANGES`."""
    stays = snapshot.admissions.selectExpr(
        "admission_id", "true as present", "status", "discharge_date"
    )
    rejection_counts = (
        snapshot[REJECTED_CHANGES]
        .groupBy("admission_id")
        .agg(count("*").alias("refused_changes"))
    )
    audit_stats = (
        snapshot.audit_log.where(col("table_name") == AUDITED_TABLE)
        .groupBy(col("record_id").alias("admission_id"))
        .agg(
            count("*").alias("log_entries"), F.max("changed_at").alias("last_logged_at")
        )
    )
    return (
        stays.join(
            snapshot[LAST_CHANGES].select("admission_id"), "admission_id", "full"
        )
        .join(rejection_counts, "admission_id", "full")
        .join(audit_stats, "admission_id", "left")
        .fillna({"present": False, "refused_changes": 0, "log_entries": 0})
    )
