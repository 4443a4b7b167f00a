"""Change data capture (CDC) for admissions: merge the change feed, diff snapshots and build status history.

An admission's changes are ordered by `change_id` only. Timestamps can tie, and changes can be late or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    max_by,
    min_by,
    struct,
    when,
)

from wardline.changes.audit import is_audited
from wardline.functions.labels import matching_labels
from wardline.operators.timeline import Timeline
from wardline.schema import ADMISSIONS
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion

# Ledger table holding the last merged change for each admission, including deleted admissions.
LAST_CHANGES = "last_merged_changes"

# Admission columns whose values come from a change record.
STAY_VALUE_COLUMNS = [
    column
    for column in ADMISSIONS.columns
    if column not in ("admission_id", "created_at")
]


def get_latest_changes(
    changes: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return each admission's `last_change_id`, latest `change` (`op` and values) and `first_changed_at`.

    `applied` holds each admission's `last_change_id` from previous merges. If the feed has nothing newer,
    `change` is null, so a late change cannot overwrite a newer one or restore a deleted admission.
    """
    candidates = changes.select(
        "admission_id",
        "change_id",
        "changed_at",
        struct("op", *STAY_VALUE_COLUMNS).alias("change"),
    )
    if applied is not None:
        high_water_marks = applied.selectExpr(
            "admission_id", "last_change_id as change_id"
        )
        candidates = candidates.unionByName(high_water_marks, allowMissingColumns=True)
    return candidates.groupBy("admission_id").agg(
        F.max("change_id").alias("last_change_id"),
        max_by("change", struct("change_id", col("change").isNull())).alias("change"),
        F.min("changed_at").alias("first_changed_at"),
    )


def apply_changes(admissions: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the output of `get_latest_changes` and add `last_change_id`. Foreign keys are not validated.

    Admissions that do not exist yet are inserted with `created_at` set to their first change time. Using left
    and anti joins instead of a full outer join avoids shuffling the admissions when the feed is small.
    """
    change = col("change")
    is_upsert = change["op"] != "DELETE"
    merged_columns = [
        when(change.isNull(), col(name)).otherwise(change[name]).alias(name)
        for name in STAY_VALUE_COLUMNS
    ]
    retained = (
        admissions.join(latest_changes, "admission_id", "left")
        .where(change.isNull() | is_upsert)
        .select("admission_id", *merged_columns, "created_at", "last_change_id")
    )
    inserted = (
        latest_changes.where(is_upsert)
        .join(admissions, "admission_id", "left_anti")
        .selectExpr(
            "admission_id",
            "change.*",
            "first_changed_at as created_at",
            "last_change_id",
        )
        .drop("op")
    )
    return retained.unionByName(inserted)


def merge_changes(draft: DraftVersion, changes: DataFrame) -> DataFrame:
    """Merge `changes` into the admissions table, record each admission's last change, and return the table."""
    applied = draft[LAST_CHANGES] if LAST_CHANGES in draft else None
    latest_changes = draft.replace(LAST_CHANGES, get_latest_changes(changes, applied))
    return draft.replace("admissions", apply_changes(draft.admissions, latest_changes))


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two admissions snapshots.

    `audited` flags changes that require an audit entry. Differences in `created_at` are ignored.
    """
    before, after = col("before"), col("after")
    changed_columns = matching_labels(
        {name: ~before[name].eqNullSafe(after[name]) for name in STAY_VALUE_COLUMNS}
    )
    return (
        old.select("admission_id", struct(*STAY_VALUE_COLUMNS).alias("before"))
        .join(
            new.select("admission_id", struct(*STAY_VALUE_COLUMNS).alias("after")),
            "admission_id",
            "full",
        )
        .where(~before.eqNullSafe(after))
        .withColumns(
            {
                "op": when(before.isNull(), "INSERT")
                .when(after.isNull(), "DELETE")
                .otherwise("UPDATE"),
                "old_status": before["status"],
                "status": after["status"],
            }
        )
        .select(
            "admission_id",
            col("op").alias("operation"),
            when(col("op") == "UPDATE", array_join(changed_columns, ",")).alias(
                "changed_columns"
            ),
            "old_status",
            col("status").alias("new_status"),
            is_audited().alias("audited"),
        )
    )


def status_periods(changes: DataFrame) -> DataFrame:
    """Return each admission's status history (SCD Type 2). A period ends at the next status change or delete."""
    state = struct("status", (col("op") == "DELETE").alias("deleted")).alias("state")
    deduplicated = materialize(
        changes.select("admission_id", "change_id", "changed_at", state).distinct()
    )
    period_start_id = when(
        ~col("before.state").eqNullSafe(col("state")), col("change_id")
    )
    return (
        Timeline.of(deduplicated, "admission_id", ["change_id"])
        .following("next", "changed_at")
        .previous("before", "state")
        .max_before("earlier_first", period_start_id)
        .rows.where("not state.deleted")
        .groupBy(
            coalesce(period_start_id, "earlier_first").alias("first_change_id"),
            "admission_id",
            "state.status",
        )
        .agg(
            min_by("changed_at", "change_id").alias("valid_from"),
            max_by("next.changed_at", "change_id").alias("valid_to"),
            count("*").alias("changes"),
        )
    )
