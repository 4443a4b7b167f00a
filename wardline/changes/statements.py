"""Bulk insert, update, delete and primary key update operations for any stored table.

Each statement operates on a `DraftVersion` with database semantics: defaults, id generation, column constraints,
unique keys, foreign keys, the below-cost billing check and audit logging. A single invalid row fails the whole
statement with an `IntegrityError` and leaves the draft unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wardline.changes.audit import log_admissions, log_status_changes
from wardline.changes.ids import with_new_ids
from wardline.errors import IntegrityError, SchemaError
from wardline.integrity.columns import AuditStamp, with_defaults
from wardline.integrity.guard import (
    BILL_BELOW_COST,
    is_below_cost,
    treatment_totals,
    with_treatment_total,
)
from wardline.integrity.keys import find_violations
from wardline.operators.combine import filter_by_batch_keys, union_all
from wardline.schema import (
    ADMISSIONS,
    BILLING,
    STORED_TABLES,
    OnDelete,
    TableSpec,
    get_child_references,
)
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion

_MAX_ERROR_EXAMPLES = 5


def _atomic(statement: Callable) -> Callable:
    """Roll back the draft if the statement fails, since statements validate rows after writing them."""

    @wraps(statement)
    def wrapper(draft: DraftVersion, *args, **kwargs):
        original_entries = dict(draft.entries)
        try:
            return statement(draft, *args, **kwargs)
        except Exception:
            draft.entries = original_entries
            raise

    return wrapper


@_atomic
def insert_rows(
    draft: DraftVersion,
    table: str,
    rows: DataFrame,
    order: Sequence[str] | None = None,
    stamp: AuditStamp | None = None,
    validate: bool = True,
) -> DataFrame:
    """Append `rows`, filling omitted columns with their defaults, and return the inserted rows.

    If there is no id column, ids are assigned by `order` (default: all input columns), which may include
    extra columns that are not stored. Disable `validate` only for rows that have already been validated.
    """
    spec = STORED_TABLES[table]
    stamp = stamp or AuditStamp()
    _require_known_columns(spec, set(rows.columns) - set(order or ()))
    order = order or rows.columns
    casts = {
        field.name: col(field.name).cast(field.type)
        for field in spec.fields
        if field.name in rows.columns
    }
    columns_to_validate = spec.columns if spec.id in rows.columns else spec.columns[1:]
    rows = with_defaults(rows.withColumns(casts), spec, stamp)
    if spec.id not in rows.columns:
        rows = with_new_ids(materialize(rows), draft, table, order)
    existing = draft[table]
    inserted = draft.append(table, rows.select(*spec.columns))
    if validate:
        if spec is BILLING:
            _reject_bills_below_cost(draft, inserted)
        _raise_on_violations(
            spec, find_violations(inserted, spec, draft, existing, columns_to_validate)
        )
    if spec is ADMISSIONS:
        log_admissions(draft, inserted, lit(stamp.user), lit(stamp.time))
    return inserted


@_atomic
def update_rows(
    draft: DraftVersion,
    table: str,
    where: Column,
    assignments: Mapping[str, object],
    stamp: AuditStamp | None = None,
) -> DataFrame:
    """Apply `assignments` (literals or column expressions) to the rows matching `where`.

    The condition and assignments are evaluated against pre-update values. Returns the whole table with an
    `updated` flag, plus `audited` for admissions. The below-cost billing check does not apply to updates.
    """
    spec = STORED_TABLES[table]
    stamp = stamp or AuditStamp()
    _require_known_columns(spec, assignments)
    if spec.id in assignments:
        raise SchemaError(
            f"Use change_keys to change {spec.id}, so that the references to it follow."
        )
    update_exprs = {"updated": coalesce(where, lit(False))}
    for field in spec.fields:
        if field.name in assignments:
            value = lit(assignments[field.name]).cast(field.type)
            update_exprs[field.name] = when(where, value).otherwise(col(field.name))
    if spec is ADMISSIONS:
        update_exprs["old_status"] = when(where, col("status"))
    rows = draft.rewrite(table, where, lambda df: df.withColumns(update_exprs))
    updated = materialize(rows.where("updated"))
    unchanged = rows.where("updated is not true")
    _raise_on_violations(
        spec, find_violations(updated, spec, draft, unchanged, assignments)
    )
    flags = ["updated is true as updated"]
    if spec is ADMISSIONS:
        log_status_changes(draft, updated, lit(stamp.user), lit(stamp.time))
        flags.append("(old_status != status) is true as audited")
    return rows.selectExpr(*spec.columns, *flags)


@_atomic
def delete_rows(
    draft: DraftVersion, table: str, where: Column, skip_referenced: bool = False
) -> dict[str, DataFrame]:
    """Delete the rows matching `where`. Deletes are not audited.

    A row referenced by an ON DELETE RESTRICT foreign key fails the whole statement, or is retained if
    `skip_referenced` is set. ON DELETE SET NULL foreign keys are set to null instead. Returns every
    changed table by name, with a `cleared` flag on the SET NULL child tables.
    """
    spec = STORED_TABLES[table]
    ids_to_delete = materialize(draft[table].where(where).select(spec.id))
    restricting_tables = [
        child
        for child, field in get_child_references(table)
        if field.on_delete is OnDelete.RESTRICT
    ]
    if restricting_tables:
        referenced_ids = union_all(
            draft[child.name].select(spec.id) for child in restricting_tables
        ).distinct()
        blocked_ids = referenced_ids.join(ids_to_delete, spec.id, "left_semi")
        if skip_referenced:
            ids_to_delete = materialize(
                ids_to_delete.join(blocked_ids, spec.id, "left_anti")
            )
        else:
            _raise_on_violations(
                spec, blocked_ids.withColumn("reason", lit("other rows refer to it"))
            )

    def nullify_foreign_keys(df: DataFrame) -> DataFrame:
        flagged = df.join(
            ids_to_delete.withColumn("cleared", lit(True)), spec.id, "left"
        )
        return flagged.withColumn(spec.id, when(col("cleared").isNull(), col(spec.id)))

    changed_tables = {
        table: draft.rewrite(
            table, where, lambda df: df.join(ids_to_delete, spec.id, "left_anti")
        )
    }
    for child, field in get_child_references(table):
        if field.on_delete is OnDelete.SET_NULL:
            rows = draft.rewrite(
                child.name, col(spec.id).isNotNull(), nullify_foreign_keys
            )
            changed_tables[child.name] = rows.selectExpr(
                *child.columns, "cleared is true as cleared"
            )
    return changed_tables


@_atomic
def change_keys(
    draft: DraftVersion, table: str, key_map: DataFrame
) -> dict[str, DataFrame]:
    """Update the primary keys of `table` from `key_map` (`old_id`, `new_id`) and cascade to all foreign keys.

    Ids may be swapped, but a mapping that creates duplicate ids or gives one row two new ids is rejected.
    Entries for nonexistent ids are ignored. Returns every rewritten table by name, with the previous key
    in `old_id` where it changed.
    """
    spec = STORED_TABLES[table]
    ids = draft[table].select(spec.id)
    requested = key_map.selectExpr(
        f"cast(old_id as bigint) as {spec.id}", "cast(new_id as bigint) as new_id"
    )
    id_mapping = materialize(requested.distinct().join(ids, spec.id, "left_semi"))
    remapped_ids = ids.join(id_mapping, spec.id, "left").select(
        coalesce("new_id", spec.id).alias(spec.id)
    )

    def find_duplicate_ids(rows: DataFrame, reason: str) -> DataFrame:
        return (
            rows.groupBy(spec.id)
            .count()
            .where("count > 1")
            .select(spec.id, lit(reason).alias("reason"))
        )

    violations = [
        id_mapping.where("new_id is null").select(
            spec.id, lit("its new id is null").alias("reason")
        ),
        find_duplicate_ids(id_mapping, "it has two new ids"),
        find_duplicate_ids(remapped_ids, "two rows would have this id"),
    ]
    _raise_on_violations(spec, union_all(violations))

    def remap_keys(name: str) -> DataFrame:
        rows = draft[name].join(id_mapping, spec.id, "left")
        old_id = when(col("new_id").isNotNull(), col(spec.id))
        rows = rows.withColumns(
            {"old_id": old_id, spec.id: coalesce("new_id", spec.id)}
        )
        return rows.select(*STORED_TABLES[name].columns, "old_id")

    table_names = [table, *(child.name for child, _ in get_child_references(table))]
    return draft.replace_each({name: remap_keys(name) for name in table_names})


def _require_known_columns(spec: TableSpec, columns: Iterable[str]) -> None:
    unknown = sorted(set(columns) - set(spec.columns))
    if unknown:
        raise SchemaError(f"{spec.name} has no column {', '.join(unknown)}.")


def _raise_on_violations(spec: TableSpec, violations: DataFrame) -> None:
    examples = violations.select(spec.id, "reason").take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(
            f"{spec.id} {row_id}: {reason}" for row_id, reason in examples
        )
        raise IntegrityError(f"The change to {spec.name} is refused. {details}")


def _reject_bills_below_cost(draft: DraftVersion, bills: DataFrame) -> None:
    totals = filter_by_batch_keys(
        treatment_totals(draft.treatments), bills, "admission_id"
    )
    if not with_treatment_total(bills, totals).where(is_below_cost()).isEmpty():
        raise IntegrityError(BILL_BELOW_COST)
