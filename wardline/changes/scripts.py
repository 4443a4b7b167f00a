"""Apply numbered INSERT statements with database semantics: in sequence, each one atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from wardline.changes.ids import next_id
from wardline.changes.statements import insert_rows
from wardline.integrity.columns import (
    AuditStamp,
    reason,
    collect_reasons,
    value_violation,
)
from wardline.integrity.guard import (
    BELOW_COST_REASON,
    is_below_cost,
    treatment_totals,
    with_treatment_total,
)
from wardline.integrity.keys import (
    normalized_key,
    prune_parent_tables,
    with_orphan_reasons,
)
from wardline.operators.claims import resolve_claims_in_order
from wardline.operators.combine import join_lookup, filter_by_batch_keys, union_all
from wardline.operators.numbering import with_row_number
from wardline.schema import ADMISSIONS, BILLING, TableSpec
from wardline.sources.insert_scripts import SCRIPT_ORDER, read_rows
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion

# Ledger table of statement outcomes, and quarantine table for rejected statements.
APPLIED_STATEMENTS = "applied_statements"
REJECTED_STATEMENTS = "refused_statements"

OUTCOME_SCHEMA = "table_name string, statement_no bigint, row_count bigint, committed boolean, first_id bigint, audit_rows bigint"
KEY_CONFLICT_REASON = "statement: an earlier one took one of its keys"
CORRUPT_PART_REASON = "statement: another of its parts cannot be read"

_STATEMENT_NO = "statement_no"


def apply_statements(
    draft: DraftVersion, spec: TableSpec, statements: DataFrame, stamp: AuditStamp
) -> None:
    """Apply one table's statements from `read_statements` in number order, skipping those already in the ledger.

    Only unique keys make a statement's outcome depend on other statements. All other constraints are therefore
    validated in bulk, and key conflicts are then resolved among the statements that pass.
    """
    processed = draft.get(APPLIED_STATEMENTS, OUTCOME_SCHEMA).where(
        col("table_name") == spec.name
    )
    corrupt_parts = statements.where(
        f"`table` is null and part is not null and (target = '{spec.name}') is not false"
    )
    statements = statements.where(col("table") == spec.name).join(
        processed, _STATEMENT_NO, "left_anti"
    )
    rows = materialize(read_rows(statements, spec, stamp))
    incomplete = corrupt_parts.select(
        _STATEMENT_NO, lit(CORRUPT_PART_REASON).alias("reason")
    )
    violation_dfs = [
        incomplete,
        _find_row_violations(draft, spec, rows),
        _find_key_violations(draft, spec, rows),
    ]
    violations = materialize(union_all(violation_dfs).distinct())
    valid_rows = rows.join(violations, _STATEMENT_NO, "left_anti")
    keys = array(
        *(concat(lit(f"{field.name} "), normalized_key(field)) for field in spec.keys)
    )
    claims = valid_rows.select(
        col(_STATEMENT_NO).alias("claimant"),
        explode(array_compact(keys)).alias("resource"),
    )
    conflicting = (
        claims.select("claimant")
        .distinct()
        .join(resolve_claims_in_order(claims), "claimant", "left_anti")
    )
    rejections = materialize(
        violations.union(conflicting.select("claimant", lit(KEY_CONFLICT_REASON)))
        .groupBy(_STATEMENT_NO)
        .agg(sort_array(collect_set("reason")).alias("reasons"))
    )
    accepted = materialize(
        _with_ids(
            draft, spec, materialize(rows.join(rejections, _STATEMENT_NO, "left_anti"))
        )
    )
    insert_rows(
        draft, spec.name, accepted.drop(_STATEMENT_NO), stamp=stamp, validate=False
    )
    quarantine(draft, statements.join(rejections, _STATEMENT_NO))
    draft.append(APPLIED_STATEMENTS, _summarize_outcomes(spec, rows, accepted))


def quarantine(draft: DraftVersion, statements: DataFrame) -> None:
    """Append statements and their `reasons` to `REJECTED_STATEMENTS`, unless already recorded from the same file."""
    rejected = statements.select("file", "table", _STATEMENT_NO, "statement", "reasons")
    digest = sha2(concat_ws("\n", "file", _STATEMENT_NO, "statement"), 256)
    draft.append_unseen(
        REJECTED_STATEMENTS, rejected.withColumn("digest", digest), "digest"
    )


def _find_row_violations(
    draft: DraftVersion, spec: TableSpec, rows: DataFrame
) -> DataFrame:
    validated = with_orphan_reasons(rows, spec, prune_parent_tables(rows, draft))
    violations = [value_violation(field, col(field.name)) for field in spec.fields[1:]]
    if spec is BILLING:
        validated = with_treatment_total(
            validated,
            filter_by_batch_keys(
                treatment_totals(draft.treatments), rows, "admission_id"
            ),
        )
        violations.append(when(is_below_cost(), BELOW_COST_REASON))
    violation_reasons = concat(collect_reasons(violations), "orphan_reasons")
    reasons = when(size("reasons") > 0, col("reasons")).otherwise(violation_reasons)
    return validated.select(_STATEMENT_NO, explode(reasons).alias("reason"))


def _find_key_violations(
    draft: DraftVersion, spec: TableSpec, rows: DataFrame
) -> DataFrame:
    """Find statements that contain a duplicate key or a key that already exists in the table."""
    violation_dfs = []
    for field in spec.keys:
        key = normalized_key(field).alias("key")
        incoming_keys = rows.select(_STATEMENT_NO, key).dropna()
        existing_keys = filter_by_batch_keys(
            draft[spec.name].select(key, lit(True).alias("taken")), incoming_keys, "key"
        )
        duplicates = join_lookup(
            incoming_keys.groupBy(_STATEMENT_NO, "key").count(), existing_keys, "key"
        ).where("count > 1 or taken")
        violation_dfs.append(
            duplicates.select(
                _STATEMENT_NO, lit(reason(field.name, "duplicate")).alias("reason")
            )
        )
    return union_all(violation_dfs)


def _with_ids(draft: DraftVersion, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Assign missing ids in script order, starting above all stored and explicitly supplied ids."""
    start_id = rows.agg(
        greatest(F.max(spec.id) + 1, lit(next_id(draft, spec.name)))
    ).first()[0]
    numbered = with_row_number(
        rows.where(isnull(spec.id)),
        [_STATEMENT_NO, "part", *SCRIPT_ORDER],
        spec.id,
        start_id,
    )
    return (
        rows.where(isnotnull(spec.id))
        .unionByName(numbered)
        .select(_STATEMENT_NO, *spec.columns)
    )


def _summarize_outcomes(
    spec: TableSpec, rows: DataFrame, accepted: DataFrame
) -> DataFrame:
    is_committed = col("first_id").isNotNull()
    return (
        rows.groupBy(_STATEMENT_NO)
        .agg(count("*").alias("row_count"))
        .join(
            accepted.groupBy(_STATEMENT_NO).agg(F.min(spec.id).alias("first_id")),
            _STATEMENT_NO,
            "left",
        )
        .select(
            lit(spec.name).alias("table_name"),
            _STATEMENT_NO,
            "row_count",
            is_committed.alias("committed"),
            "first_id",
            when(is_committed & lit(spec is ADMISSIONS), col("row_count"))
            .otherwise(0)
            .alias("audit_rows"),
        )
    )
