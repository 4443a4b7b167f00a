"""Load a warehouse from Parquet files with schema constraints enforced, or from INSERT scripts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, time
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    sort_array,
    when,
)

from wardline.changes.ids import with_new_ids
from wardline.changes.scripts import (
    APPLIED_STATEMENTS,
    OUTCOME_SCHEMA,
    apply_statements,
    quarantine,
)
from wardline.changes.statements import insert_rows
from wardline.defaults import AS_OF
from wardline.errors import RequestError
from wardline.functions.dates import to_day
from wardline.functions.labels import count_matching, first_matching_label
from wardline.integrity.columns import AuditStamp
from wardline.integrity.keys import find_violations
from wardline.operators.combine import union_all
from wardline.schema import STORED_TABLES, TableSpec
from wardline.session import run_concurrently
from wardline.sources.file_schemas import check_file_schemas
from wardline.sources.insert_scripts import (
    SCRIPT_ORDER,
    read_rows,
    read_statements,
    write_scripts,
)
from wardline.sources.scratch import materialize
from wardline.sources.warehouse import DraftVersion, Version, Warehouse, read_tables

SCRIPT_ERRORS = "script_errors"

# Partition keys for tables that grow and are updated, so that small changes rewrite little data.
PARTITION_KEYS = {
    "patients": ["patient_id"],
    "admissions": ["admission_id"],
    "treatments": ["admission_id"],
    "billing": ["admission_id"],
}


def rejected_table(table: str) -> str:
    """Return the quarantine name for `table`. It holds rows rejected by `database_load`, with their `reasons`."""
    return f"{table}_rejected"


def database_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the nine tables into a new warehouse, quarantining rows that violate a constraint.

    Rejections cascade to child rows. All files are validated against their declared schemas before
    anything is written. Each table is committed as it completes, and a restart on the same input
    loads only the remaining tables. Returns each table's row counts and next available id.
    """
    source = read_tables(spark, input_dir)
    checks = (
        partial(check_file_schemas, spark, source.entry(name).folders, spec)
        for name, spec in STORED_TABLES.items()
    )
    run_concurrently(spark, checks)
    warehouse = Warehouse(spark, output_dir)
    fingerprint = source.fingerprint(*STORED_TABLES)
    if (
        warehouse.current.number
        and fingerprint not in warehouse.current.progress.values()
    ):
        # The ledgers would no longer match the tables, and an interrupted load would mix old and new data.
        raise RequestError(
            f"{warehouse.root} holds other data. Load into a new folder."
        )
    sizes = dict(source.row_counts(STORED_TABLES).collect())

    def load_once(table: str) -> None:
        warehouse.run_once(
            f"load {table}",
            fingerprint,
            partial(_load_table, STORED_TABLES[table], source[table], sizes),
        )

    for ready_tables in _tables_in_dependency_order():
        run_concurrently(spark, (partial(load_once, table) for table in ready_tables))
    return _load_counts(sizes, warehouse.current)


def export_scripts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tables: Sequence[str] = tuple(STORED_TABLES),
) -> DataFrame:
    """Export each table as INSERT scripts to a new folder `<output_dir>/<table>`; return the row counts."""
    source = read_tables(spark, input_dir)
    run_concurrently(
        spark,
        (
            partial(
                write_scripts, source[name], STORED_TABLES[name], f"{output_dir}/{name}"
            )
            for name in tables
        ),
    )
    return source.row_counts(tables)


def load_scripts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Overwrite warehouse tables with rows from the INSERT scripts found recursively under `input_dir`.

    Missing ids are assigned in script order. Statements and rows that cannot be parsed are written
    to `SCRIPT_ERRORS` and returned. Values are cast but not validated; run `database_load` on the
    result to validate them.

    With `append`, rows are instead inserted parents first, with all constraints, the billing guard
    and audit logging applied. A single violation rejects all rows.
    """
    statements = materialize(read_statements(spark, input_dir))
    stamp = AuditStamp()
    errors = [
        _get_invalid_statements(statements).select(
            "file", col("statement").alias("text"), "reasons"
        )
    ]
    with Warehouse(spark, output_dir).update() as draft:
        for spec in _get_target_tables(statements):
            rows = materialize(read_rows(statements, spec, stamp))
            errors.append(
                rows.where("size(reasons) > 0").select("file", "text", "reasons")
            )
            parsed = rows.where("size(reasons) = 0").select(
                *spec.columns, *SCRIPT_ORDER
            )
            with_id, without_id = parsed.dropna(subset=spec.id), parsed.where(
                isnull(spec.id)
            ).drop(spec.id)
            if append:
                for subset in (with_id, without_id):
                    insert_rows(draft, spec.name, subset, SCRIPT_ORDER, stamp)
            else:
                _replace_from_scripts(draft, spec, with_id, without_id)
        return draft.replace(SCRIPT_ERRORS, union_all(errors))


def apply_scripts(
    spark: SparkSession,
    input_dir: str,
    scripts_dir: str,
    output_dir: str | None = None,
    run_date: date | str = AS_OF,
) -> DataFrame:
    """Apply each numbered INSERT statement in `scripts_dir` atomically to the stored tables.

    Parent tables are processed first, and each table's statements run in numeric order. Column constraints,
    unique keys, foreign keys and the billing guard are enforced, and new stays are audit-logged. Rejected,
    unparsable or unnumbered statements are quarantined. Numbers already processed for a table are skipped.
    `run_date`, which may be "today", is used as the current date in scripts. Returns the outcome of
    every statement processed so far.
    """
    statements = materialize(read_statements(spark, scripts_dir))
    stamp = AuditStamp(time=datetime.combine(to_day(run_date), time(), UTC))
    numbered = statements.where("statement_no is not null")
    unnumbered = statements.where(
        col("table").isin(*STORED_TABLES) & isnull("statement_no")
    )
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        quarantine(
            draft,
            _get_invalid_statements(statements).union(
                unnumbered.withColumn("reasons", lit(["no number"]))
            ),
        )
        for spec in _get_target_tables(numbered):
            apply_statements(draft, spec, numbered, stamp)
    return draft.get(APPLIED_STATEMENTS, OUTCOME_SCHEMA)


def _get_target_tables(statements: DataFrame) -> list[TableSpec]:
    """Return the specs of the stored tables that the statements insert into, parents first."""
    target_names = {
        row.table
        for row in statements.where(col("table").isin(*STORED_TABLES))
        .select("table")
        .distinct()
        .collect()
    }
    return [
        STORED_TABLES[table]
        for ready_tables in _tables_in_dependency_order()
        for table in ready_tables
        if table in target_names
    ]


def _get_invalid_statements(statements: DataFrame) -> DataFrame:
    table = col("table")
    reason = when(table.isNull(), "not a readable INSERT").when(
        ~table.isin(*STORED_TABLES), "unknown table"
    )
    return statements.where(reason.isNotNull()).withColumn("reasons", array(reason))


def _tables_in_dependency_order() -> Iterator[tuple[str, ...]]:
    """Yield groups of tables in topological order; each group references only earlier groups."""
    sorter = TopologicalSorter(
        {
            name: [field.parent for field in spec.references]
            for name, spec in STORED_TABLES.items()
        }
    )
    sorter.prepare()
    while sorter.is_active():
        ready_tables = sorter.get_ready()
        yield ready_tables
        sorter.done(*ready_tables)


def _load_table(
    spec: TableSpec, rows: DataFrame, sizes: Mapping[str, int], draft: DraftVersion
) -> None:
    # Rejections are usually few. Materializing them lets Spark broadcast them and avoid shuffling full rows.
    rejections = materialize(
        find_violations(rows, spec, draft, sizes=sizes)
        .groupBy(col(spec.id).alias("rejected_id"))
        .agg(sort_array(collect_set("reason")).alias("reasons"))
    )
    is_rejected = col(spec.id).eqNullSafe(col("rejected_id"))
    valid = rows.join(rejections, is_rejected, "left_anti")
    rejected = rows.join(rejections, is_rejected)
    write_valid = partial(
        draft.arrange,
        spec.name,
        valid,
        PARTITION_KEYS.get(spec.name, ()),
        sizes[spec.name],
    )
    run_concurrently(
        draft.spark,
        [
            write_valid,
            partial(
                draft.replace, rejected_table(spec.name), rejected.drop("rejected_id")
            ),
        ],
    )


def _load_counts(sizes: Mapping[str, int], version: Version) -> DataFrame:
    table_names = version.spark.range(1).select(
        explode(lit(list(STORED_TABLES))).alias("table_name")
    )
    status_dfs = []
    for name, spec in STORED_TABLES.items():
        rows_by_status = {
            "loaded": version[name],
            "rejected": version[rejected_table(name)],
        }
        for status, rows in rows_by_status.items():
            status_dfs.append(
                rows.selectExpr(
                    f"'{name}' as table_name", f"'{status}' as fate", f"{spec.id} as id"
                )
            )
    return (
        union_all(status_dfs)
        .unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            first_matching_label(sizes, lambda name: col("table_name") == name, 0)
            .cast("long")
            .alias("rows_read"),
            count_matching("fate", "loaded").alias("rows_loaded"),
            count_matching("fate", "rejected").alias("rows_rejected"),
            coalesce(F.max(when(col("fate") == "loaded", col("id"))) + 1, lit(1)).alias(
                "next_id"
            ),
        )
    )


def _replace_from_scripts(
    draft: DraftVersion, spec: TableSpec, with_id: DataFrame, without_id: DataFrame
) -> None:
    draft.replace(spec.name, with_id.select(*spec.columns))
    if not without_id.isEmpty():
        draft.append(
            spec.name,
            with_new_ids(without_id, draft, spec.name, SCRIPT_ORDER).select(
                *spec.columns
            ),
        )
