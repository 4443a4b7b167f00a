"""Jobs that modify the admissions table or track its changes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from wardline.changes.feed import diff_snapshots, merge_changes, status_periods
from wardline.changes.ids import next_id
from wardline.changes.statements import change_keys, delete_rows, update_rows
from wardline.defaults import AS_OF
from wardline.functions.stays import STAY_ORDER
from wardline.operators.combine import union_all
from wardline.operators.numbering import with_row_number
from wardline.schema import STORED_TABLES
from wardline.sources.tables import Tables
from wardline.sources.warehouse import Warehouse, read_tables

STATUS_HISTORY = "admission_status_history"

CLEARED_FOR_DISCHARGE = "discharge_date is null and test_results = 'Normal' and (status is null or status = 'Admitted')"
PAST_RETENTION = "discharge_date < date '2023-01-01'"


def admission_changes_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into admissions; return the table with `last_change_id`."""
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        return merge_changes(draft, read_tables(spark, input_dir).admission_changes)


def admission_status_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the status history of each admission in the change feed, one row per status period."""
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        return draft.replace(
            STATUS_HISTORY,
            status_periods(read_tables(spark, input_dir).admission_changes),
        )


def compare_snapshots(
    spark: SparkSession,
    input_dir: str,
    earlier_dir: str,
    earlier_version: int | None = None,
) -> DataFrame:
    """Return the admissions diff from `earlier_dir` (at `earlier_version`, if given) to `input_dir`."""
    earlier_tables = read_tables(spark, earlier_dir, earlier_version)
    return diff_snapshots(
        earlier_tables.admissions, read_tables(spark, input_dir).admissions
    )


def discharge_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    where: str = CLEARED_FOR_DISCHARGE,
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Mark admissions matching the SQL predicate `where` as discharged on `as_of`, or set `values` instead if given.

    Status changes are written to the audit log. Returns all admissions with `updated` and `audited` flags.
    """
    values = values or {"status": "Discharged", "discharge_date": as_of}
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        return update_rows(draft, "admissions", expr(where), values)


def admissions_purge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    where: str = PAST_RETENTION,
) -> DataFrame:
    """Delete admissions matching the SQL predicate `where`, unless a bill or treatment references them.

    Returns the remaining admissions with a `delete_refused` flag.
    """
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        remaining_df = delete_rows(
            draft, "admissions", expr(where), skip_referenced=True
        )["admissions"]
    return remaining_df.withColumn("delete_refused", coalesce(expr(where), lit(False)))


def admission_key_cascade(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    key_map_dir: str | None = None,
    hospital_id: int | None = None,
) -> DataFrame:
    """Update admission IDs and cascade them to treatments and bills; return one row per updated row.

    `key_map_dir` contains a Parquet mapping of `old_id` to `new_id`. If it is omitted, the admissions of
    `hospital_id` get new IDs in admission order. `hospital_id` defaults to the lowest one in admissions.
    """
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        key_map = (
            spark.read.parquet(key_map_dir)
            if key_map_dir
            else _build_id_mapping(draft, hospital_id)
        )
        updated_tables = change_keys(draft, "admissions", key_map)
    return union_all(
        df.where("old_id is not null").select(
            lit(table).alias("table_name"),
            col("old_id" if table == "admissions" else STORED_TABLES[table].id).alias(
                "row_id"
            ),
            col("old_id").alias("old_admission_id"),
            col("admission_id").alias("new_admission_id"),
        )
        for table, df in updated_tables.items()
    )


def _build_id_mapping(tables: Tables, hospital_id: int | None) -> DataFrame:
    if hospital_id is None:
        hospital_id = tables.admissions.agg(F.min("hospital_id")).first()[0]
    admissions = tables.admissions.where(col("hospital_id") == lit(hospital_id))
    numbered_df = with_row_number(
        admissions, STAY_ORDER, "new_id", next_id(tables, "admissions")
    )
    return numbered_df.selectExpr("admission_id as old_id", "new_id")
