"""Jobs that merge duplicate patient registrations and export complete patient records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from wardline.functions.dates import utc_day
from wardline.operators.combine import join_lookup, union_all
from wardline.reports.quality import duplicate_patient_clusters
from wardline.reports.search import patient_records
from wardline.schema import PATIENTS, STORED_TABLES
from wardline.session import run_concurrently
from wardline.sources.folders import publish_folder
from wardline.sources.scratch import new_scratch_path, materialize
from wardline.sources.warehouse import DraftVersion, Warehouse, read_tables

# Maps every `patient_id` ever deleted by a merge to its `survivor_id`.
MERGED_PATIENTS = "merged_patients"

_BACKFILL_COLUMNS = ("contact_phone", "contact_email", "city", "state")


def patient_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate patients into their first registration, reassign their stays and delete the duplicates.

    Missing contact details are backfilled from the latest registration with a non-null value. Both tables
    and `MERGED_PATIENTS` are committed atomically. Returns all patients with counts of the `registrations`
    merged in this run, their total `stays`, and the reassigned `moved_stays`.
    """
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        duplicates = duplicate_patient_clusters(draft).where("patient_id != cluster_id")
        merges = materialize(
            duplicates.selectExpr("patient_id", "cluster_id as survivor_id")
        )
        stays = draft.admissions.join(merges, "patient_id", "left")
        written = draft.replace_each(
            {
                "patients": _build_surviving_records(draft.patients, merges),
                "admissions": stays.withColumn(
                    "patient_id", coalesce("survivor_id", "patient_id")
                ),
                MERGED_PATIENTS: _with_earlier_merges(draft, merges),
            }
        )
    count_exprs = count("*").alias("stays"), count("survivor_id").alias("moved_stays")
    with_counts = written["patients"].join(
        written["admissions"].groupBy("patient_id").agg(*count_exprs),
        "patient_id",
        "left",
    )
    return with_counts.fillna(0, ["stays", "moved_stays"])


def patient_record_export(
    spark: SparkSession, input_dir: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Export the complete records of patients matching a name pattern, ignoring case and accents.

    Each table's rows are written unchanged as plain Parquet to `<output_dir>/<table>`, and a rerun
    overwrites the entire export. Returns an index with each row's patient, stay, date, description and amount.
    """
    records = patient_records(read_tables(spark, input_dir), name)
    output_dir = output_dir or new_scratch_path(spark)

    def write_tables(folder: str) -> None:
        run_concurrently(
            spark,
            (
                partial(rows.write.parquet, f"{folder}/{table}")
                for table, rows in records.items()
            ),
        )

    publish_folder(spark, output_dir, write_tables)
    return _build_export_index(
        {table: spark.read.parquet(f"{output_dir}/{table}") for table in records}
    )


def _build_surviving_records(patients: DataFrame, merges: DataFrame) -> DataFrame:
    def latest_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), col("patient_id"))).alias(name)

    backfill_values = (
        patients.join(merges, "patient_id")
        .groupBy("survivor_id")
        .agg(
            struct(*map(latest_non_null, _BACKFILL_COLUMNS)).alias("others"),
            count("*").alias("deleted"),
        )
    )
    return (
        patients.join(merges, "patient_id", "left_anti")
        .join(
            backfill_values.withColumnRenamed("survivor_id", "patient_id"),
            "patient_id",
            "left",
        )
        .withColumns(
            {name: coalesce(name, f"others.{name}") for name in _BACKFILL_COLUMNS}
        )
        .selectExpr(*PATIENTS.columns, "1 + coalesce(deleted, 0) as registrations")
    )


def _with_earlier_merges(draft: DraftVersion, merges: DataFrame) -> DataFrame:
    """Combine new and earlier merges, remapping earlier survivors that have now been merged themselves."""
    earlier_merges = join_lookup(
        draft.get(MERGED_PATIENTS, merges.schema),
        merges.toDF("survivor_id", "next_id"),
        "survivor_id",
    )
    return merges.union(
        earlier_merges.select("patient_id", coalesce("next_id", "survivor_id"))
    )


def _build_export_index(exported: dict[str, DataFrame]) -> DataFrame:
    patient_lookup = exported["admissions"].select("admission_id", "patient_id")

    def with_patient_id(table: str, join_key: str = "admission_id") -> DataFrame:
        return join_lookup(
            exported[table].withColumnRenamed(join_key, "admission_id"),
            patient_lookup,
            "admission_id",
        )

    def to_index_rows(
        table: str,
        rows: DataFrame,
        record_date: Column,
        description_column: str,
        amount_expr: str = "null",
    ) -> DataFrame:
        return rows.select(
            lit(table).alias("source_table"),
            col(STORED_TABLES[table].id).alias("row_id"),
            "patient_id",
            "admission_id",
            record_date.alias("record_date"),
            col(description_column).alias("description"),
            expr(amount_expr).cast("decimal(12,2)").alias("amount"),
        )

    patients = exported["patients"].withColumn("admission_id", lit(None))
    return union_all(
        [
            to_index_rows("patients", patients, col("dob"), "full_name"),
            to_index_rows(
                "admissions",
                exported["admissions"],
                col("admission_date"),
                "medical_condition",
            ),
            to_index_rows(
                "treatments",
                with_patient_id("treatments"),
                col("treatment_date"),
                "treatment_name",
                "treatment_cost",
            ),
            to_index_rows(
                "billing",
                with_patient_id("billing"),
                col("payment_date"),
                "payment_status",
                "total_amount",
            ),
            to_index_rows(
                "audit_log",
                with_patient_id("audit_log", "record_id"),
                utc_day("changed_at"),
                "notes",
            ),
        ]
    )
