"""Publish reports as materialized tables or named views."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wardline.defaults import AS_OF
from wardline.functions.dates import to_day
from wardline.functions.money import sum_or_zero
from wardline.operators.combine import union_all
from wardline.reports import (
    bills,
    conditions,
    hospitals,
    mart,
    patients,
    reach,
    returns,
    stays,
    workforce,
)
from wardline.schema import STORED_TABLES
from wardline.session import run_concurrently
from wardline.sources.folders import read_publish_label, publish_folder
from wardline.sources.joined import joined_once
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import Tables
from wardline.sources.warehouse import Warehouse, read_tables

PATIENT_SKETCHES = "patient_sketches"
STAY_MART = "stay_mart"

_SUITE_INPUTS = [table for table in STORED_TABLES if table != "audit_log"]
_VIEW_INPUTS = ("patients", "admissions", "billing", "hospitals", "doctors")
_BILLED_COLUMNS = {
    "vw_patient_dashboard": "lifetime_billing",
    "vw_hospital_revenue": "gross_revenue",
    "vw_critical_patients": "total_amount",
}


def report_suite_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each of the twelve analytical reports to `<output_dir>/<report>`, and return their row counts.

    Each report is published atomically as a plain Parquet folder. A restart with the same date and
    input files skips reports that are already published.
    """
    tables = read_tables(spark, input_dir)
    output_dir = output_dir or new_scratch_path(spark)
    fingerprint = f"{as_of} {tables.fingerprint(*_SUITE_INPUTS)}"
    suite = _build_report_suite(as_of)

    def publish_report(name: str, joined: Tables) -> None:
        folder = f"{output_dir}/{name}"
        if read_publish_label(spark, folder) != fingerprint:
            publish_folder(
                spark,
                folder,
                lambda staging_dir: suite[name](joined).write.parquet(staging_dir),
                fingerprint,
            )

    with joined_once(spark, tables) as joined:
        run_concurrently(
            spark, (partial(publish_report, name, joined) for name in suite)
        )
    counts = Tables(lambda name: spark.read.parquet(f"{output_dir}/{name}")).row_counts(
        suite
    )
    return counts.select(
        col("table_name").alias("report"), lit(as_of).alias("as_of"), "row_count"
    )


def stay_mart_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | str = AS_OF,
) -> DataFrame:
    """Publish and return `STAY_MART`, one denormalized row per stay with treatment and billing totals.

    The table is partitioned by `hospital_id` and `is_open`, so a filter on either prunes partitions.
    Each file is sorted by admission date, and a large hospital's stays are written by many tasks.
    """
    mart_df = mart.stay_mart(read_tables(spark, input_dir), to_day(as_of))
    sorted_df = mart_df.sortWithinPartitions(
        *mart.PARTITION_COLUMNS, "admission_date", "admission_id"
    )
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        draft.arrange_by_values(STAY_MART, sorted_df, mart.PARTITION_COLUMNS)
    return draft[STAY_MART]


def serving_views_publish(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Create or replace the three reporting views and their base tables as temp views for use in SQL.

    Returns each view's row count and billed total, computed by querying the registered view.
    """
    _register_views(spark, input_dir, _VIEW_INPUTS, as_of)
    return union_all(
        spark.table(view).agg(
            lit(view).alias("view_name"),
            count("*").alias("row_count"),
            sum_or_zero(billed_column).alias("billed_total"),
        )
        for view, billed_column in _BILLED_COLUMNS.items()
    )


def sql_query(
    spark: SparkSession, input_dir: str, statement: str, as_of: date = AS_OF
) -> DataFrame:
    """Run an ad-hoc Spark SQL query against the nine stored tables and the three views."""
    _register_views(spark, input_dir, STORED_TABLES, as_of)
    return spark.sql(statement)


def approx_unique_patients(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a patient sketch per hospital and year, and roll the sketches up into approximate distinct counts."""
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        sketches = draft.replace(
            PATIENT_SKETCHES, reach.patient_sketches(read_tables(spark, input_dir))
        )
    return reach.unique_patients(sketches)


def _register_views(
    spark: SparkSession, input_dir: str, base_tables: Iterable[str], as_of: date
) -> None:
    stored_tables = read_tables(spark, input_dir)
    for table in base_tables:
        stored_tables[table].createOrReplaceTempView(table)
    catalog_tables = Tables(spark.table)
    patients.patient_dashboard(catalog_tables, as_of).createOrReplaceTempView(
        "vw_patient_dashboard"
    )
    hospitals.hospital_revenue(catalog_tables).createOrReplaceTempView(
        "vw_hospital_revenue"
    )
    stays.critical_patients(catalog_tables, as_of).createOrReplaceTempView(
        "vw_critical_patients"
    )


def _build_report_suite(as_of: date) -> dict[str, Callable[[Tables], DataFrame]]:
    return {
        "admission_summary": partial(stays.admission_summary, as_of=as_of),
        "billing_breakdown": bills.billing_breakdown,
        "hospital_scorecard": partial(hospitals.hospital_scorecard, as_of=as_of),
        "doctor_leaderboard": workforce.doctor_leaderboard,
        "monthly_revenue_trend": bills.monthly_revenue_trend,
        "readmissions": returns.readmissions,
        "bills_above_condition_avg": conditions.bills_above_condition_avg,
        "billing_reconciliation": bills.billing_reconciliation,
        "patient_spend_tiers": patients.patient_spend_tiers,
        "admission_trends": partial(stays.admission_trends, as_of=as_of),
        "seniority_ladder": workforce.seniority_ladder,
        "condition_severity": partial(conditions.condition_severity, as_of=as_of),
    }
