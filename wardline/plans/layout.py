"""Optimize the file layout of large tables for lookups and joins that a database would serve with indexes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from wardline.errors import RequestError
from wardline.operators.combine import union_all
from wardline.schema import STORED_TABLES
from wardline.session import run_concurrently
from wardline.sources.warehouse import YEAR_COLUMN, DraftVersion, Warehouse

# Sorted files have narrow min/max statistics, so a lookup by the leading columns skips nearly all
# of them. Each sort order ends in a unique column, which lets a hot key spread over several files.
SORT_ORDERS = {
    "admissions": (YEAR_COLUMN, "patient_id", "admission_date", "admission_id"),
    "treatments": ("admission_id", "treatment_date", "treatment_id"),
    "billing": ("admission_id", "bill_id"),
    "patients": ("blood_type", "patient_id"),
}


def lookup_layout_write(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stays_by: Sequence[str] = (),
) -> DataFrame:
    """Rewrite the four large tables sorted by `SORT_ORDERS`, with admissions partitioned by year.

    `stays_by` sets the leading sort columns within each year, for lookups other than by patient:
    `hospital_id` for the revenue reports, or `discharge_date` for open stays. Returns the row count
    and id range per year, blood type or whole table, read back from the output.
    """
    if not set(stays_by) <= set(STORED_TABLES["admissions"].columns):
        raise RequestError(f"Stays cannot be sorted by {', '.join(stays_by)}.")
    sort_orders = SORT_ORDERS | {
        "admissions": tuple(
            dict.fromkeys([YEAR_COLUMN, *stays_by, *SORT_ORDERS["admissions"]])
        )
    }
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        run_concurrently(
            spark,
            (
                partial(_write_sorted, draft, table, order)
                for table, order in sort_orders.items()
            ),
        )
    slices = {
        "admissions": year("admission_date").cast("string"),
        "patients": col("blood_type"),
    }
    written = union_all(
        draft[table].select(
            lit(table).alias("table_name"),
            slices.get(table, lit("all")).alias("slice"),
            col(STORED_TABLES[table].id).alias("id"),
        )
        for table in SORT_ORDERS
    )
    return written.groupBy("table_name", "slice").agg(
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def join_layout_write(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket admissions and billing identically so the join used by most reports avoids a shuffle.

    `buckets` defaults to the number of shuffle partitions. Treatments are excluded because of skew:
    one stay can have so many that its bucket would slow every scan. Returns the output row counts.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = ("admissions", "billing")
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        run_concurrently(
            spark,
            (
                partial(draft.arrange_in_buckets, table, draft[table], buckets)
                for table in tables
            ),
        )
    return draft.row_counts(tables)


def compact_tables(
    spark: SparkSession, input_dir: str, tables: Sequence[str]
) -> DataFrame:
    """Compact tables in the warehouse at `input_dir` into few folders, after many appends or significant growth."""
    with Warehouse(spark, input_dir, copy_of=input_dir).update() as draft:
        run_concurrently(spark, (partial(draft.compact, table) for table in tables))
    return draft.row_counts(tables)


def _write_sorted(draft: DraftVersion, table: str, order: Sequence[str]) -> None:
    if YEAR_COLUMN in order:
        draft.arrange_by_year(
            draft[table].withColumn(YEAR_COLUMN, year("admission_date")).orderBy(*order)
        )
    else:
        draft.arrange(table, draft[table].orderBy(*order))
