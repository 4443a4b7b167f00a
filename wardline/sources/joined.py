"""Materialized joins of stays with patients, bills and treatments, shared by the reports in a run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardline.operators.combine import join_lookup
from wardline.operators.spread import shuffle_partitions
from wardline.sources.buckets import unregister_bucketed, read_bucketed, write_bucketed
from wardline.sources.files import HadoopPath
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import Tables

# 1-based row number of the joined patient or bill among the stay's matches; null if unmatched.
_PATIENT_NO = "_patient_no"
_BILL_NO = "_bill_no"

# Columns that reports on treated stays need in addition to the treatment aggregates.
_TREATED_COLUMNS = (
    "admission_id",
    "patient_name",
    "admission_date",
    "discharge_date",
    "admission_type",
    "medical_condition",
    "test_results",
    "status",
    "total_amount",
    "insurance_covered",
    "patient_paid",
    "payment_status",
)


@contextmanager
def joined_once(spark: SparkSession, tables: Tables) -> Iterator[Tables]:
    """Yield a view of `tables` that serves stay, patient and billing joins from one materialized table.

    The table is written on first use and deleted on exit. It is bucketed by `admission_id`, so per-stay
    aggregates join to it without a shuffle. It omits the stay's `room_number` and `created_at`.

    Treated stays are materialized separately, pruned to `_TREATED_COLUMNS`. Treatments are thus scanned and
    aggregated once, and a sort's sampling pass does not recompute `treatment_journey`.
    """
    stays_path = new_scratch_path(spark)
    treated_path = new_scratch_path(spark)
    try:
        yield _JoinedTables(spark, tables, stays_path, treated_path)
    finally:
        unregister_bucketed(spark, stays_path)
        HadoopPath(spark, stays_path).remove()
        HadoopPath(spark, treated_path).remove()


class _JoinedTables(Tables):
    def __init__(
        self, spark: SparkSession, tables: Tables, stays_path: str, treated_path: str
    ) -> None:
        super().__init__(tables.__getitem__)
        self._spark = spark
        self._folder = stays_path
        self._written: DataFrame | None = None
        self._writing = Lock()
        self._treated_folder = treated_path
        self._written_treated: DataFrame | None = None
        self._writing_treated = Lock()

    def billed_stays(self) -> DataFrame:
        billed_df = self._stays().where(
            f"{_BILL_NO} is not null and coalesce({_PATIENT_NO}, 1) = 1"
        )
        return billed_df.drop(
            _PATIENT_NO, _BILL_NO, *self.patient_details().drop("patient_id").columns
        )

    def patient_stays(self) -> DataFrame:
        matched_df = self._stays().where(
            f"{_PATIENT_NO} is not null and coalesce({_BILL_NO}, 1) = 1"
        )
        return matched_df.drop(
            _PATIENT_NO, _BILL_NO, *self.billing.drop("admission_id").columns
        )

    def billed_patient_stays(self, metrics_df: DataFrame | None = None) -> DataFrame:
        stays_df = (
            self._stays()
            .dropna(subset=[_PATIENT_NO, _BILL_NO])
            .drop(_PATIENT_NO, _BILL_NO)
        )
        return (
            stays_df
            if metrics_df is None
            else stays_df.join(metrics_df, "admission_id")
        )

    def treated_stays(self) -> DataFrame:
        return (
            self._treated()
            .where(f"coalesce({_PATIENT_NO}, 1) = 1")
            .drop(_PATIENT_NO, "patient_name")
        )

    def treated_patient_stays(self) -> DataFrame:
        return self._treated().where(f"{_PATIENT_NO} is not null").drop(_PATIENT_NO)

    def _stays(self) -> DataFrame:
        with self._writing:
            if self._written is None:
                patients_df = _number_rows_per_key(
                    self.patient_details(), "patient_id", _PATIENT_NO
                )
                stays_df = join_lookup(
                    self.admissions.drop("room_number", "created_at"),
                    patients_df,
                    "patient_id",
                )
                stays_df = stays_df.join(
                    _number_rows_per_key(self.billing, "admission_id", _BILL_NO),
                    "admission_id",
                    "left",
                )
                num_buckets = shuffle_partitions(self._spark)
                write_bucketed(stays_df, self._folder, num_buckets, compression="zstd")
                self._written = read_bucketed(
                    self._spark, self._folder, stays_df.schema, num_buckets
                )
            return self._written

    def _treated(self) -> DataFrame:
        with self._writing_treated:
            if self._written_treated is None:
                billed_df = (
                    self._stays()
                    .where(f"{_BILL_NO} is not null")
                    .select(*_TREATED_COLUMNS, _PATIENT_NO)
                )
                treated_df = billed_df.join(self.care_per_stay(), "admission_id")
                treated_df.write.option("compression", "zstd").parquet(
                    self._treated_folder
                )
                self._written_treated = self._spark.read.schema(
                    treated_df.schema
                ).parquet(self._treated_folder)
            return self._written_treated


def _number_rows_per_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a row number per non-null `key`. Keys should be unique, but unvalidated tables may have duplicates."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.where(col(key).isNotNull()).withColumn(output_col, row_number)
