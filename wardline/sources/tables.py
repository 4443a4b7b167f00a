"""The collection of input tables passed to every report."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from wardline.functions.dates import within
from wardline.functions.labels import count_matching
from wardline.functions.money import total
from wardline.operators.combine import union_all
from wardline.operators.groups import group_concat
from wardline.schema import DECLARED_TABLES


class Tables:
    """The hospital network's tables as DataFrames, accessed by name: `tables.billing` or `tables["billing"]`.

    `loader` maps a table name to a DataFrame and is called only for the tables a job uses. Use
    `read_tables` for a directory, `Tables(spark.table)` for a catalog, or `Tables.of` for DataFrames.
    """

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._read = loader

    @staticmethod
    def of(**dfs: DataFrame) -> Tables:
        return Tables(dfs.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DECLARED_TABLES:
            raise AttributeError(name)
        return self[name]

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return `table_name` and `row_count` for each named table, including empty tables."""
        return union_all(
            self[name].agg(lit(name), count("*")).toDF("table_name", "row_count")
            for name in names
        )

    def admitted_between(self, start: date | None, end: date | None) -> DataFrame:
        """Return stays admitted in an inclusive date range. A bound of None leaves that side open."""
        return self.admissions.where(within("admission_date", start, end))

    def billed_stays(self) -> DataFrame:
        """Inner join stays to their bills. The join key is unique on both sides, so there is no skew."""
        return self.admissions.join(self.billing, "admission_id")

    def patient_details(self) -> DataFrame:
        """Select the patient columns that reports show alongside a stay."""
        return self.patients.selectExpr(
            "patient_id", "full_name as patient_name", "dob", "blood_type"
        )

    def patient_stays(self) -> DataFrame:
        """Inner join stays to `patient_details`."""
        return self.admissions.join(self.patient_details(), "patient_id")

    def billed_patient_stays(self, metrics_df: DataFrame | None = None) -> DataFrame:
        """Inner join `billed_stays` to `patient_details` and, if provided, to the per-stay `metrics_df`."""
        stays_df = (
            self.billed_stays()
            if metrics_df is None
            else self.billed_stays().join(metrics_df, "admission_id")
        )
        # A sort runs the preceding stage twice, once for sampling. Join patients last to keep that stage cheap.
        return stays_df.join(self.patient_details(), "patient_id")

    def care_per_stay(self) -> DataFrame:
        """Aggregate treatment metrics per stay for reports. Spark prunes any unused aggregates."""
        return self.treatments.groupBy("admission_id").agg(
            count("*").alias("num_treatments"),
            count_matching("outcome", "Failed").alias("num_failed"),
            total("treatment_cost").alias("treatment_total"),
            group_concat(
                "treatment_name", ["treatment_date", "treatment_id"], " → "
            ).alias("treatment_journey"),
        )

    def treated_stays(self) -> DataFrame:
        """Return the `billed_stays` that have treatments, with their `care_per_stay` metrics."""
        return self.billed_stays().join(self.care_per_stay(), "admission_id")

    def treated_patient_stays(self) -> DataFrame:
        """Return the `treated_stays` that have a matching patient, with their `patient_details`."""
        return self.billed_patient_stays(self.care_per_stay())


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins and unions involving it."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"cast(null as {field.dataType.simpleString()}) as {field.name}"
        for field in struct
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
