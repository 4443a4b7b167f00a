"""Referential integrity checks for all foreign keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from wardline.integrity.keys import find_orphans
from wardline.operators.combine import union_all
from wardline.schema import DECLARED_TABLES, Field, TableSpec
from wardline.session import run_concurrently
from wardline.sources.warehouse import Warehouse, read_tables

ORPHAN_FINDINGS = "orphan_findings"

_FOREIGN_KEY_COLUMNS = ["child_table", "child_column"]


def foreign_key_orphans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count orphan rows for every foreign key in the input's stored tables and typed feeds.

    Their ids and missing keys are written to `ORPHAN_FINDINGS`. Each foreign key is checked
    independently, so a parent row that is itself an orphan still counts as present.
    """
    tables = read_tables(spark, input_dir)
    child_specs = [spec for spec in DECLARED_TABLES.values() if spec.references]
    foreign_keys = [(spec, field) for spec in child_specs for field in spec.references]
    sizes = dict(
        tables.row_counts({field.parent for _, field in foreign_keys}).collect()
    )

    def get_orphan_findings(spec: TableSpec, field: Field) -> DataFrame:
        return find_orphans(
            tables[spec.name], field, tables, sizes[field.parent]
        ).selectExpr(
            f"'{spec.name}' as child_table",
            f"'{field.name}' as child_column",
            f"{spec.id} as row_id",
            f"{field.name} as missing_key",
        )

    orphans = union_all(
        run_concurrently(
            spark,
            (
                partial(get_orphan_findings, *foreign_key)
                for foreign_key in foreign_keys
            ),
        )
    )
    with Warehouse(spark, output_dir, copy_of=input_dir).update() as draft:
        findings = draft.replace(ORPHAN_FINDINGS, orphans)
    orphan_counts = findings.groupBy(*_FOREIGN_KEY_COLUMNS).agg(
        count("*").alias("orphan_rows"),
        count_distinct("missing_key").alias("orphan_keys"),
    )
    row_counts = union_all(_row_counts(tables[spec.name], spec) for spec in child_specs)
    return row_counts.join(orphan_counts, _FOREIGN_KEY_COLUMNS, "left").fillna(0)


def _row_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return total and null row counts per foreign key in a single scan, even for an empty table."""
    foreign_key_stats = [
        struct(
            lit(spec.name).alias("child_table"),
            lit(field.name).alias("child_column"),
            lit(field.parent).alias("parent_table"),
            count("*").alias("child_rows"),
            count_if(isnull(field.name)).alias("null_rows"),
        )
        for field in spec.references
    ]
    return rows.agg(array(*foreign_key_stats).alias("references")).select(
        inline("references")
    )
