"""Test that a load limits input scans and still finds every violation. Invalid rows and files are synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tests.network import (
    NOON,
    bill,
    append_rows,
    department,
    doctor,
    hospital,
    open_stay,
    patient,
    stay,
)
from tests.usage import measured
from wardline import read_tables
from wardline.errors import SchemaError
from wardline.integrity.keys import find_orphans, find_violations
from wardline.operators.spread import MAX_KEYS, MAX_KEYS_SETTING
from wardline.plans import load
from wardline.schema import ADMISSIONS, STORED_TABLES
from wardline.sources.file_schemas import check_file_schemas

NUM_STAYS = 2000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_scans_admissions_at_most_seven_times(spark, folder_of):
    """The input is scanned to count rows, validate values and foreign keys, check IDs and write the output.

    The output is scanned to count rows, then once each to check the treatments and billing foreign keys.
    """
    input_dir = folder_of(admissions=[open_stay(n) for n in range(NUM_STAYS)])
    with measured(spark) as metrics:
        counts = rows(load.database_load(spark, input_dir))
    assert ("admissions", NUM_STAYS, NUM_STAYS, 0, NUM_STAYS) in counts
    assert metrics["rows read"] // NUM_STAYS <= 7


def test_schema_check_reads_no_rows_when_all_columns_are_present(spark, folder_of):
    input_dir = folder_of(admissions=[stay(1), open_stay(2), stay(None)])
    with measured(spark) as metrics:
        check_file_schemas(spark, [f"{input_dir}/admissions.parquet"], ADMISSIONS)
    assert metrics["rows read"] == 0


def test_schema_check_does_not_report_outliers_as_missing_columns(spark, folder_of):
    outlier = stay(-128, discharge_date="9999-01-01", medical_condition="\uffff")
    input_dir = folder_of(admissions=[outlier, open_stay(None, medical_condition=None)])
    check_file_schemas(spark, [f"{input_dir}/admissions.parquet"], ADMISSIONS)


@pytest.mark.parametrize(
    ("table", "row", "column"),
    [
        ("billing", bill(1), "provider_id"),
        ("billing", bill(1), "patient_paid"),
        ("billing", bill(1), "payment_date"),
        ("billing", bill(1), "payment_status"),
        ("departments", department(1), "floor_number"),
        ("hospitals", hospital(1), "established_yr"),
        ("hospitals", hospital(1), "bed_capacity"),
        ("hospitals", hospital(1, created_at=NOON), "created_at"),
    ],
)
def test_schema_check_detects_column_of_any_type_missing_from_one_file(
    spark, folder_of, table, row, column
):
    input_dir = folder_of(**{table: [row]})
    append_rows(input_dir, table, [row, row])
    file = max(Path(input_dir, f"{table}.parquet").iterdir())
    pq.write_table(pq.read_table(file).drop_columns(column), file)
    with pytest.raises(
        SchemaError, match=f"{column} is missing from the files that hold 2 of its rows"
    ):
        check_file_schemas(spark, [str(file.parent)], STORED_TABLES[table])


@pytest.mark.parametrize("task_keys", [1, 2, MAX_KEYS])
def test_each_violation_is_reported_once_regardless_of_parent_table_size(
    tables_of, configure, task_keys
):
    configure({MAX_KEYS_SETTING: task_keys})
    tables = tables_of(
        doctors=[doctor(1), doctor(1)],
        patients=[patient(1), patient(1), patient(None)],
        admissions=[
            stay(1),
            stay(2, patient_id=None, status=""),
            stay(3, patient_id=9, doctor_id=9),
            stay(3),
            stay(None, hospital_id=9),
        ],
    )
    assert rows(find_violations(tables.admissions, ADMISSIONS, tables)) == [
        (2, "patient_id: required"),
        (2, "status: list"),
        (3, "admission_id: duplicate"),
        (3, "doctor_id: orphan"),
        (3, "patient_id: orphan"),
        (None, "admission_id: required"),
        (None, "hospital_id: orphan"),
    ]


def test_small_parent_tables_are_broadcast_and_child_is_scanned_once(
    tables_of, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )
    tables = tables_of(admissions=[stay(1)])
    foreign_keys = ADMISSIONS.references
    plan = get_executed_plan(
        find_violations(
            tables.admissions,
            ADMISSIONS,
            tables,
            columns=[field.name for field in foreign_keys],
        )
    )
    assert plan.count("/admissions.parquet") == 1
    assert plan.count("BroadcastHashJoin") == len(foreign_keys)
    assert re.search(
        "BroadcastHashJoin .* LeftAnti",
        get_executed_plan(find_orphans(tables.admissions, foreign_keys[0], tables)),
    )


def test_only_null_foreign_keys_pass_when_parent_table_is_empty(
    spark, folder_of, output_dir
):
    input_dir = folder_of(
        insurance_providers=[], patients=[], admissions=[stay(1)], billing=[bill(1)]
    )
    assert ("billing", 1, 0, 1, 1) in rows(
        load.database_load(spark, input_dir, output_dir)
    )
    tables = read_tables(spark, output_dir)
    assert rows(tables[load.rejected_table("admissions")], "reasons") == [
        (["patient_id: orphan"],)
    ]
    assert rows(tables[load.rejected_table("billing")], "reasons") == [
        (["admission_id: orphan"],)
    ]
