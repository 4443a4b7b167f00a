"""Test patient deduplication, record export and stay mart publishing. All patient data is synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_as_dict, rows
from tests.network import bill, open_stay, patient, stay, treatment
from tests.stops import stopping
from tests.usage import measured
from wardline import read_tables
from wardline.errors import RequestError
from wardline.plans import lookups, patients, publish, statements


def test_merge_fills_nulls_from_latest_registration_and_updates_survivor_mapping(
    spark, folder_of, output_dir
):
    shared_fields = {"full_name": "Ann Example"}
    input_dir = folder_of(
        patients=[
            patient(1),
            patient(2, state="", **shared_fields),
            patient(3, city="Old", contact_phone="123", state="Here", **shared_fields),
            patient(4, city="New", **shared_fields),
        ],
        admissions=[stay(n, patient_id=n) for n in (2, 4, 99)],
    )
    with stopping(after_versions=0):
        patients.patient_merge(spark, input_dir, output_dir)
    merged_df = patients.patient_merge(spark, input_dir, output_dir)
    assert rows(
        merged_df,
        "patient_id",
        "contact_phone",
        "city",
        "state",
        "registrations",
        "stays",
        "moved_stays",
    ) == [
        (1, None, None, None, 1, 0, 0),
        (2, "123", "New", "", 3, 2, 1),
    ]
    statements.update_where(
        spark,
        input_dir,
        "patients",
        "patient_id = 1",
        {"full_name": "'ann example'"},
        output_dir,
    )
    patients.patient_merge(spark, input_dir, output_dir)
    tables = read_tables(spark, output_dir)
    assert collect_as_dict(
        tables[patients.MERGED_PATIENTS], "patient_id", "survivor_id"
    ) == {2: 1, 3: 1, 4: 1}
    assert collect_as_dict(tables.admissions, "admission_id", "patient_id") == {
        2: 1,
        4: 1,
        99: 99,
    }
    assert read_tables(spark, input_dir).patients.count() == 4


@pytest.fixture
def two_people(folder_of) -> str:
    entry = {"table_name": "Admissions", "operation": "INSERT"}
    return folder_of(
        patients=[
            patient(1, full_name="Zoë Example"),
            patient(2, full_name="Max Example"),
        ],
        admissions=[stay(n, patient_id=n) for n in (1, 2)],
        treatments=[treatment(n, n) for n in (1, 2)],
        billing=[bill(1)],
        audit_log=[
            entry | {"log_id": 7, "record_id": 1},
            entry | {"log_id": 8, "record_id": 1, "table_name": "Other"},
        ],
    )


def test_export_contains_full_rows_for_matching_patients_only(
    spark, two_people, output_dir
):
    def read_export() -> dict[str, list]:
        table_dirs = [path for path in Path(output_dir).iterdir() if path.is_dir()]
        return {
            table_dir.name: rows(spark.read.parquet(str(table_dir)))
            for table_dir in table_dirs
        }

    source_tables = read_tables(spark, two_people)
    patients.patient_record_export(spark, two_people, "ZOE%x_mple", output_dir)
    table_names = ("patients", "admissions", "treatments", "billing", "audit_log")
    assert read_export() == {
        table: rows(source_tables[table])[:1] for table in table_names
    }
    patients.patient_record_export(spark, two_people, "máx", output_dir)
    assert read_export() == {
        table: rows(source_tables[table])[1:] for table in table_names
    } | {"audit_log": []}


@pytest.mark.parametrize("name", [None, "", "  "])
def test_export_requires_patient_name(spark, two_people, name):
    with pytest.raises(RequestError, match="Error: Patient name cannot be empty."):
        patients.patient_record_export(spark, two_people, name)


@pytest.mark.parametrize(
    "lookup", [lookups.patient_history, lookups.patient_bill_search]
)
def test_lookups_ignore_accents_only_when_enabled(spark, two_people, lookup):
    assert lookup(spark, two_people, "zoe").isEmpty()
    assert rows(
        lookup(spark, two_people, "z_e", ignore_accents=True), "admission_id"
    ) == [(1,)]


def test_mart_files_are_sorted_and_filters_read_only_matching_rows(
    spark, awkward_dir, output_dir
):
    mart_df = publish.stay_mart_publish(spark, awkward_dir, output_dir)
    for file in mart_df.inputFiles():
        admission_dates = (
            pq.ParquetFile(file.removeprefix("file://"))
            .read()["admission_date"]
            .to_pylist()
        )
        assert admission_dates == sorted(admission_dates)
    for condition in ("hospital_id = 2", "is_open"):
        with measured(spark) as metrics:
            matching_rows = (
                read_tables(spark, output_dir)[publish.STAY_MART]
                .where(condition)
                .collect()
            )
        assert 0 < len(matching_rows) == metrics["rows read"] < mart_df.count()


def test_mart_publishes_as_of_today_and_is_unchanged_by_interrupted_run(
    spark, folder_of, output_dir
):
    input_dir = folder_of(admissions=[open_stay(1)])
    start_date = datetime.now(UTC).date()
    ((as_of, los_days),) = rows(
        publish.stay_mart_publish(spark, input_dir, output_dir, "today"),
        "as_of",
        "los_days",
    )
    assert start_date <= as_of <= datetime.now(UTC).date()
    assert los_days == (as_of - date(2023, 3, 1)).days
    with stopping(after_versions=0):
        publish.stay_mart_publish(spark, input_dir, output_dir)
    assert rows(read_tables(spark, output_dir)[publish.STAY_MART], "as_of") == [
        (as_of,)
    ]
