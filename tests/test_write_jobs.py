"""Tests for the warehouse state produced by write jobs, including interruptions, reruns and incremental loads."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_as_dict, rows
from tests.network import (
    NOON,
    bill,
    change,
    append_rows,
    doctor,
    open_stay,
    patient,
    request,
    stay,
    submission,
    treatment,
)
from tests.stops import stopping
from wardline import read_tables
from wardline.errors import RequestError, SchemaError
from wardline.plans import (
    admissions,
    audit,
    billing,
    intake,
    load,
    nightly,
    publish,
    references,
)
from wardline.schema import STORED_TABLES


def sizes(spark, folder: str) -> dict[str, int]:
    tables = read_tables(spark, folder)
    written = [
        table
        for table, entry in tables.entries.items()
        if any(tables.root in f for f in entry.folders)
    ]
    return {table: tables[table].count() for table in written}


def test_load_cascades_rejections_and_records_reasons(spark, folder_of, output_dir):
    folder = folder_of(
        doctors=[doctor(1), doctor(2, contact_email="Doctor1@staff.example")],
        patients=[
            patient(1),
            patient(2, gender="f", dob=None),
            patient(3),
            patient(3),
            patient(None),
        ],
        admissions=[stay(1), stay(2, patient_id=2)],
        billing=[bill(1), bill(2), bill(1, bill_id=3)],
    )
    counts = load.database_load(spark, folder, output_dir)
    assert ("patients", 5, 1, 4, 2) in rows(counts)
    tables = read_tables(spark, output_dir)
    rejected = {
        name: rows(tables[load.rejected_table(name)], spec.id, "reasons")
        for name, spec in STORED_TABLES.items()
    }
    assert {name: records for name, records in rejected.items() if records} == {
        "doctors": [(2, ["contact_email: duplicate"])],
        "patients": [
            (2, ["dob: required", "gender: list"]),
            *[(3, ["patient_id: duplicate"])] * 2,
            (None, ["patient_id: required"]),
        ],
        "admissions": [(2, ["patient_id: orphan"])],
        "billing": [(2, ["admission_id: orphan"]), (3, ["admission_id: duplicate"])],
    }


@pytest.mark.parametrize("damage", ["missing", "double"])
def test_load_writes_nothing_on_schema_mismatch(spark, folder_of, output_dir, damage):
    folder = folder_of(billing=[bill(1)])
    (file,) = Path(folder, "billing.parquet").iterdir()
    table = pq.read_table(file).drop_columns("total_amount")
    pq.write_table(
        (
            table
            if damage == "missing"
            else table.append_column("total_amount", pa.array([1.0]))
        ),
        file,
    )
    with pytest.raises(SchemaError, match=f"total_amount is {damage}"):
        load.database_load(spark, folder, output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize(
    ("column", "replacement", "message"),
    [
        (
            "discharge_date",
            None,
            "discharge_date is missing from the files that hold 1 of its rows",
        ),
        ("created_at", None, "created_at is missing"),
        ("status", None, "status is missing"),
        ("room_number", None, "room_number is missing"),
        ("room_number", "101", "different types"),
    ],
)
def test_load_validates_schema_of_every_file(
    spark, folder_of, output_dir, column, replacement, message
):
    folder = folder_of(admissions=[open_stay(1)])
    append_rows(folder, "admissions", [stay(2)])
    file = max(Path(folder, "admissions.parquet").iterdir())
    table = pq.read_table(file).drop_columns(column)
    pq.write_table(
        table.append_column(column, pa.array([replacement])) if replacement else table,
        file,
    )
    with pytest.raises(SchemaError, match=message):
        load.database_load(spark, folder, output_dir)
    assert not Path(output_dir).exists()


def test_load_rejects_warehouse_containing_other_data(spark, folder_of, output_dir):
    audit.audit_admission_inserts(spark, folder_of(), output_dir)
    with pytest.raises(RequestError, match="holds other data"):
        load.database_load(spark, folder_of(), output_dir)


def test_report_suite_is_rebuilt_when_date_or_input_files_change(
    spark, folder_of, output_dir
):
    folder = folder_of(admissions=[open_stay(1)])
    publish.report_suite_run(spark, folder, output_dir, date(2023, 3, 2))
    publish.report_suite_run(spark, folder, output_dir, date(2023, 3, 3))
    assert rows(spark.read.parquet(f"{output_dir}/admission_summary"), "los_days") == [
        (2,)
    ]
    append_rows(folder, "admissions", [stay(2)])
    counts = publish.report_suite_run(spark, folder, output_dir, date(2023, 3, 3))
    assert collect_as_dict(counts, "report", "row_count")["admission_summary"] == 2


def test_views_read_source_files_and_are_replaced_on_republish(spark, folder_of):
    session = spark.newSession()
    for amount in (10, 20):
        folder = folder_of(admissions=[open_stay(1)], billing=[bill(1, amount)])
        publish.serving_views_publish(session, folder)
        view = session.sql("select total_amount from vw_critical_patients")
        assert rows(view) == [(amount,)]
        assert all(folder in file for file in view.inputFiles())


def test_intake_inserts_audits_and_quarantines_atomically_and_incrementally(
    spark, folder_of, output_dir
):
    payload = {name: value for name, value in open_stay(0).items() if name != "status"}
    folder = folder_of(
        admissions=[stay(40)],
        intake_records=[
            request(5, "admissions", payload),
            request(
                6,
                "admissions",
                payload | {"room_number": "99999", "admission_date": "soon"},
            ),
            request(7, "admissions", payload | {"doctor_id": 9}),
        ],
    )
    with stopping(after_versions=0):
        intake.admission_intake_load(spark, folder, output_dir)
    intake.admission_intake_load(spark, folder, output_dir)
    next_batch = [
        request(5, "admissions", payload),
        request(2, "admissions", payload | {"status": None}),
    ]
    append_rows(folder, "intake_records", next_batch)
    outcomes = intake.admission_intake_load(spark, folder, output_dir)
    assert collect_as_dict(outcomes, "intake_id", "admission_id") == {
        2: 42,
        5: 41,
        6: None,
        7: None,
    }
    tables = read_tables(spark, output_dir)
    assert collect_as_dict(tables.admissions, "admission_id", "status") == {
        40: "Discharged",
        41: "Admitted",
        42: None,
    }
    audit_rows = rows(
        tables.audit_log, "log_id", "record_id", "changed_by", "changed_at"
    )
    assert audit_rows == [(1, 41, "clerk", NOON), (2, 42, "clerk", NOON)]
    assert collect_as_dict(
        tables[intake.quarantine_table("admissions")], "intake_id", "reasons"
    ) == {
        6: ["admission_date: type", "room_number: range"],
        7: ["doctor_id: orphan"],
    }
    assert read_tables(spark, folder).admissions.count() == 1


def test_late_change_does_not_overwrite_newer_update_or_delete(
    spark, folder_of, output_dir
):
    newer = [change(5, "UPDATE", stay(1, room_number=5)), change(6, "DELETE", stay(2))]
    folder = folder_of(admissions=[stay(1), stay(2)], admission_changes=newer)
    admissions.admission_changes_merge(spark, folder, output_dir)
    late = [
        change(3, "UPDATE", stay(1, room_number=3)),
        change(4, "UPDATE", stay(2)),
        change(1, "INSERT", stay(3)),
    ]
    merged = admissions.admission_changes_merge(
        spark, folder_of(admission_changes=late), output_dir
    )
    assert rows(merged, "admission_id", "room_number", "last_change_id") == [
        (1, 5, 5),
        (3, 101, 1),
    ]
    snapshot_diff = admissions.compare_snapshots(
        spark, output_dir, output_dir, earlier_version=1
    )
    assert rows(snapshot_diff, "admission_id", "operation", "audited") == [
        (3, "INSERT", True)
    ]


def test_failed_batch_does_not_block_others_and_processed_batch_rejects_late_rows(
    spark, folder_of, output_dir
):
    batches = {
        1: [(1, 100), (2, 5)],
        2: [(1, 100), (3, 100)],
        3: [(3, 100), (4, 100)],
        4: [(4, 100)],
    }
    submissions = [
        submission(10 * batch + n, admission_id, amount, batch_id=batch)
        for batch, bills in batches.items()
        for n, (admission_id, amount) in enumerate(bills)
    ]
    folder = folder_of(
        admissions=[stay(n) for n in range(1, 6)],
        treatments=[treatment(1, 2)],
        bill_submissions=submissions,
    )
    billing.billing_batch_insert(spark, folder, output_dir)
    append_rows(folder, "bill_submissions", [submission(12, 5, batch_id=1)])
    assert rows(billing.billing_batch_insert(spark, folder, output_dir)) == [
        (1, 3, "invalid", None),
        (2, 2, "committed", 1),
        (3, 2, "conflict", None),
        (4, 1, "committed", 3),
    ]
    tables = read_tables(spark, output_dir)
    assert collect_as_dict(tables.billing, "bill_id", "admission_id") == {
        1: 1,
        2: 3,
        3: 4,
    }
    assert collect_as_dict(
        tables[billing.BATCH_QUARANTINE], "submission_id", "reasons"
    ) == {
        10: [billing.BATCH_REASONS["invalid"]],
        11: ["total_amount: below treatment cost"],
        12: [billing.BATCH_REASONS["late"]],
        30: [billing.BATCH_REASONS["conflict"]],
        31: [billing.BATCH_REASONS["conflict"]],
    }


def test_upsert_is_idempotent_and_ignores_stale_submissions(
    spark, folder_of, output_dir
):
    submissions = [
        submission(5, 1, 1),
        submission(6, 2, 50),
        submission(7, 3, 1),
        submission(8, 99),
    ]
    folder = folder_of(
        admissions=[stay(1), stay(2), stay(3)],
        treatments=[treatment(n, n) for n in (1, 2, 3)],
        billing=[bill(1)],
        bill_submissions=submissions,
    )
    for input_dir in (
        folder,
        folder,
        folder_of(bill_submissions=[submission(4, 1, 999)]),
    ):
        billing.billing_upsert(spark, input_dir, output_dir)
        tables = read_tables(spark, output_dir)
        assert rows(tables.billing, "bill_id", "admission_id", "total_amount") == [
            (1, 1, 1),
            (2, 2, 50),
        ]
        assert collect_as_dict(
            tables[billing.UPSERT_QUARANTINE], "submission_id", "reasons"
        ) == {
            7: ["total_amount: below treatment cost"],
            8: ["admission_id: orphan"],
        }


def test_rejected_submission_supersedes_older_late_arriving_submission(
    spark, folder_of, output_dir
):
    folder = folder_of(
        admissions=[stay(1)],
        treatments=[treatment(1, 1)],
        bill_submissions=[submission(7, 1, 1)],
    )
    billing.billing_upsert(spark, folder, output_dir)
    assert billing.billing_upsert(
        spark, folder_of(bill_submissions=[submission(4, 1, 50)]), output_dir
    ).isEmpty()
    merged = billing.billing_upsert(
        spark, folder_of(bill_submissions=[submission(8, 1, 60)]), output_dir
    )
    assert rows(merged, "total_amount", "action") == [(60, "inserted")]


def test_orphans_are_written_with_their_missing_keys(spark, folder_of, output_dir):
    folder = folder_of(
        admissions=[stay(1, doctor_id=8)],
        bill_submissions=[submission(3, 9), submission(4, None)],
    )
    references.foreign_key_orphans(spark, folder, output_dir)
    assert rows(read_tables(spark, output_dir)[references.ORPHAN_FINDINGS]) == [
        ("admissions", "doctor_id", 1, 8),
        ("bill_submissions", "admission_id", 3, 9),
    ]


def test_nightly_refresh_processes_only_new_records(spark, folder_of, output_dir):
    insert_change = change(1, "INSERT", open_stay(1))
    folder = folder_of(
        admission_changes=[insert_change],
        bill_submissions=[submission(1, 1, 10), submission(2, 1, 99)],
    )
    assert rows(nightly.nightly_refresh(spark, folder, output_dir)) == [
        (1, 1, 1, 1, 1, 10)
    ]
    next_batch = [
        insert_change,
        change(2, "UPDATE", stay(1), old_status="Admitted"),
        change(3, "INSERT", open_stay(2)),
    ]
    append_rows(folder, "admission_changes", next_batch)
    append_rows(folder, "bill_submissions", [submission(3, 2, 20)])
    assert rows(nightly.nightly_refresh(spark, folder, output_dir)) == [
        (1, 2, 1, 2, 1, 30)
    ]
    tables = read_tables(spark, output_dir)
    assert rows(tables.audit_log, "log_id", "operation") == [
        (1, "INSERT"),
        (2, "UPDATE"),
        (3, "INSERT"),
    ]
    assert collect_as_dict(
        tables[nightly.UNUSED_SUBMISSIONS], "submission_id", "reasons"
    ) == {2: ["admission_id: duplicate"]}
