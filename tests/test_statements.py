"""Test that inserts, updates, deletes and primary key changes follow relational database semantics."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_as_dict, rows
from tests.network import NOON, bill, doctor, open_stay, patient, stay, treatment
from tests.usage import measured
from wardline import Warehouse
from wardline.changes.statements import (
    change_keys,
    delete_rows,
    insert_rows,
    update_rows,
)
from wardline.errors import IntegrityError, SchemaError
from wardline.integrity.columns import AuditStamp
from wardline.plans.load import database_load

STAMP = AuditStamp("nurse", NOON)


@pytest.fixture
def warehouse(spark, folder_of, output_dir) -> Warehouse:
    input_dir = folder_of(
        doctors=[doctor(1), doctor(2)],
        patients=[patient(1), patient(2)],
        admissions=[
            stay(1),
            open_stay(2),
            open_stay(7, status=None, test_results=None),
        ],
        treatments=[treatment(1, 1, 60), treatment(2, 2, 60), treatment(3, 2, 40)],
        billing=[bill(1, provider_id=1)],
    )
    return Warehouse(spark, output_dir, copy_of=input_dir)


@pytest.fixture
def run(warehouse):
    def execute_and_commit(statement, *args, **kwargs):
        with warehouse.update() as txn:
            return statement(txn, *args, **kwargs)

    return execute_and_commit


@pytest.fixture
def values(spark):
    return lambda columns, rows_sql: spark.sql(
        f"select * from values {rows_sql} as given({columns})"
    )


def test_insert_applies_defaults_increments_ids_and_writes_audit_log(
    warehouse, run, values
):
    input_df = values(
        "patient_id, hospital_id, doctor_id, department_id,"
        " admission_date, admission_type, room_number, medical_condition",
        "(2, 1, 1, 1, '2025-07-01', 'Urgent', 5, 'Gout'), (1, 1, 1, 1, '2025-07-01', 'Urgent', 6, 'Flu')",
    )
    inserted_df = run(
        insert_rows, "admissions", input_df, order=["room_number"], stamp=STAMP
    )
    assert rows(
        inserted_df,
        "admission_id",
        "patient_id",
        "status",
        "discharge_date",
        "created_at",
    ) == [
        (8, 2, "Admitted", None, NOON),
        (9, 1, "Admitted", None, NOON),
    ]
    note = "Patient ID 2 admitted to Hospital ID 1 on 2025-07-01 | Condition: Gout | Type: Urgent"
    assert rows(warehouse.current.audit_log)[0] == (
        1,
        "Admissions",
        "INSERT",
        8,
        "nurse",
        NOON,
        note,
    )
    assert warehouse.current.admissions.count() == 5


def test_insert_preserves_explicit_null_and_allows_total_equal_to_costs(run, values):
    inserted_df = run(
        insert_rows,
        "billing",
        values("admission_id, total_amount, patient_paid", "(2, 100, null)"),
    )
    assert rows(
        inserted_df, "bill_id", "insurance_covered", "patient_paid", "payment_status"
    ) == [(2, 0, None, "Pending")]


@pytest.mark.parametrize(
    ("second_row", "message"),
    [
        (
            "(9, 2, 99.99, 'Paid')",
            r"^Error: Billing total cannot be less than sum of treatment costs\.$",
        ),
        ("(9, 1, 100, 'Paid')", "admission_id: duplicate"),
        ("(9, 7, 100, 'Paid')", "admission_id: duplicate"),
        ("(1, 2, 100, 'Paid')", "bill_id: duplicate"),
        ("(9, 99, 100, 'Paid')", "admission_id: orphan"),
        ("(9, 2, null, 'Paid')", "total_amount: required"),
        ("(9, 2, 100, 'paid')", "payment_status: list"),
    ],
)
def test_one_invalid_row_fails_entire_insert(
    warehouse, run, values, second_row, message
):
    input_df = values(
        "bill_id, admission_id, total_amount, payment_status",
        f"(8, 7, 0, 'Paid'), {second_row}",
    )
    with pytest.raises(IntegrityError, match=message):
        run(insert_rows, "billing", input_df)
    assert warehouse.current.billing.count() == 1


def test_failed_statement_leaves_transaction_unchanged(warehouse, values):
    with warehouse.update() as txn:
        with pytest.raises(IntegrityError):
            insert_rows(txn, "billing", values("admission_id, total_amount", "(99, 1)"))
        with pytest.raises(IntegrityError):
            update_rows(txn, "billing", lit(True), {"total_amount": None})
    assert rows(warehouse.current.billing, "bill_id", "total_amount") == [(1, 100)]


def test_unknown_columns_and_primary_key_updates_are_rejected(run, values):
    with pytest.raises(SchemaError, match="totl"):
        run(insert_rows, "billing", values("admission_id, totl", "(2, 1)"))
    with pytest.raises(SchemaError, match="change_keys"):
        run(update_rows, "patients", lit(True), {"patient_id": 5})


def test_update_reads_old_values_and_audits_only_status_changes(warehouse, run):
    assignments = {
        "status": "Discharged",
        "discharge_date": date(2025, 7, 1),
        "room_number": col("room_number") + 1,
    }
    updated_df = run(
        update_rows, "admissions", col("discharge_date").isNull(), assignments, STAMP
    )
    assert rows(updated_df, "admission_id", "room_number", "updated", "audited") == [
        (1, 101, False, False),
        (2, 102, True, True),
        (7, 102, True, False),
    ]
    note = 'Status changed from "Admitted" to "Discharged" for Patient ID 1 | Condition: Flu'
    assert rows(warehouse.current.audit_log) == [
        (1, "Admissions", "UPDATE", 2, "nurse", NOON, note)
    ]


@pytest.mark.parametrize(
    "assignment",
    [
        {"contact_email": "DOCTOR1@staff.example"},
        {"hospital_id": 9},
        {"full_name": "x" * 151},
    ],
)
def test_update_rejects_constraint_violations(warehouse, run, assignment):
    with pytest.raises(IntegrityError, match=next(iter(assignment))):
        run(update_rows, "doctors", col("doctor_id") == 2, assignment)
    assert warehouse.current.number == 0


def test_one_referenced_row_fails_entire_delete(warehouse, run):
    with pytest.raises(IntegrityError, match="patient_id 1: other rows refer to it"):
        run(delete_rows, "patients", lit(True))
    assert warehouse.current.patients.count() == 2
    run(delete_rows, "patients", col("patient_id") == 2)
    assert rows(warehouse.current.patients, "patient_id") == [(1,)]


def test_null_predicate_deletes_no_rows(warehouse, run):
    run(delete_rows, "admissions", col("test_results") != "Normal")
    assert warehouse.current.admissions.count() == 3


def test_deleting_insurer_nulls_billing_foreign_key_in_same_version(warehouse, run):
    run(delete_rows, "insurance_providers", lit(True))
    assert warehouse.current.number == 1
    assert warehouse.current.insurance_providers.isEmpty()
    assert rows(warehouse.current.billing, "bill_id", "provider_id") == [(1, None)]


def test_swapped_keys_cascade_to_all_child_tables(warehouse, run, values):
    run(
        change_keys,
        "admissions",
        values("old_id, new_id", "(1, 2), (2, 1), (2, 1), (50, 7)"),
    )
    assert warehouse.current.number == 1
    assert collect_as_dict(warehouse.current.admissions, "admission_id", "status") == {
        1: "Admitted",
        2: "Discharged",
        7: None,
    }
    assert collect_as_dict(
        warehouse.current.treatments, "treatment_id", "admission_id"
    ) == {1: 2, 2: 1, 3: 1}
    assert collect_as_dict(warehouse.current.billing, "bill_id", "admission_id") == {
        1: 2
    }


@pytest.mark.parametrize(
    "pairs", ["(1, 7)", "(1, 9), (2, 9)", "(1, 8), (1, 9)", "(1, null)"]
)
def test_key_mapping_rejects_duplicate_ambiguous_and_null_ids(
    warehouse, run, values, pairs
):
    with pytest.raises(IntegrityError):
        run(change_keys, "admissions", values("old_id, new_id", pairs))
    assert warehouse.current.number == 0


def test_single_row_statements_limit_shuffles_and_rewrites(
    spark, data_dir, output_dir, values
):
    database_load(spark, str(data_dir / "sf0.01"), output_dir)
    loaded_warehouse = Warehouse(spark, output_dir)
    before = loaded_warehouse.current
    unbilled_id = (
        before.admissions.join(before.billing, "admission_id", "left_anti")
        .first()
        .admission_id
    )
    with measured(spark) as metrics, loaded_warehouse.update() as txn:
        insert_rows(
            txn,
            "billing",
            values("admission_id, total_amount", f"({unbilled_id}, 999999999)"),
        )
    assert 0 < metrics["rows shuffled"] < 100 < before.billing.count()
    with loaded_warehouse.update() as txn:
        update_rows(
            txn, "admissions", col("admission_id") == unbilled_id, {"room_number": 7}
        )
    assert (
        len(
            set(before.entry("admissions").folders)
            ^ set(txn.entry("admissions").folders)
        )
        == 2
    )
    assert rows(
        txn.admissions.exceptAll(before.admissions), "admission_id", "room_number"
    ) == [(unbilled_id, 7)]
    assert txn.admissions.count() == before.admissions.count()
