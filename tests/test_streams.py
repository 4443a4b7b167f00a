"""Test that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from tests.compare import collect_as_dict, rows
from tests.network import (
    NOON,
    change,
    append_rows,
    doctor,
    open_stay,
    request,
    stay,
    submission,
    treatment,
)
from tests.usage import measured
from wardline import read_tables
from wardline.changes.audit import append_entries
from wardline.plans.reports import recent_audit
from wardline.schema import FEED_TABLES
from wardline.sources.warehouse import Warehouse
from wardline.streaming import alerts, bills, changes, intake, stays

STREAMS = [
    stays.audit_stream,
    changes.stream_change_apply,
    stays.stream_open_stay_board,
    stays.stream_daily_patient_flow,
    alerts.stream_readmission_alerts,
    bills.stream_billing_guard,
    bills.stream_hospital_revenue,
    bills.stream_discharge_to_bill,
    intake.stream_intake_routing,
]


def test_late_arriving_discharges_create_then_update_alert(
    spark, folder_of, output_dir
):
    input_dir = folder_of(
        admission_changes=[
            change(9, "INSERT", open_stay(9, admission_date="2023-04-03"))
        ]
    )
    steps = [
        ([change(10, "UPDATE", stay(1, discharge_date="2023-04-02"))], []),
        ([change(1, "UPDATE", stay(2, discharge_date="2023-03-03"))], []),
        ([change(2, "UPDATE", stay(3, discharge_date="2023-03-04"))], [(9, 30)]),
        ([change(3, "UPDATE", stay(9, discharge_date="2023-04-03"))], [(9, 30)]),
        ([change(4, "DELETE", stay(4, discharge_date="2023-04-03"))], [(9, 0)]),
    ]
    for batch, expected in steps:
        append_rows(input_dir, "admission_changes", batch)
        assert (
            rows(
                alerts.stream_readmission_alerts(spark, input_dir, output_dir),
                "change_id",
                "gap_days",
            )
            == expected
        )


def test_discharge_matches_earliest_bill_within_deadline(spark, folder_of, output_dir):
    deadline = NOON + timedelta(days=14)
    epsilon = timedelta(microseconds=1)
    out_of_window = [
        submission(1, 1, submitted_at=NOON - epsilon),
        submission(2, 1, submitted_at=deadline + epsilon),
    ]
    input_dir = folder_of(
        admission_changes=[change(1, "UPDATE", stay(1), old_status="Critical")]
    )
    for batch, expected in [
        (out_of_window, None),
        ([submission(3, 1, submitted_at=deadline)], 3),
        ([submission(4, 1)], 4),
    ]:
        append_rows(input_dir, "bill_submissions", batch)
        matches_df = bills.stream_discharge_to_bill(spark, input_dir, output_dir)
        assert collect_as_dict(matches_df, "change_id", "submission_id") == {
            1: expected
        }


def test_applied_changes_are_audited_and_rejected_changes_are_quarantined(
    spark, folder_of, output_dir
):
    input_dir = folder_of(
        admissions=[open_stay(1), open_stay(2)],
        treatments=[treatment(1, 1)],
        audit_log=[
            {
                "log_id": 50,
                "table_name": "Admissions",
                "operation": "INSERT",
                "record_id": 1,
            }
        ],
        admission_changes=[
            change(5, "UPDATE", stay(1), old_status="Admitted"),
            change(6, "DELETE", stay(1)),
            change(7, "DELETE", stay(2, patient_id=9)),
            change(8, "INSERT", stay(3, patient_id=9, doctor_id=9)),
        ],
    )
    changes.stream_change_apply(spark, input_dir, output_dir)
    append_rows(
        input_dir,
        "admission_changes",
        [change(1, "UPDATE", open_stay(2, status="Critical"), old_status="Admitted")],
    )
    assert rows(
        changes.stream_change_apply(spark, input_dir, output_dir).drop("discharge_date")
    ) == [
        (1, True, "Discharged", 1, 2, NOON),
        (2, False, None, 0, 1, NOON),
        (3, False, None, 1, 0, None),
    ]
    assert rows(recent_audit(spark, output_dir), "log_id", "record_id") == [
        (50, 1),
        (51, 1),
        (52, 2),
    ]
    assert collect_as_dict(
        read_tables(spark, output_dir)[changes.REJECTED_CHANGES], "change_id", "reasons"
    ) == {
        6: [changes.STILL_REFERENCED_REASON],
        8: ["patient_id: orphan", "doctor_id: orphan"],
    }


def test_next_log_id_lookup_does_not_rescan_previous_append(spark, output_dir):
    def make_entries(count: int) -> DataFrame:
        return spark.range(count).selectExpr("id as record_id")

    with Warehouse(spark, output_dir).update() as txn:
        append_entries(txn, make_entries(60_000), ["record_id"])
        with measured(spark) as metrics:
            assert rows(
                append_entries(txn, make_entries(1), ["record_id"]), "log_id"
            ) == [(60_001,)]
    assert metrics["rows read"] < 20_000


def test_each_bill_is_routed_to_exactly_one_output(spark, folder_of, output_dir):
    submissions = [
        submission(1, 1, "9.99"),
        submission(2, 1, 10),
        submission(3, 1, None),
        submission(4, None, -1),
    ]
    bills.stream_billing_guard(
        spark,
        folder_of(treatments=[treatment(1, 1)], bill_submissions=submissions * 2),
        output_dir,
    )
    tables = read_tables(spark, output_dir)
    assert rows(tables[bills.REJECTED_BILLS], "submission_id") == [(1,), (4,)]
    assert rows(tables[bills.ACCEPTED_BILLS], "submission_id") == [(2,), (3,)]


def test_requests_are_staged_with_defaults_or_quarantined_with_payloads(
    spark, folder_of, output_dir
):
    payload = {
        name: value
        for name, value in doctor(7, years_exp="007").items()
        if name != "status"
    }
    requests = [
        request(1, "doctors", payload),
        request(2, "doctors", '{"cut off'),
        request(3, None, payload),
    ]
    intake.stream_intake_routing(spark, folder_of(intake_records=requests), output_dir)
    tables = read_tables(spark, output_dir)
    assert rows(
        tables[intake.staging_table("doctors")], "intake_id", "years_exp", "status"
    ) == [(1, 7, "Active")]
    assert rows(
        tables[intake.STAGING_QUARANTINE], "intake_id", "payload", "reasons"
    ) == [
        (2, '{"cut off', ["*: malformed"]),
        (3, requests[2]["payload"], ["*: unknown_target"]),
    ]


def test_feed_without_files_returns_stored_state(
    spark, folder_of, tmp_path, output_dir
):
    def ignore_feed_files(directory: str, names: list[str]) -> list[str]:
        return names if Path(directory).stem in FEED_TABLES else []

    input_dir = str(
        shutil.copytree(
            folder_of(admissions=[open_stay(1)]),
            tmp_path / "no_files",
            ignore=ignore_feed_files,
        )
    )
    assert rows(
        stays.stream_open_stay_board(spark, input_dir, output_dir), "admission_id"
    ) == [(1,)]
    append_rows(input_dir, "admission_changes", [change(1, "DELETE", open_stay(1))])
    assert stays.stream_open_stay_board(spark, input_dir, output_dir).isEmpty()


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, folder_of, output_dir
):
    def wait_for_entries(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            read_tables(spark, output_dir)
            .get(stays.AUDIT_TRAIL, "log_id bigint")
            .count()
            < count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    input_dir = folder_of(admission_changes=[change(1, "INSERT", open_stay(1))])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stays.audit_stream,
            spark,
            input_dir,
            output_dir,
            interval="200 milliseconds",
        )
        try:
            wait_for_entries(1)
            append_rows(
                input_dir, "admission_changes", [change(2, "INSERT", open_stay(2))]
            )
            wait_for_entries(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert rows(future.result(), "record_id") == [(1,), (2,)]
