"""Tests for running jobs from the command line."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from tests.compare import rows
from tests.network import bill, open_stay
from wardline import cli, read_tables
from wardline.jobs import all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_options_are_parsed_by_type():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        ["patient_history", "in", "none", "--start", "none", "--end", "2024-02-29"]
    )
    assert (options.name, options.start, options.end) == (
        "none",
        None,
        date(2024, 2, 29),
    )
    assert parse_args(["hospital_revenue_summary", "in", "4"]).hospital_id == 4
    assert parse_args(["compact_tables", "in", '["billing"]']).tables == ["billing"]


def test_today_is_the_current_utc_date():
    before = datetime.now(UTC).date()
    as_of = (
        cli.build_parser()
        .parse_args(["discharge_update", "in", "--as-of", "today"])
        .as_of
    )
    assert before <= as_of <= datetime.now(UTC).date()


def test_report_is_printed_or_saved(spark, folder_of, tmp_path, capsys):
    input_dir = folder_of(admissions=[open_stay(1)], billing=[bill(1)])
    assert cli.main(["patient_spend_tiers", input_dir]) == 0
    assert "Platinum" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "critical_patients",
                input_dir,
                "--as-of",
                "2023-03-08",
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "saved")), "days_admitted") == [(7,)]


def test_write_job_modifies_only_output_dir(spark, folder_of, output_dir):
    input_dir = folder_of(admissions=[open_stay(1)])
    assert (
        cli.main(
            [
                "discharge_update",
                input_dir,
                "--output-dir",
                output_dir,
                "--values",
                '{"status": "Critical"}',
            ]
        )
        == 0
    )
    assert rows(read_tables(spark, output_dir).admissions, "status") == [("Critical",)]
    assert rows(read_tables(spark, input_dir).admissions, "status") == [("Admitted",)]


def test_dml_statements_apply_sequentially_to_same_warehouse(
    spark, folder_of, output_dir, tmp_path
):
    input_dir = folder_of(admissions=[open_stay(1)])
    new_rows_dir = str(tmp_path / "new")
    key_map_dir = str(tmp_path / "map")
    spark.sql("select 1 as admission_id, 40 as total_amount").write.parquet(
        new_rows_dir
    )
    spark.sql("select 1 as old_id, 5 as new_id").write.parquet(key_map_dir)

    def run_job(job: str, *args: str) -> int:
        return cli.main([job, input_dir, *args, "--output-dir", output_dir])

    assert run_job("insert_from_files", "billing", new_rows_dir) == 0
    assert (
        run_job(
            "update_where",
            "billing",
            "bill_id = 1",
            '{"patient_paid": "total_amount / 2"}',
        )
        == 0
    )
    assert run_job("admission_key_cascade", "--key-map-dir", key_map_dir) == 0
    assert rows(
        read_tables(spark, output_dir).billing, "admission_id", "patient_paid"
    ) == [(5, 20)]
    assert [
        run_job("delete_where", table, "true")
        for table in ("admissions", "billing", "admissions")
    ] == [1, 0, 0]
    assert read_tables(spark, output_dir).admissions.isEmpty()


def test_rejected_request_logs_error_and_returns_nonzero_exit_code(folder_of, caplog):
    assert cli.main(["blood_donor_match", folder_of(), "99"]) == 1
    assert "Error: Patient not found." in caplog.text
