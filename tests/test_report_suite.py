"""Test that the report suite joins stays to patients and bills once and matches each standalone report."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_table, get_runnable_job, rows
from tests.network import bill, patient, stay, treatment
from wardline import read_tables
from wardline.plans import publish
from wardline.sources.joined import joined_once


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def unchecked_dir(folder_of) -> str:
    """Write synthetic rows with duplicate, null and unmatched join keys on every side of the joins."""
    stay_keys = [
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 2),
        (4, 9),
        (5, None),
        (None, 1),
        (6, 1),
        (7, 3),
    ]
    bills = [
        (1, 100),
        (2, 900),
        (2, 50),
        (4, 700),
        (5, 10),
        (None, 20),
        (8, 30),
        (7, 800),
    ]
    return folder_of(
        patients=[
            patient(1),
            patient(2),
            patient(2, full_name="Twin"),
            patient(3, full_name=None),
            patient(None),
        ],
        admissions=[
            stay(n, patient_id=patient_id, admission_date=f"2023-02-0{n or 9}")
            for n, patient_id in stay_keys
        ],
        billing=[
            bill(admission_id, amount, bill_id=n)
            for n, (admission_id, amount) in enumerate(bills)
        ],
        treatments=[
            treatment(n, admission_id)
            for n, admission_id in enumerate([1, 2, 2, 3, 4, 7, None])
        ],
    )


def test_reports_share_one_join_and_clean_up_intermediates(
    spark, unchecked_dir, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    def list_intermediates() -> tuple:
        bucket_files = Path(spark.conf.get("spark.checkpoint.dir")).glob(
            "wardline/*/part-*_0*.parquet"
        )
        return spark.catalog.listTables(), set(bucket_files)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    initial_intermediates = list_intermediates()
    publish.report_suite_run(spark, unchecked_dir, str(tmp_path / "reports"))
    assert len(plans) >= 12
    assert (
        sum(
            "/admissions.parquet" in plan and "/billing.parquet" in plan
            for plan in plans
        )
        == 0
    )
    assert list_intermediates() == initial_intermediates


def test_published_reports_match_standalone_runs(spark, unchecked_dir, output_dir):
    sort_columns = {
        "admission_summary": "admission_date",
        "billing_breakdown": "total_amount",
        "billing_reconciliation": "unexplained_gap",
        "bills_above_condition_avg": "above_avg_by",
    }
    for (name,) in rows(
        publish.report_suite_run(spark, unchecked_dir, output_dir), "report"
    ):
        published_df = spark.read.parquet(f"{output_dir}/{name}")
        assert_same_table(
            published_df.toArrow(),
            get_runnable_job(name)(spark, unchecked_dir).toArrow(),
        )
    for name, column in sort_columns.items():
        values = pq.read_table(f"{output_dir}/{name}")[column].to_pylist()
        assert len(set(values)) > 1
        assert values == sorted(values, reverse=True)


def test_treatments_are_aggregated_once_and_temp_table_is_removed(
    spark, unchecked_dir, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    publish.report_suite_run(spark, unchecked_dir)
    assert sum(plan.count("/treatments.parquet") for plan in plans.values()) == 1
    (temp_dir,) = (path for path, plan in plans.items() if "collect_top_k" in plan)
    assert "rangepartitioning" not in plans[temp_dir]
    assert not Path(temp_dir).exists()


def test_treated_stays_preserve_cardinality_with_missing_or_duplicate_patients(
    spark, unchecked_dir
):
    tables = read_tables(spark, unchecked_dir)
    columns = ("admission_id", "num_treatments")
    with joined_once(spark, tables) as joined_tables:
        for source in (tables, joined_tables):
            assert rows(source.treated_stays(), *columns) == [
                (1, 1),
                *[(2, 2)] * 4,
                (4, 1),
                (7, 1),
            ]
            assert rows(source.treated_patient_stays(), *columns) == [
                (1, 1),
                *[(2, 2)] * 8,
                (7, 1),
            ]


def test_selecting_only_treatment_counts_prunes_treatment_names(spark, unchecked_dir):
    counts_df = (
        read_tables(spark, unchecked_dir)
        .treated_stays()
        .select("num_treatments", "num_failed")
    )
    assert "treatment_name" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("name", ["admission_summary", "billing_breakdown"])
def test_small_dimensions_are_broadcast_joined_after_sort_shuffle(
    spark, data_dir, name
):
    plan = get_executed_plan(get_runnable_job(name)(spark, str(data_dir / "sf0.01")))
    assert plan.count("rangepartitioning") == 1
    assert plan.index("BroadcastHashJoin [hospital_id") < plan.index(
        "rangepartitioning"
    )
