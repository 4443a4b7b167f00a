"""The stay mart shuffles narrow rows, handles hospital skew and retains edge-case rows. All data is synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tests.network import bill, doctor, hospital, insurer, patient, stay, treatment
from wardline.plans import publish
from wardline.reports import mart


@pytest.fixture
def written_plan(spark, awkward_dir, configure, monkeypatch):
    """Return a function that publishes the mart with automatic broadcast joins disabled.

    The function returns the physical plan split at the final shuffle, as [after, before].
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.debug.maxToStringFields": 100,
        }
    )
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, path)

    def publish_and_split_plan() -> list[str]:
        publish.stay_mart_publish(spark, awkward_dir)
        (plan,) = plans
        return re.split(
            r"\bExchange ", plan.partition("BroadcastExchange")[0], maxsplit=1
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return publish_and_split_plan


def test_shuffles_avoid_range_partitioning_and_small_dimension_columns(written_plan):
    post_shuffle, pre_shuffle = written_plan()
    assert not re.search(
        "rangepartitioning|hospital_name|doctor_name|insurer|Broadcast", pre_shuffle
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", post_shuffle)) == {
        "hospital_id",
        "provider_id",
        "doctor_id",
    }


def test_large_doctors_table_is_not_broadcast_and_final_shuffle_uses_partition_columns(
    written_plan, monkeypatch
):
    monkeypatch.setattr(mart, "MAX_BROADCAST_DOCTORS", 1)
    post_shuffle, pre_shuffle = written_plan()
    assert "Join [doctor_id" not in post_shuffle
    assert "Broadcast" not in pre_shuffle
    assert re.match(r"hashpartitioning\(hospital_id#\d+L, is_open", pre_shuffle)


@pytest.mark.parametrize("partitions", [8, 2500])
def test_skewed_hospital_partition_is_split_into_sorted_files(
    spark, folder_of, configure, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    hospital_ids = [1] * 6000 + list(range(2, 30)) * 100
    stays = [
        stay(
            n,
            patient_id=n,
            hospital_id=hospital_id,
            admission_date=f"2023-02-{n % 28 + 1:02d}",
        )
        for n, hospital_id in enumerate(hospital_ids)
    ]
    files = publish.stay_mart_publish(spark, folder_of(admissions=stays)).inputFiles()
    skewed_partition_files = [
        file.removeprefix("file://") for file in files if "/hospital_id=1/" in file
    ]
    dates_by_file = [
        pq.ParquetFile(file).read()["admission_date"].to_pylist()
        for file in skewed_partition_files
    ]
    assert sum(map(len, dates_by_file)) == 6000
    assert all(len(dates) <= 3000 and dates == sorted(dates) for dates in dates_by_file)
