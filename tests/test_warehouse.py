"""Test that warehouse versions commit atomically and scratch tables are written to the shared directory."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_as_dict, rows
from tests.stops import stopping
from wardline import Warehouse, read_tables
from wardline.errors import ConcurrentWriteError, ConfigurationError, RequestError
from wardline.plans.layout import compact_tables
from wardline.sources.folders import read_publish_label, publish_folder
from wardline.sources.scratch import new_scratch_path, materialize, scratch_scope


@pytest.fixture
def warehouse(spark, folder_of, output_dir) -> Warehouse:
    return Warehouse(spark, output_dir, copy_of=folder_of())


def add_patient(warehouse: Warehouse, patient_id: int) -> None:
    with warehouse.update() as txn:
        txn.append(
            "patients",
            txn.patients.limit(1).withColumn(
                "patient_id", lit(patient_id).cast("long")
            ),
        )


def local_path(url: str) -> Path:
    return Path(url.removeprefix("file:"))


def test_earlier_versions_stay_readable(spark, warehouse, output_dir):
    add_patient(warehouse, 2)
    with warehouse.update() as txn:
        txn.replace("patients", txn.patients.where("patient_id = 2"))
    assert rows(read_tables(spark, output_dir).patients, "patient_id") == [(2,)]
    assert rows(read_tables(spark, output_dir, version=1).patients, "patient_id") == [
        (1,),
        (2,),
    ]


def test_interrupted_transaction_commits_no_tables(spark, warehouse, output_dir):
    add_patient(warehouse, 2)
    with pytest.raises(KeyboardInterrupt), warehouse.update() as txn:
        txn.replace("patients", txn.patients.limit(0))
        txn.append("notes", spark.range(3))
        assert txn.patients.isEmpty()
        raise KeyboardInterrupt
    reloaded_tables = read_tables(spark, output_dir)
    assert reloaded_tables.patients.count() == 2
    assert "notes" not in reloaded_tables


def test_stale_writer_fails_without_overwriting(spark, warehouse, output_dir):
    add_patient(warehouse, 2)
    stale_writer = Warehouse(spark, output_dir)
    add_patient(warehouse, 3)
    with pytest.raises(ConcurrentWriteError):
        add_patient(stale_writer, 4)
    assert rows(read_tables(spark, output_dir).patients, "patient_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_concurrent_transactions_merge_unless_they_modify_same_table(spark, warehouse):
    with warehouse.update() as outer_txn:
        outer_txn.append("notes", spark.range(1))
        add_patient(warehouse, 2)
    assert (warehouse.current.patients.count(), warehouse.current["notes"].count()) == (
        2,
        1,
    )
    with pytest.raises(ConcurrentWriteError), warehouse.update() as outer_txn:
        outer_txn.replace("patients", outer_txn.patients)
        add_patient(warehouse, 3)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, output_dir):
    def upsert(ids: range, value: str) -> set[str]:
        with Warehouse(spark, output_dir).update() as txn:
            txn.put(
                "notes",
                spark.range(ids.start, ids.stop).withColumn("value", lit(value)),
                ["id"],
            )
        return set(txn.entry("notes").folders)

    before = upsert(range(100), "old")
    after = upsert(range(7, 8), "new")
    assert len(before) > 1
    assert len(before - after) == len(after - before) == 1
    assert upsert(range(0), "none") == after
    upsert(range(99, 101), "new")
    expected = dict.fromkeys(range(100), "old") | dict.fromkeys([7, 99, 100], "new")
    assert (
        collect_as_dict(read_tables(spark, output_dir)["notes"], "id", "value")
        == expected
    )


def test_repeated_upserts_in_one_transaction_keep_latest_value(spark, warehouse):
    with warehouse.update() as txn:
        for value in ("b", "c", "a"):
            txn.put("notes", spark.range(1).withColumn("value", lit(value)), ["id"])
    assert rows(warehouse.current["notes"]) == [(0, "a")]


def test_explicit_compaction_merges_directories_and_splits_oversized_partitions(
    spark, warehouse, monkeypatch
):
    with warehouse.update() as txn:
        for _ in range(3):
            txn.append("log", spark.range(2))
        txn.put("notes", spark.range(3000), ["id"])
    assert len(warehouse.current.entry("log").folders) == 3
    monkeypatch.setattr("wardline.sources.partitions.ROWS_PER_PARTITION", 100)
    assert rows(compact_tables(spark, warehouse.root, ["log", "notes"])) == [
        ("log", 6),
        ("notes", 3000),
    ]
    compacted_tables = read_tables(spark, warehouse.root)
    assert len(compacted_tables.entry("log").folders) == 1
    assert len(compacted_tables.entry("notes").folders) >= 30


def test_publish_folder_replaces_directory_atomically(spark, tmp_path):
    target_dir = str(tmp_path / "published")
    publish_folder(spark, target_dir, spark.range(3).write.parquet, "first")
    with stopping(after_versions=0):
        publish_folder(spark, target_dir, spark.range(5).write.parquet, "second")
    assert (
        read_publish_label(spark, target_dir),
        spark.read.parquet(target_dir).count(),
    ) == ("first", 3)
    assert [path.name for path in tmp_path.iterdir()] == ["published"]
    publish_folder(spark, target_dir, spark.range(1).write.parquet, "third")
    assert (
        read_publish_label(spark, target_dir),
        spark.read.parquet(target_dir).count(),
    ) == ("third", 1)
    with pytest.raises(RequestError, match="holds other data"):
        publish_folder(spark, str(tmp_path), spark.range(1).write.parquet)


def test_rewrite_skips_directories_without_matching_rows(warehouse):
    add_patient(warehouse, 2)
    original_dir, appended_dir = warehouse.current.entry("patients").folders
    with warehouse.update() as txn:
        txn.rewrite(
            "patients",
            col("patient_id") == 2,
            lambda df: df.withColumn("city", lit("Moved")),
        )
    assert collect_as_dict(warehouse.current.patients, "patient_id", "city") == {
        1: None,
        2: "Moved",
    }
    assert original_dir in warehouse.current.entry("patients").folders
    assert appended_dir not in warehouse.current.entry("patients").folders


def test_cloned_warehouse_inherits_deduplication_state(spark, warehouse, output_dir):
    with warehouse.update() as txn:
        txn.append("ledger", spark.range(3))
    assert rows(
        Warehouse(spark, copy_of=output_dir).current.unseen(
            "ledger", spark.range(4), "id"
        )
    ) == [(3,)]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, output_dir, tmp_path):
    with warehouse.update() as txn:
        txn.compact("patients")
    copy_dir = shutil.copytree(output_dir, tmp_path / "elsewhere")
    assert all(
        local_path(file).is_relative_to(copy_dir)
        for file in read_tables(spark, str(copy_dir)).patients.inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
