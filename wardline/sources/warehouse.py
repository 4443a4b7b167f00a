"""Atomic commits across multiple Parquet tables.

Spark writes every result to a new directory, and a small manifest lists the directories that make up
each table::

    <root>/<table>/<random name>/part-*.parquet
    <root>/<partitioned table>/<random name>/key_partition=5/part-*.parquet
    <root>/_versions/0000000007.json

Readers use the latest manifest, and manifests are created atomically. As a result, a job that fails
midway changes nothing, a stay and its audit entry become visible together, and earlier versions
remain readable. A table is the union of its directories. This module never overwrites or deletes data.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from hashlib import sha256
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from wardline.errors import ConcurrentWriteError
from wardline.functions.dates import within
from wardline.schema import DECLARED_TABLES, FEED_TABLES, STORED_TABLES
from wardline.session import run_concurrently
from wardline.sources.buckets import read_bucketed, write_bucketed
from wardline.sources.files import HadoopPath
from wardline.sources.partitions import PARTITION, Partitioning
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import Tables, empty

YEAR_COLUMN = "admission_year"

_MANIFEST_DIR = "_versions"

# Captures the warehouse data directory, including any partition subdirectory, from a part file's path.
_DATA_DIR_PATTERN = r"/([0-9a-f]{32}(?:/\w+=\w+)?)/part-[^/]*$"


@dataclass(frozen=True)
class ManifestEntry:
    """A table's location and storage layout. Declared tables do not need a `schema`."""

    folders: Sequence[str] = ()
    schema: dict | None = None
    partitioning: Partitioning | None = None
    buckets: int | None = None


class Version(Tables):
    """A snapshot of the tables and job `progress` recorded in one manifest."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        entries: dict[str, ManifestEntry],
        progress: dict[str, Any],
    ) -> None:
        super().__init__(lambda table: self._scan(table, self.entry(table)))
        self.spark = spark
        self.root = root
        self.number = number
        self.entries = dict(entries)
        self.progress = dict(progress)

    def __contains__(self, table: str) -> bool:
        return table in self.entries

    def entry(self, table: str) -> ManifestEntry:
        """Return the table's entry. Feeds are external and not tracked in manifests, so they use their raw path."""
        return (
            ManifestEntry([raw_table_path(self.root, table)])
            if table in FEED_TABLES
            else self.entries[table]
        )

    def get(self, table: str, schema: StructType | str) -> DataFrame:
        """Return the table, or an empty DataFrame with `schema` if it does not exist yet."""
        return self[table] if table in self else empty(self.spark, schema)

    def unseen(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose `key` is not in the table, or all rows if the table does not exist."""
        if table not in self:
            return df
        return df.join(self[table].select(key), key, "left_anti").select(*df.columns)

    def around(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that `keys_df` maps to, or the whole table if it is unpartitioned."""
        return self._scan(
            table, replace(self.entry(table), folders=self._folders_for(table, keys_df))
        )

    def admitted_between(self, start: date | None, end: date | None) -> DataFrame:
        """Filter admissions as `Tables` does, pruning out-of-range year partitions before listing files."""
        start_year = (start or date.min).year
        end_year = (end or date.max).year

        def may_overlap_range(folder: str) -> bool:
            year_match = re.search(rf"/{YEAR_COLUMN}=(\d+)$", folder)
            return year_match is None or start_year <= int(year_match[1]) <= end_year

        entry = self.entry("admissions")
        entry = replace(
            entry,
            folders=[folder for folder in entry.folders if may_overlap_range(folder)],
        )
        return self._scan("admissions", entry).where(
            within("admission_date", start, end)
        )

    def fingerprint(self, *tables: str) -> str:
        """Return a hash that changes with the tables' files, used to distinguish a restart from a new run."""
        folders = [folder for table in tables for folder in self.entry(table).folders]
        fingerprints = [
            HadoopPath(self.spark, folder).fingerprint() for folder in folders
        ]
        return sha256("\n".join(fingerprints).encode()).hexdigest()

    def _folders_for(self, table: str, keys_df: DataFrame) -> Sequence[str]:
        entry = self.entry(table)
        if not entry.partitioning or not entry.folders:
            return entry.folders
        partition_ids = entry.partitioning.touched_by(keys_df)
        return [
            folder
            for folder in entry.folders
            if int(folder.rpartition("=")[2]) in partition_ids
        ]

    def _scan(self, table: str, entry: ManifestEntry) -> DataFrame:
        schema = (
            DECLARED_TABLES[table].struct
            if table in DECLARED_TABLES
            else StructType.fromJson(entry.schema)
        )
        if entry.buckets and entry.folders:
            return read_bucketed(self.spark, entry.folders[0], schema, entry.buckets)
        return self._read_folders(entry.folders, schema)

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*folders)
        # Spark moves partition columns to the end, so restore the schema's column order.
        return df if df.columns == schema.names else df.select(*schema.names)


class DraftVersion(Version):
    """An uncommitted version that reads its own writes. Threads may write different tables concurrently.

    Each write returns the written rows. These may include columns beyond a stored table's declared
    schema, such as the action a statement took on each row; table readers do not see those columns.
    A table keeps its partitioning until its layout is explicitly changed.
    """

    def append(self, table: str, df: DataFrame) -> DataFrame:
        return self._write(table, df, self._listed(table).folders)

    def append_each(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.append, *item) for item in tables.items())
        )

    def append_unseen(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Append only the rows whose `key` is not already in the table, so reruns are idempotent."""
        return self.append(table, self.unseen(table, df, key))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        return self._write(table, df, ())

    def replace_each(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, (partial(self.replace, *item) for item in tables.items())
        )
        return dict(zip(tables, written_dfs, strict=True))

    def arrange(
        self, table: str, df: DataFrame, key: Sequence[str] = (), row_count: int = 0
    ) -> DataFrame:
        """Replace the table, partitioned by `key` and sized for `row_count` rows, or unpartitioned if `key` is empty."""
        self.entries[table] = ManifestEntry(
            partitioning=(
                Partitioning.for_table(self.spark, key, row_count) if key else None
            )
        )
        return self.replace(table, df)

    def arrange_by_year(self, df: DataFrame) -> None:
        """Replace the admissions table, partitioned by `YEAR_COLUMN`."""
        self.entries["admissions"] = ManifestEntry(
            self._write_split("admissions", df, YEAR_COLUMN)
        )

    def arrange_by_values(
        self, table: str, df: DataFrame, partition_cols: Sequence[str]
    ) -> None:
        """Replace a derived table, partitioned by `partition_cols` to enable Spark's partition pruning."""
        folder = self.new_folder(table)
        df.write.partitionBy(*partition_cols).parquet(folder)
        self.entries[table] = ManifestEntry([folder], df.schema.jsonValue())

    def arrange_in_buckets(self, table: str, df: DataFrame, num_buckets: int) -> None:
        """Replace the table, bucketed by stay. Bucketing is lost on the next write."""
        folder = self.new_folder(table)
        write_bucketed(df, folder, num_buckets)
        self.entries[table] = ManifestEntry([folder], buckets=num_buckets)

    def rewrite(
        self, table: str, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` only to directories with a row matching `condition`, and return the whole table."""
        affected_folders = folders = self._listed(table).folders
        if len(folders) > 1:
            data_dir = regexp_extract("_metadata.file_path", _DATA_DIR_PATTERN, 1)
            matched_dirs = {
                row[0]
                for row in self[table]
                .where(condition)
                .select(data_dir)
                .distinct()
                .collect()
            }
            affected_folders = [
                folder
                for folder in folders
                if "".join(re.findall(_DATA_DIR_PATTERN, f"{folder}/part-"))
                in matched_dirs
            ]
        rewritten_df, unchanged_entry = self._rewrite(
            table, affected_folders, transform
        )
        return rewritten_df.unionByName(
            self._scan(table, unchanged_entry), allowMissingColumns=True
        )

    def rewrite_around(
        self,
        table: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to the partitions that `keys_df` maps to, without reading any others."""
        self._rewrite(table, self._folders_for(table, keys_df), transform)

    def put(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Upsert `df` by rewriting the affected partitions. `df` must be materialized and unique on `key`.

        A new table is partitioned by `partition_by`, which defaults to `key` and must be determined by it.
        """

        def upsert(existing_df: DataFrame) -> DataFrame:
            return df.unionByName(existing_df.join(df, list(key), "left_anti"))

        if table in self:
            self.rewrite_around(table, df, upsert)
        else:
            self.arrange(table, df, partition_by or key, df.count())

    def compact(self, table: str) -> None:
        """Compact the table into one new directory, or one per partition, resizing the partition count to fit."""
        df = self[table]
        partitioning = self.entry(table).partitioning
        self.arrange(table, df, partitioning.key if partitioning else (), df.count())

    def new_folder(self, name: str) -> str:
        """Return a new, unique path in the warehouse."""
        return f"{self.root}/{name}/{uuid4().hex}"

    def _rewrite(
        self,
        table: str,
        affected_folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, ManifestEntry]:
        """Rewrite `affected_folders` and return the written rows and an entry for the unchanged directories."""
        entry = self._listed(table)
        replaced_folders = set(affected_folders)
        unchanged_entry = replace(
            entry,
            folders=[
                folder for folder in entry.folders if folder not in replaced_folders
            ],
        )
        return (
            self._write(
                table,
                transform(self._scan(table, replace(entry, folders=affected_folders))),
                unchanged_entry.folders,
            ),
            unchanged_entry,
        )

    def _write(
        self, table: str, df: DataFrame, retained_folders: Sequence[str]
    ) -> DataFrame:
        partitioning = self._listed(table).partitioning
        if partitioning:
            folders = self._write_split(table, partitioning.dealt(df), PARTITION)
        else:
            folders = [self.new_folder(table)]
            df.write.parquet(folders[0])
        schema = None if table in DECLARED_TABLES else df.schema.jsonValue()
        self.entries[table] = ManifestEntry(
            [*retained_folders, *folders], schema, partitioning
        )
        return self._read_folders(folders, df.schema)

    def _write_split(self, table: str, df: DataFrame, partition_col: str) -> list[str]:
        folder = self.new_folder(table)
        df.write.partitionBy(partition_col).parquet(folder)
        names = sorted(HadoopPath(self.spark, folder).names())
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{partition_col}=")
        ]

    def _listed(self, table: str) -> ManifestEntry:
        return self.entries.get(table, ManifestEntry())


class Warehouse:
    """A directory of versioned tables that supports one writer process at a time.

    `root` defaults to a new directory under `spark.checkpoint.dir`. A new warehouse starts with
    nine empty tables, or as a shallow clone of the tables in `copy_of`. A clone references the
    source files, without ever modifying them, until a table is replaced or compacted.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, copy_of: str | None = None
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root or new_scratch_path(spark)).absolute()
        self.current = _load_version(spark, self.root) or self._first_version(copy_of)
        self._publishing = Lock()

    @contextmanager
    def update(self) -> Iterator[DraftVersion]:
        """Yield a draft and commit its writes as one new version. Nothing is committed if the block raises."""
        base = self.current
        draft = DraftVersion(
            self.spark, self.root, base.number + 1, base.entries, base.progress
        )
        yield draft
        with self._publishing:
            self._publish(
                _merge_draft_changes(base.entries, draft.entries, self.current.entries),
                _merge_draft_changes(
                    base.progress, draft.progress, self.current.progress
                ),
            )

    def run_once(
        self,
        step: str,
        input_fingerprint: str,
        run_step: Callable[[DraftVersion], object],
    ) -> None:
        """Call `run_step` and commit, unless `step` was last committed with the same `input_fingerprint`."""
        if self.current.progress.get(step) != input_fingerprint:
            with self.update() as draft:
                run_step(draft)
                draft.progress[step] = input_fingerprint

    def _first_version(self, copy_of: str | None) -> Version:
        entries = (
            read_tables(self.spark, copy_of).entries
            if copy_of
            else dict.fromkeys(STORED_TABLES, ManifestEntry())
        )
        return Version(self.spark, self.root, 0, entries, {})

    def _publish(
        self, entries: dict[str, ManifestEntry], progress: dict[str, Any]
    ) -> None:
        number = self.current.number + 1
        # Store paths under the root as relative paths so the warehouse can be moved.
        tables = {
            table: asdict(
                replace(
                    entry,
                    folders=[f.removeprefix(f"{self.root}/") for f in entry.folders],
                )
            )
            for table, entry in entries.items()
        }
        manifest = json.dumps({"tables": tables, "progress": progress})
        if not HadoopPath(self.spark, _manifest_path(self.root, number)).create_text(
            manifest
        ):
            raise ConcurrentWriteError(
                f"Another job published version {number} of {self.root} first."
            )
        self.current = Version(self.spark, self.root, number, entries, progress)


def read_tables(
    spark: SparkSession, folder: str, version: int | None = None
) -> Version:
    """Read tables from a warehouse (latest version by default) or a directory of `<table>.parquet`.

    Declared schemas are applied in both cases.
    """
    root = HadoopPath(spark, folder).absolute()
    raw_entries = {
        table: ManifestEntry([raw_table_path(root, table)]) for table in STORED_TABLES
    }
    return _load_version(spark, root, version) or Version(
        spark, root, 0, raw_entries, {}
    )


def raw_table_path(folder: str, table: str) -> str:
    """Return the path of a raw input table, which may be a single Parquet file or a directory."""
    return f"{folder}/{table}.parquet"


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/{_MANIFEST_DIR}/{number:010d}.json"


def _load_version(
    spark: SparkSession, root: str, number: int | None = None
) -> Version | None:
    if number is None:
        latest_manifest = HadoopPath(
            spark, f"{root}/{_MANIFEST_DIR}/*.json"
        ).last_match()
        if latest_manifest is None:
            return None
        number = int(latest_manifest.removesuffix(".json"))
    manifest = json.loads(HadoopPath(spark, _manifest_path(root, number)).read_text())
    entries = {}
    for table, metadata in manifest["tables"].items():
        folders = [
            folder if ":/" in folder else f"{root}/{folder}"
            for folder in metadata["folders"]
        ]
        partitioning = metadata["partitioning"] and Partitioning(
            **metadata["partitioning"]
        )
        entries[table] = ManifestEntry(
            folders, metadata["schema"], partitioning, metadata["buckets"]
        )
    return Version(spark, root, number, entries, manifest["progress"])


def _merge_draft_changes(base: dict, draft: dict, current: dict) -> dict:
    """Merge the draft's changes since `base` into `current`, raising if another thread changed the same keys."""
    changes = {name: value for name, value in draft.items() if value != base.get(name)}
    conflicts = [name for name in changes if current.get(name) != base.get(name)]
    if conflicts:
        raise ConcurrentWriteError(
            f"Another update changed {', '.join(conflicts)} first."
        )
    return current | changes
