"""Hash partitioning of Parquet tables by key, so that small updates touch few partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

PARTITION = "key_partition"

# Changing one row reads and rewrites its whole partition. Up to this limit, partition size and
# partition count both grow with the square root of the table's row count.
ROWS_PER_PARTITION = 2_000_000
_ROWS_PER_ROOT = 12


@dataclass(frozen=True)
class Partitioning:
    """Hash partitioning into `count` partitions on the bigint columns in `key`."""

    key: list[str]
    count: int

    @staticmethod
    def for_table(
        spark: SparkSession, key: Sequence[str], row_count: int = 0
    ) -> Partitioning:
        """Size the partitioning for `row_count` rows, with at least one partition per cluster core."""
        num_partitions = max(
            isqrt(row_count) // _ROWS_PER_ROOT, ceil(row_count / ROWS_PER_PARTITION)
        )
        return Partitioning(
            list(key), max(num_partitions, spark.sparkContext.defaultParallelism)
        )

    def number(self) -> Column:
        return pmod(
            xxhash64(*(col(name).cast("long") for name in self.key)), lit(self.count)
        )

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the partition numbers that the keys in `df` hash to. Collects at most `count` values."""
        return {row[0] for row in df.select(self.number()).distinct().collect()}

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add `PARTITION` and rebalance on it to limit the file count. Skewed partitions are split across tasks."""
        return df.withColumn(PARTITION, self.number()).hint("rebalance", PARTITION)
