"""Parquet directories bucketed by `admission_id` for shuffle-free joins.

Spark stores bucketing metadata only in the catalog, so each directory is registered as an external table.
The files themselves are plain Parquet.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKET_KEY = "admission_id"


def write_bucketed(df: DataFrame, path: str, num_buckets: int, **options: str) -> None:
    """Write one sorted file per bucket to a new directory."""
    writer = (
        df.repartition(num_buckets, BUCKET_KEY)
        .write.bucketBy(num_buckets, BUCKET_KEY)
        .sortBy(BUCKET_KEY)
    )
    writer.saveAsTable(_catalog_name(path), format="parquet", path=path, **options)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read a `write_bucketed` table, registering it in the catalog if another session wrote it."""
    table_name = _catalog_name(path)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"create table if not exists {table_name} ({schema.toDDL()}) using parquet"
        f" clustered by ({BUCKET_KEY}) sorted by ({BUCKET_KEY}) into {num_buckets} buckets location '{location}'"
    )
    return spark.table(table_name)


def unregister_bucketed(spark: SparkSession, path: str) -> None:
    """Drop the external table for `path`, if it exists, without deleting its files."""
    spark.sql(f"drop table if exists {_catalog_name(path)}")


def _catalog_name(path: str) -> str:
    return f"wardline_{sha256(path.encode()).hexdigest()[:24]}"
