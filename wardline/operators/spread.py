"""Partition sizing for key-only shuffles, based on key cardinality.

Adaptive query execution (AQE) coalesces shuffle partitions by compressed size. A key takes a few bytes
compressed but nearly a hundred in a sort or hash table, so a coalesced task can need a gigabyte of
memory. AQE does not coalesce a shuffle with an explicit partition count, or any shuffle joined to it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

# Session config for the target maximum number of distinct keys per task.
MAX_KEYS_SETTING = "spark.wardline.maxTaskKeys"
MAX_KEYS = 500_000


def fits_single_task(spark: SparkSession, num_keys: int) -> bool:
    return num_keys <= _max_keys(spark)


def repartition_by_key_count(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Repartition `df` by `key` into enough partitions for `num_keys` distinct keys, unless they fit in one task."""
    spark = df.sparkSession
    return (
        df
        if fits_single_task(spark, num_keys)
        else df.repartition(_required_task_count(spark, num_keys), key)
    )


def distinct_keys(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Return the distinct values of `key`, for joining to a table partitioned for `num_keys` keys.

    Hot keys are deduplicated per source partition before they are shuffled to a single task.
    Materialize `df` first unless it is a plain scan.
    """
    spark, keys_df = df.sparkSession, df.select(key)
    if _required_task_count(spark, num_keys) == shuffle_partitions(spark):
        return keys_df.distinct()
    # Spark only deduplicates map-side when it chooses the partition count itself.
    tagged_df = keys_df.withColumn("source", spark_partition_id())
    deduped_by_source = tagged_df.repartition(
        _required_task_count(spark, df.count()), key, "source"
    ).distinct()
    return repartition_by_key_count(
        deduped_by_source.select(key), key, num_keys
    ).distinct()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _required_task_count(spark: SparkSession, num_keys: int) -> int:
    return max(ceil(num_keys / _max_keys(spark)), shuffle_partitions(spark))


def _max_keys(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_KEYS_SETTING, str(MAX_KEYS)))
