"""Shared union, join and deduplication helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, max_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to an aggregate with one row per key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small, and otherwise splits the
    skewed partitions of `df`. Skew join handling only applies when the join reads two shuffles directly
    and nothing downstream relies on its partitioning, but an aggregate is already partitioned by its
    key. Wrapping the join keys in a no-op expression on both inputs and the output hides that
    partitioning from the planner.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    wrapped_keys = {name: greatest(name, name) for name in join_keys}
    return (
        df.withColumns(wrapped_keys)
        .join(lookup_df.withColumns(wrapped_keys), join_keys, how)
        .withColumns(wrapped_keys)
    )


def filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large `df` to the keys in `batch_df` ahead of a lookup join.

    An outer join cannot broadcast its preserved side, so even a tiny batch would shuffle the whole
    table. This semi join can broadcast the batch keys, and is pushed below the aggregation if `df` is an aggregate.
    """
    return df.join(batch_df.select(key).distinct(), key, "left_semi")


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` for each key. Each task emits at most one row per key."""
    value_cols = [column for column in df.columns if column not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), order_col).alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*").select(*df.columns)
