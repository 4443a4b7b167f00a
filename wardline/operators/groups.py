"""Order-dependent aggregates that avoid collecting entire groups."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    floor,
    lit,
    shiftright,
    struct,
    transform,
)
from pyspark.sql.internal import InternalFunction

from wardline.functions.text import truncate_to_bytes
from wardline.operators.combine import join_lookup
from wardline.sources.scratch import materialize

# Lists in reports are truncated to this many UTF-8 bytes, matching MySQL's GROUP_CONCAT default.
MAX_CONCAT_BYTES = 1024

# Splits the decimal(10,2) range into 200,000 buckets of at most 100,000 distinct values each.
_MEDIAN_BAND_DIGITS = 3


def group_concat(
    text_col: str,
    order_cols: Sequence[str],
    separator: str,
    max_bytes: int = MAX_CONCAT_BYTES,
) -> Column:
    """Concatenate a group's `text_col` values, sorted by `order_cols` then by value, and truncate to `max_bytes`.

    Even empty strings add a separator, so only a bounded number of rows can appear in the result. Each
    task keeps that many in a top-k heap, so a large group is never collected, and sums over all its
    rows can run in the same pass. `collect_top_k` is the aggregate used by Spark's recommenders; it has
    no public API in Spark 4.1.
    """
    max_items = ceil(max_bytes / len(separator.encode())) + 1
    first_rows = InternalFunction.collect_top_k(
        struct(*order_cols, text_col), max_items, reverse=True
    )
    concatenated = array_join(first_rows[text_col], separator)
    # Truncation references its input several times; binding it to a lambda argument evaluates it only once.
    return transform(
        array(concatenated), lambda text: truncate_to_bytes(text, max_bytes)
    )[0]


def lower_median(
    df: DataFrame, key_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of `value_col` per key, using the lower middle value for even counts.

    Counts per bucket locate the bucket containing the median, then counts per value locate the median
    within it. Both windows run over aggregated counts, so their size is bounded by the type of `value_col`.
    """
    by_key = Window.partitionBy(*key_cols)
    counts = materialize(df.groupBy(*key_cols, value_col).count())
    bucketed_df = counts.withColumn("band", floor(value_col, lit(-_MEDIAN_BAND_DIGITS)))
    preceding_count = F.sum("count").over(by_key.orderBy("band")) - col("count")
    median_buckets = (
        bucketed_df.groupBy(*key_cols, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "place", shiftright(F.sum("count").over(by_key) + 1, 1) - preceding_count
        )
        .where(col("place").between(1, col("count")))
        .drop("count")
    )
    return (
        join_lookup(bucketed_df, median_buckets, [*key_cols, "band"], "inner")
        .withColumn("reached", F.sum("count").over(by_key.orderBy(value_col)))
        .where("reached >= place")
        .groupBy(*key_cols)
        .agg(F.min(value_col).alias(output_col))
    )
