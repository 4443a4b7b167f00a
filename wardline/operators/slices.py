"""Range partitioning of rows into contiguous slices of roughly equal size.

A window function processes each window partition in a single task. To sort more rows than one task
should hold, we pick range boundaries from a small sample, assign each row a slice index, and run the
window per slice. The boundaries are literals in the query plan, so the assignment is deterministic
across task retries. A poor sample can skew slice sizes but cannot affect correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

SLICE = "_slice"
_POSITION = "_position"

# Session config for the target maximum number of rows per slice.
MAX_ROWS_SETTING = "spark.wardline.maxSliceRows"
MAX_ROWS = 5_000_000

# Below that limit, slice size and slice count both scale with the square root of the row count.
_ROWS_PER_ROOT = 32

# Only the sampled rows are collected to the driver.
SAMPLES_PER_SLICE = 20


def sample_slice_boundaries(
    df: DataFrame, order_cols: Sequence[str], row_count: int | None = None
) -> list[str]:
    """Return ascending range boundaries, as JSON objects, that split `df` into roughly equal slices.

    Pass `row_count`, if known, to avoid an extra count.
    """
    row_count = max(df.count() if row_count is None else row_count, 1)
    max_rows = int(df.sparkSession.conf.get(MAX_ROWS_SETTING, str(MAX_ROWS)))
    num_slices = ceil(row_count / min(_ROWS_PER_ROOT * sqrt(row_count), max_rows))
    sample_df = df.select(*order_cols).sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    )
    keys_df = sample_df.agg(
        transform(
            sort_array(collect_list(struct(*order_cols))), lambda key: to_json(key)
        )
    )
    sorted_keys = keys_df.first()[0]
    return list(
        dict.fromkeys(
            sorted_keys[len(sorted_keys) * i // num_slices]
            for i in range(1, num_slices)
            if sorted_keys
        )
    )


def with_slice(
    df: DataFrame, order_cols: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Add `SLICE`, the number of boundaries at or before each row, using a binary search in generated code."""
    boundaries_schema = ArrayType(
        StructType([StructField(name, df.schema[name].dataType) for name in order_cols])
    )
    df = df.withColumns({_POSITION: struct(*order_cols), SLICE: lit(0)})
    for depth in reversed(range(len(boundaries).bit_length())):
        midpoints = from_json(
            lit(f"[{','.join(boundaries[2**depth - 1 :: 2 ** (depth + 1)])}]"),
            boundaries_schema,
        )
        in_upper_half = when(col(_POSITION) >= get(midpoints, SLICE), 1).otherwise(0)
        df = df.withColumn(SLICE, col(SLICE) * 2 + in_upper_half)
    return df.drop(_POSITION)
