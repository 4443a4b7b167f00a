"""Global row numbers, prefix sums and ntiles without a single-partition window.

These functions read their input several times, so materialize it first unless it is a plain scan.
Sorting is ascending; negate a column to sort descending.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit

from wardline.operators.slices import SLICE, sample_slice_boundaries, with_slice


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    start: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Sort by `order_cols` and add consecutive row numbers from `start`. Tied rows should be identical in all columns.

    Pass `row_count`, if known, to avoid an extra count.
    """
    return with_prefix_sum(df, order_cols, lit(1), output_col, start, row_count)


def ntile_from_row_number(row_number: Column, row_count: int, num_tiles: int) -> Column:
    """Return the ntile for a row number. Tile sizes differ by at most one, with larger tiles first."""
    tile_size, remainder = divmod(row_count, num_tiles)
    upper_bounds = accumulate(
        tile_size + (tile < remainder) for tile in range(num_tiles - 1)
    )
    return sum(((row_number > bound).cast("int") for bound in upper_bounds), lit(1))


def with_prefix_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: Column,
    output_col: str,
    start: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of the integer `weight` across all slices, offset by `start`."""
    boundaries = sample_slice_boundaries(df, order_cols, row_count)
    sliced_df = with_slice(df, order_cols, boundaries)
    slice_totals = (
        dict(sliced_df.groupBy(SLICE).agg(F.sum(weight)).collect())
        if boundaries
        else {}
    )
    offsets = accumulate(
        (slice_totals.get(index, 0) for index in range(len(boundaries))), initial=start
    )
    slice_offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), SLICE)
    window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Slice n goes to partition n, so each slice gets its own task and the output is globally sorted.
    sorted_df = sliced_df.repartitionById(
        len(boundaries) + 1, SLICE
    ).sortWithinPartitions(SLICE, *order_cols)
    return sorted_df.withColumn(
        output_col, slice_offset + F.sum(weight).over(window) - weight
    ).drop(SLICE)
