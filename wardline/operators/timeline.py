"""Skew-tolerant lag, lead and running aggregates over each key's ordered rows.

Hospitals record all unidentified people as one patient and all walk-in care under one stay. A regular
window would sort such a hot key in a single task. `Timeline` splits hot keys into slices, runs the
window per slice, and propagates one summary value per slice across the boundaries. With no hot keys
it reduces to a regular window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    max_by,
    min_by,
    struct,
)

from wardline.operators.slices import SLICE, sample_slice_boundaries, with_slice

_GROUP = "_group"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by the integer column `key` and sorted by `order`. Each window method adds one column."""

    _sliced: DataFrame
    key: str
    order: Sequence[str]
    hot_keys: Sequence[int | None]

    @staticmethod
    def of(df: DataFrame, key: str, order_cols: Sequence[str]) -> Timeline:
        """Build a timeline from `df`, detecting hot keys by sampling.

        `order_cols` must be non-null, and tied rows should be identical. Null keys form a single group.
        `df` is counted and sampled here, so materialize it first unless it is a plain scan.
        """
        sort_cols = [key, *order_cols]
        boundary_keys = {
            boundary: json.loads(boundary).get(key)
            for boundary in sample_slice_boundaries(df, sort_cols)
        }
        # Every boundary falls on some key, but a key that spans two boundaries fills a whole slice.
        boundary_counts = Counter(boundary_keys.values())
        hot_keys = [value for value, count in boundary_counts.items() if count > 1]
        hot_boundaries = [
            boundary
            for boundary, value in boundary_keys.items()
            if boundary_counts[value] > 1
        ]
        return Timeline(
            with_slice(df, sort_cols, hot_boundaries), key, order_cols, hot_keys
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(SLICE)

    def previous(self, output_col: str, *columns: str) -> Timeline:
        """Add a struct of `columns` from the previous row (lag); null for a key's first row."""
        return self._neighbour(output_col, struct(*columns), max_by, asc)

    def following(self, output_col: str, *columns: str) -> Timeline:
        """Add a struct of `columns` from the next row (lead); null for a key's last row."""
        return self._neighbour(output_col, struct(*columns), min_by, desc)

    def max_before(self, output_col: str, value: Column) -> Timeline:
        """Add the maximum `value` over all preceding rows; null if there are no non-null values."""
        return self._running(output_col, value, F.max, greatest, asc)

    def min_after(self, output_col: str, value: Column) -> Timeline:
        """Add the minimum `value` over all following rows; null if there are no non-null values."""
        return self._running(output_col, value, F.min, least, desc)

    def sum_before(self, output_col: str, value: Column) -> Timeline:
        """Add the sum of `value` over all preceding rows; null if there are no non-null values."""
        return self._running(
            output_col, value, F.sum, lambda x, y: coalesce(x + y, x, y), asc
        )

    def _neighbour(
        self,
        output_col: str,
        value: Column,
        boundary_agg: Callable,
        direction: Callable,
    ) -> Timeline:
        summary = boundary_agg(value, struct(*self.order))
        return self._stitch(
            output_col,
            value,
            lambda v, window: lag(v).over(window),
            summary,
            coalesce,
            direction,
        )

    def _running(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable,
        merge: Callable,
        direction: Callable,
    ) -> Timeline:
        def aggregate_preceding(column: Column, window: WindowSpec) -> Column:
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        return self._stitch(
            output_col, value, aggregate_preceding, aggregate(value), merge, direction
        )

    def _stitch(
        self,
        output_col: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        summary: Column,
        merge: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> Timeline:
        """Apply `window_fn` within each slice and across the slice summaries, then `merge` the two results."""
        partition_cols = [self.key, SLICE] if self.hot_keys else [self.key]
        row_window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, self.order)
        )
        df = self._sliced.withColumn(output_col, window_fn(value, row_window))
        if self.hot_keys:
            slice_window = Window.partitionBy(self.key).orderBy(direction(SLICE))
            is_hot_key = f"coalesce({self.key} in ({json.dumps(self.hot_keys)[1:-1]}), {self.key} is null)"
            carryover_df = (
                self._sliced.where(is_hot_key)
                .groupBy(*partition_cols)
                .agg(summary.alias(_CARRIED))
                .select(
                    struct(*partition_cols).alias(_GROUP),
                    window_fn(col(_CARRIED), slice_window).alias(_CARRIED),
                )
            )
            # Safe to broadcast: one row per hot-key slice, fewer than twice the boundaries already in the plan.
            df = df.join(
                broadcast(carryover_df), struct(*partition_cols) == col(_GROUP), "left"
            )
            df = df.withColumn(output_col, merge(col(output_col), col(_CARRIED))).drop(
                _GROUP, _CARRIED
            )
        return replace(self, _sliced=df)
