"""Column helpers for conditional counts, labels and aliases."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, count_if, when


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def count_matching(column: str, *values: str) -> Column:
    """Aggregate: count the rows where `column` equals one of `values`."""
    return count_if(col(column).isin(*values))


def first_matching_label(
    labels: Mapping[Any, Any], predicate: Callable[[Any], Column], default: Any = None
) -> Column:
    """Return the label of the first key in `labels` for which `predicate(key)` is true, else `default`."""
    (key, label), *rest = labels.items()
    case_expr = when(predicate(key), label)
    for key, label in rest:
        case_expr = case_expr.when(predicate(key), label)
    return case_expr.otherwise(default)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
