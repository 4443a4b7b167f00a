"""Exact decimal arithmetic for money. Rounded values feed ranks and bands, so doubles are never used."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, try_divide

TOTAL_TYPE = "decimal(24,2)"


def total(amount: Column | str) -> Column:
    """Aggregate: sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate: sum the amounts, treating nulls as 0."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def exact_mean(value_sum: Column, count: Column) -> Column:
    """Return `value_sum / count` to 16 decimal places, enough to compare or round like the exact quotient.

    Spark's `avg` adds only four decimal places to its input, so double rounding can change the last digit.
    """
    return try_divide(value_sum.cast(TOTAL_TYPE), count)


def mean(
    value_sum: Column, count: Column, precision: int = 12, scale: int = 2
) -> Column:
    """Return `value_sum / count` with the given precision and scale, rounding half away from zero."""
    return exact_mean(value_sum, count).cast(f"decimal({precision},{scale})")


def average(value: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Aggregate: compute the `mean` of the non-null values."""
    return mean(F.sum(value), F.count(value), precision, scale)


def ratio(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """Return `numerator / denominator` rounded half away from zero, or null if `denominator` is 0.

    Dividing two high-precision decimals loses scale. Integer division with one extra decimal place
    truncates instead of rounding, so the final cast is the only rounding step and is exact.
    """
    scaled = call_function(
        "div", numerator * 10 ** (scale + 1), nullif(denominator, lit(0))
    )
    return (scaled * lit(Decimal(1).scaleb(-scale - 1))).cast(
        f"decimal({precision},{scale})"
    )


def percent(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    return ratio(numerator * 100, denominator, precision, scale)


def balance() -> Column:
    """Return a bill's outstanding balance: negative if overpaid, null if the coverage or payment is null."""
    return col("total_amount") - col("insurance_covered") - col("patient_paid")


def known_balance() -> Column:
    """Return the `balance`, treating null coverage or payment as 0."""
    return (
        col("total_amount")
        - zero_if_null("insurance_covered")
        - zero_if_null("patient_paid")
    )


def uncollected() -> Column:
    """Aggregate: billed minus covered minus paid. Unlike a sum of balances, it includes every non-null amount."""
    return (
        F.sum("total_amount") - F.sum("insurance_covered") - F.sum("patient_paid")
    ).cast(TOTAL_TYPE)
