"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    trunc,
    unix_seconds,
)

# Timestamps are compared in microseconds, so daylight saving transitions have no effect.
MICROSECONDS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400


def to_day(day: date | str) -> date:
    """Convert a date, an ISO date string or "today" (the UTC date at call time) to a date."""
    if day == "today":
        return datetime.now(UTC).date()
    return date.fromisoformat(day) if isinstance(day, str) else day


def age_on(day: date, dob_col: str = "dob") -> Column:
    """Return the age in whole years on `day`; see `years_between`."""
    return years_between(col(dob_col), lit(day))


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return whole years, truncated toward zero. A 29 February anniversary is 1 March in non-leap years."""
    return ((_yyyymmdd(end) - _yyyymmdd(start)) / 10_000).cast("int")


def _yyyymmdd(day: Column | str) -> Column:
    return F.year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month. Group by this before formatting, as formatting each row is slow."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(day) * 12 + month(day) - 1


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def within(column: str, start: date | None, end: date | None) -> Column:
    """Build an inclusive date range filter that supports predicate pushdown. None means unbounded."""
    in_range = lit(True)
    if start is not None:
        in_range &= col(column) >= lit(start)
    if end is not None:
        in_range &= col(column) <= lit(end)
    return in_range


def year_bounds(year: int | None) -> tuple[date | None, date | None]:
    """Return a year's first and last dates. Unlike `year(column) = n`, a range filter allows file skipping."""
    return (None, None) if year is None else (date(year, 1, 1), date(year, 12, 31))
