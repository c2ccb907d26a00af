"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date) -> Column:
    """Build a date literal, passing it as an ISO string to avoid calendar and time zone conversion."""
    return F.lit(day.isoformat()).cast("date")


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Check whether a date column matches any of the given Python dates."""
    return day.isin([date_literal(value) for value in dates])


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_starts(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates, from the month of ``start`` to the month of ``end`` inclusive."""
    offsets = F.sequence(F.lit(0), calendar_months_between(start, end))
    return F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` converts through the session time zone, which shifts timestamps in a daylight saving gap.
    """
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )
