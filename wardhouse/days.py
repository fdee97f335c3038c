"""Helpers for business days, the granularity of warehouse loads, replay checks and reloads."""

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Days = Collection[date]

ONE_DAY = timedelta(days=1)


def business_day(moment: str | date) -> date:
    """Return the date of a run timestamp: a date, datetime or ISO string (space or ``T``)."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.date() if isinstance(moment, datetime) else moment


def day_range(start: str | date, end: str | date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    start, end = business_day(start), business_day(end)
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [start + ONE_DAY * offset for offset in range((end - start).days + 1)]


def get_consecutive_ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """Group consecutive dates into sorted, inclusive ``(start, end)`` ranges."""
    ranges: list[tuple[date, date]] = []
    for day in sorted(set(days)):
        if ranges and day - ranges[-1][1] == ONE_DAY:
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges


def format_days(days: Iterable[date]) -> str:
    """Format dates as compact ranges, such as ``2022-01-01 to 2022-01-08, 2022-01-10``."""
    return ", ".join(
        str(start) if start == end else f"{start} to {end}"
        for start, end in get_consecutive_ranges(days)
    )


def is_in_days(column: str, days: Days) -> Column:
    """Check whether a date column is in ``days``, using ``BETWEEN`` if they are consecutive.

    Uses SQL date literals because ``lit`` corrupts sentinel dates such as 0001-01-01.
    """
    if not days:
        return F.lit(False)
    if len(get_consecutive_ranges(days)) == 1:
        return F.expr(f"`{column}` BETWEEN DATE '{min(days)}' AND DATE '{max(days)}'")
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"`{column}` IN ({date_literals})")
