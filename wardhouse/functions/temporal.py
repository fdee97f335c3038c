"""Date and ``timestamp_ntz`` arithmetic. Results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Hour at which the nightly load processes the previous day's data.
NIGHTLY_LOAD_HOUR = 1


def seconds_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Return elapsed seconds as an exact decimal; negative if ``stop`` precedes ``start``."""
    return (as_column(stop) - as_column(start)).cast("decimal(20,6)")


def hours_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Return the elapsed time in fractional hours."""
    return seconds_between(start, stop).cast("double") / SECONDS_PER_HOUR


def minutes_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Return the elapsed time in whole minutes, rounding half away from zero."""
    return F.round(seconds_between(start, stop) / SECONDS_PER_MINUTE).cast("bigint")


def full_days_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Count complete 24-hour periods, truncating toward zero: 23:00 to 01:00 returns 0."""
    return F.extract(F.lit("DAY"), as_column(stop) - as_column(start))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def within_days(timestamp: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    return as_column(timestamp).between(
        F.expr(f"TIMESTAMP_NTZ '{start_date} 00:00:00'"),
        F.expr(f"TIMESTAMP_NTZ '{end_date} 23:59:59.999999'"),
    )


def format_day(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return F.to_date(timestamp).cast("string")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def age_in_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return age in completed years. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(value: ColumnOrName) -> Column:
        return F.year(value) * 10_000 + F.month(value) * 100 + F.dayofmonth(value)

    return F.floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000).cast(
        "int"
    )


def is_late_arrival(stop: ColumnOrName, received_at: ColumnOrName) -> Column:
    """Check whether an event missed the nightly load for its stop date; false for open events."""
    midnight = F.to_date(stop).cast("timestamp_ntz")
    load_time = midnight + F.expr(f"INTERVAL '1 {NIGHTLY_LOAD_HOUR}' DAY TO HOUR")
    return F.coalesce(as_column(received_at) >= load_time, F.lit(False))
