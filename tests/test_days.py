"""Test business day and date range helpers."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import jan_timestamp, jan
from wardhouse.days import is_in_days, business_day, day_range, format_days


@pytest.mark.parametrize(
    "moment",
    [
        "2022-01-05",
        "2022-01-05 01:00:00",
        "2022-01-05T01:00:00",
        jan(5),
        jan_timestamp(5, 23),
    ],
)
def test_business_day_truncates_timestamp_to_date(moment):
    assert business_day(moment) == jan(5)


def test_day_range_is_inclusive_and_rejects_reversed_bounds():
    assert day_range("2022-01-01", jan(3)) == [jan(1), jan(2), jan(3)]
    with pytest.raises(ValueError, match="before it starts"):
        day_range(jan(2), jan(1))


def test_format_days_collapses_consecutive_days_into_ranges():
    assert format_days(map(jan, (5, 1, 2, 3))) == "2022-01-01 to 2022-01-03, 2022-01-05"


def test_is_in_days_handles_sentinel_dates(spark):
    days = [date.min, date(1582, 10, 10), jan(1), jan(2), date.max]
    df = spark.createDataFrame([(day,) for day in days], "day date")
    for selected_days in ([], days[:1], days[2:4], days[:2] + days[4:]):
        assert collect_sorted_rows(df.filter(is_in_days("day", selected_days))) == [
            (day,) for day in selected_days
        ]
