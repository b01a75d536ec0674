"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import TIMESTAMP_NTZ

# English names are hardcoded because ``date_format`` converts dates via the session time zone.
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return F.trunc(truncate_to_day(timestamp), "month")


def next_calendar_day(timestamp: Column | str) -> Column:
    """Return the date one day after a timestamp."""
    return F.date_add(truncate_to_day(timestamp), 1)


def next_quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the next calendar quarter."""
    return F.add_months(F.trunc(truncate_to_day(timestamp), "quarter"), 3)


def date_key(timestamp: Column | str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    date_col = truncate_to_day(timestamp)
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return F.lit(MONTH_NAMES)[F.month(date_col) - 1]


def day_name(date_col: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.lit(DAY_NAMES)[F.weekday(date_col)]


def month_diff(start_month: Column | str, end_month: Column | str) -> Column:
    """Return the number of months between two month-start dates."""
    return F.months_between(end_month, start_month).cast("int")


def is_in_months(timestamp: str, months: Sequence[date]) -> Column:
    """Check whether a timestamp falls in ``months``, with range bounds for predicate pushdown."""
    if not months:
        return F.lit(False)
    start = F.lit(min(months)).cast(TIMESTAMP_NTZ)
    end = F.add_months(F.lit(max(months)), 1).cast(TIMESTAMP_NTZ)
    return (
        (F.col(timestamp) >= start)
        & (F.col(timestamp) < end)
        & truncate_to_month(timestamp).isin(list(months))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds, ignoring daylight saving time."""
    return (end - start).cast("bigint")


def to_event_time(timestamp: Column) -> Column:
    """Convert a naive timestamp to the timezone-aware event time that watermarks require.

    The value is interpreted as UTC and shifted forward 2000 years, because the watermark starts
    at the Unix epoch and would drop events dated before 1970.
    """
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '-0030-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
    return F.timestamp_seconds(seconds)
