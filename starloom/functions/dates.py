"""Date and timestamp helpers. Timestamps are naive UTC, regardless of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    floor,
    lit,
    make_date,
    month,
    trunc,
    when,
    year,
)

# Date range of the calendar dimension, inclusive on both ends.
CALENDAR_START_DATE = date(2000, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 30)


def to_utc(moment: datetime) -> datetime:
    """Convert `moment` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def instant(moment: datetime) -> Column:
    """Return a timestamp literal that is independent of the session and system time zones."""
    return lit(to_utc(moment).isoformat(" ")).cast("timestamp_ntz")


def day(value: date) -> Column:
    """Return a date literal that is independent of the session and system time zones."""
    return lit(value.isoformat()).cast("date")


def unknown_timestamp() -> Column:
    """Return the sentinel timestamp stored for reviews whose time could not be parsed."""
    return instant(datetime(1970, 1, 1))


def is_in_calendar(date_col: Column) -> Column:
    """Check whether the date is within the range of the calendar dimension."""
    return date_col.between(day(CALENDAR_START_DATE), day(CALENDAR_END_DATE))


def date_key(date_col: Column) -> Column:
    """Return the calendar dimension key for a date, or null if it is out of range.

    The calendar has no gaps and is keyed by the date itself, so a range check replaces the join.
    """
    return when(is_in_calendar(date_col), date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def month_name(date_col: Column | str) -> Column:
    """Return the full English name of the date's month."""
    return date_format(date_col, "MMMM")


def month_number(date_col: Column | str) -> Column:
    """Return the month index since year 0, so subtracting two gives a calendar month difference."""
    return year(date_col) * 12 + month(date_col) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert an index from `month_number` back to the first day of that month."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))
