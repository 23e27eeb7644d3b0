"""Calendar expressions that are independent of the session time zone and system locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day names are padded with spaces to the longest one (September, Wednesday).
NAME_WIDTH = 9


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive; null if either is null or start > end."""
    return F.when(start <= end, F.sequence(start, end))


def date_key(date: Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date) - 1


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return day_of_week(date).isin(0, 6)


def month_name(month: Column) -> Column:
    """Return the padded English name for a month number (1 = January)."""
    return _padded_name(F.make_date(F.lit(2001), month, F.lit(15)), "MMMM")


def day_name(weekday: Column) -> Column:
    """Return the padded English name for a day of the week (0 = Sunday)."""
    return _padded_name(F.make_date(F.lit(2001), F.lit(7), weekday + 1), "EEEE")


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the date dimension attributes. `week` is the ISO week, `year` the calendar year."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "month_name": month_name(F.month(date)),
        "week": F.weekofyear(date),
        "day_of_month": F.dayofmonth(date),
        "day_of_week": day_of_week(date),
        "day_name": day_name(day_of_week(date)),
        "is_weekend": is_weekend(date),
    }


def _padded_name(reference_date: Column, pattern: str) -> Column:
    # Use a reference date in 2001: formatting uses the session time zone, and some zones have
    # skipped a whole day, but none did that year. July 2001 began on a Sunday.
    return F.rpad(F.date_format(reference_date, pattern), NAME_WIDTH, " ")
