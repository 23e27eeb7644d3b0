"""Exact measure expressions. Decimals round half away from zero; overflow returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"


def delivery_delay_days(delivered: Column, estimated: Column) -> Column:
    """Return calendar days from estimated to actual delivery; negative means early."""
    return F.datediff(delivered.cast("date"), estimated.cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two `timestamp_ntz` values, with microsecond precision.

    Avoids `timestamp_diff`, which is affected by the session time zone and its DST gaps.
    """
    return (end - start).cast("decimal(18,6)")


def approval_time_hours(approved: Column, purchased: Column) -> Column:
    """Return hours from purchase to approval, to two decimal places; may be negative."""
    return (seconds_between(purchased, approved) / 3600).try_cast("decimal(8,2)")


def product_volume(length: Column, height: Column, width: Column) -> Column:
    """Return `length * height * width`, to two decimal places."""
    return (length * height * width).try_cast("decimal(12,2)")


def line_total(price: Column, freight: Column) -> Column:
    """Return price plus freight, or null if either is null."""
    return (price + freight).try_cast("decimal(10,2)")


def mean_from_sum(total: Column, count: Column) -> Column:
    """Return `total / count` to six decimal places, or null if `count` is 0."""
    return F.try_divide(total, count).cast("decimal(14,6)")


def exact_mean(column: str) -> Column:
    """Aggregate the mean using decimal arithmetic; Spark optimizes `avg` to use doubles."""
    return mean_from_sum(F.sum(column), F.count(column))


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with 0 and cast to `MONEY_TOTAL_TYPE`."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, to four decimal places; null if `total` is 0."""
    fraction = F.round(
        F.try_divide(part.cast(MONEY_TOTAL_TYPE), total.cast(MONEY_TOTAL_TYPE)), 6
    )
    return (fraction * 100).try_cast("decimal(9,4)")


def safe_divide(part: Column, total: Column) -> Column:
    """Return `part / total` as an unrounded double, or null if `total` is 0."""
    return F.try_divide(part.cast("double"), total.cast("double"))
