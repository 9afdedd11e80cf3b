"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    date_from_unix_date,
    lit,
    month,
    pmod,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

MICROS_PER_DAY = 86_400_000_000


def month_start(date_col: Column | str = "order_date") -> Column:
    """Return the first day of the month. Jobs group by this and format it once per group."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str = "month") -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(date_col) * 12 + month(date_col)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp_col)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_day_number(timestamp_col: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    return unix_date(utc_date(timestamp_col))


def in_period(date_col: str, start_date: date | None, end_date: date | None) -> Column:
    """Return whether a date is in an inclusive range. A bound of None is unbounded, and null dates never match."""
    return col(date_col).between(start_date or col(date_col), end_date or col(date_col))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def day_band(days: Column, negative: str, limits: tuple[int, ...]) -> Column:
    """Bucket a day count: limits (7, 30) give the labels '0-7', '8-30' and '31+'; null maps to 'undated'."""
    bucket = when(days.isNull(), "undated").when(days < 0, negative)
    low = 0
    for high in limits:
        bucket = bucket.when(days <= high, f"{low}-{high}")
        low = high + 1
    return bucket.otherwise(f"{low}+")
