"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR = r"(?!0000)[0-9]{4}"


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a YYYY-M-D date, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}\z"), text.try_cast("date")
    )


def parse_month(year: Column, month: Column) -> Column:
    """Parse numeric year and month strings into the first day of the month, or null if invalid."""
    is_valid = year.rlike(rf"\A{_YEAR}\z") & month.rlike(r"\A0*+(?:1[0-2]|[1-9])\z")
    return F.when(
        is_valid, F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1))
    )


def month_number(date: Column | str) -> Column:
    """Return months since January of year 0; modulo 12 gives the zero-based calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(months: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.make_date(
        F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1)
    )


def floor_time(time: Column | str, interval_micros: int) -> Column:
    """Round ``time`` down to the start of its UTC-aligned interval of ``interval_micros``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight_seconds = F.unix_seconds(floor_time(time, MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_seconds / 86_400).cast("int"))
