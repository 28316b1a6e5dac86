"""UTC calendar parts of timestamps, independent of the session time zone.

All of these work on the instant's epoch microseconds, so the session or machine time zone
never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _micros(c: Column | str) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def _floor_div(x: Column, d: int) -> Column:
    return F.floor(x / F.lit(d))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant (DateType)."""
    return F.date_from_unix_date(_floor_div(_micros(c), MICROS_PER_DAY).cast("int"))


def utc_date_text(c: Column | str) -> Column:
    """UTC date of an instant as 'yyyy-MM-dd'."""
    return F.date_format(utc_date(c), "yyyy-MM-dd")


def utc_time_text(c: Column | str) -> Column:
    """UTC time of day of an instant as 'HH:mm:ss', fractional seconds dropped."""
    seconds = F.floor(_micros(c) / F.lit(MICROS_PER_SECOND))
    of_day = F.pmod(seconds, F.lit(86_400))
    return F.format_string("%02d:%02d:%02d",
                           F.floor(of_day / 3600).cast("int"),
                           F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
                           F.pmod(of_day, F.lit(60)).cast("int"))


def utc_hour_start(c: Column | str) -> Column:
    """Start of the UTC hour holding an instant (TimestampType)."""
    m = _micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def hour_bucket(c: Column | str) -> Column:
    """Number of the UTC hour since the epoch holding an instant (bigint)."""
    return _floor_div(_micros(c), MICROS_PER_HOUR).cast("long")
