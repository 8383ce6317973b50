"""Time expressions over epoch seconds, independent of the session time zone.

Creation times arrive as DOUBLE epoch seconds and may be NULL, NaN, in
milliseconds or absurdly large.  A time is usable when it is a number with
``|t| <= 9223372036`` seconds, the range of a nanosecond timestamp.  Dates,
hours and weekdays are computed from the epoch value itself, so they are UTC
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EPOCH_SECONDS = 9223372036
SECONDS_PER_DAY = 86400

# English weekday names, Monday first, and month names, January first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = ("January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_epoch(c: Column | str) -> Column:
    """True when the value is not NULL, not NaN and within the bound (kept)."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= F.lit(float(MAX_EPOCH_SECONDS)))


def epoch_to_timestamp(c: Column | str) -> Column:
    """The instant ``c`` seconds after 1970-01-01 00:00:00 UTC, to the microsecond."""
    return F.timestamp_seconds(_col(c))


def utc_day_number(c: Column | str) -> Column:
    return F.floor(_col(c) / F.lit(SECONDS_PER_DAY))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(utc_day_number(c).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """UTC hour of day, 0-23."""
    secs = _col(c)
    return F.floor((secs - utc_day_number(secs) * F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def weekday_pos(c: Column | str) -> Column:
    """1 for Monday to 7 for Sunday; 1970-01-01 was a Thursday."""
    return (F.pmod(utc_day_number(c) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def weekday_name(c: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), weekday_pos(c))


def month_name(c: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(utc_date(c)))


def utc_year(c: Column | str) -> Column:
    return F.year(utc_date(c))


def is_weekend(c: Column | str) -> Column:
    return weekday_pos(c) >= F.lit(6)
