"""Wall-clock timestamp arithmetic that is independent of the session time zone.

`unix_timestamp`, `timestampdiff` and `date_trunc` convert TIMESTAMP_NTZ values using the session
time zone, which shifts times in a daylight saving gap. Subtraction and intervals avoid this.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.schemas import DROPOFF, PICKUP, TIMESTAMP_NTZ

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_WEEK = 168

# The earliest and latest timestamps whose time key fits in a signed 32-bit integer.
MIN_KEY_TIMESTAMP = datetime(1901, 12, 13, 20, 45, 51, 500_000)
MAX_KEY_TIMESTAMP = datetime(2038, 1, 19, 3, 14, 7, 499_999)


def timestamp_ntz_lit(moment: date) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(moment.isoformat()).cast(TIMESTAMP_NTZ)


def _epoch() -> Column:
    return timestamp_ntz_lit(date(1970, 1, 1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return wall-clock seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def trip_seconds() -> Column:
    """Return the duration of a warehouse trip in seconds."""
    return seconds_between(F.col(PICKUP), F.col(DROPOFF))


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return (seconds_between(_epoch(), moment) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. This is the inverse of `epoch_micros`."""
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * micros


def time_key(moment: Column) -> Column:
    """Return the time dimension key: wall-clock seconds since 1970-01-01, rounded half to even."""
    return F.bround(seconds_between(_epoch(), moment)).cast("bigint")


def has_time_key(moment: Column) -> Column:
    """Check whether a timestamp's time key fits in a signed 32-bit integer.

    This range check is much cheaper than computing the key.
    """
    return moment.between(
        timestamp_ntz_lit(MIN_KEY_TIMESTAMP), timestamp_ntz_lit(MAX_KEY_TIMESTAMP)
    )


def time_key_to_date(key: Column) -> Column:
    """Convert a time key to a calendar date. The key must fit in 32 bits."""
    return F.date_from_unix_date(F.floor(key / SECONDS_PER_DAY).cast("int"))


def calendar_parts(key: Column) -> dict[str, Column]:
    """Derive the time dimension's eight calendar attributes from a key. `week` is the ISO week."""
    calendar_date = time_key_to_date(key)
    return {
        "year": F.year(calendar_date),
        "month": F.month(calendar_date),
        "day": F.dayofmonth(calendar_date),
        "hour": (F.pmod(key, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int"),
        "minute": (F.pmod(key, SECONDS_PER_HOUR) / 60).cast("int"),
        "seconde": F.pmod(key, 60).cast("int"),
        "week": F.weekofyear(calendar_date),
        "trimester": F.quarter(calendar_date),
    }


def calendar_matches_key() -> Column:
    """Check whether a time dimension row's calendar attributes all match its key. Never null."""
    all_match = F.lit(True)
    for name, expected in calendar_parts(F.col("id_time")).items():
        all_match &= F.col(name).eqNullSafe(expected)
    return all_match


def key_weekday(key: Column) -> Column:
    """Return the ISO weekday (Monday=1, Sunday=7) for a time key of any size. Key 0 is Thursday."""
    days_since_thursday = (F.pmod(key, 7 * SECONDS_PER_DAY) / SECONDS_PER_DAY).cast(
        "int"
    )
    return (days_since_thursday + 3) % 7 + 1


def iso_weekday(moment: Column) -> Column:
    """Return the ISO weekday (Monday=1, Sunday=7) of a timestamp."""
    return F.weekday(moment.cast("date")) + 1


def hour_of_week(moment: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(moment.cast("date")) * 24 + F.hour(moment)


def add_hours(moment: Column, hours: Column) -> Column:
    """Add a whole number of wall-clock hours to a timestamp."""
    return moment + F.expr("INTERVAL 1 HOUR") * hours


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(moment.cast("date").cast(TIMESTAMP_NTZ), F.hour(moment))
