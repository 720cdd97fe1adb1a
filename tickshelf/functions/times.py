"""UTC timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert TIMESTAMP_NTZ using the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These functions work on epoch
microseconds instead. They accept both timestamp types and return TIMESTAMP_NTZ.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_timestamp_ltz,
    to_timestamp_ntz,
    trunc,
    try_add,
    unix_date,
    unix_micros,
    when,
)

from tickshelf.functions.columns import ColumnLike, as_column
from tickshelf.functions.numbers import floor_div, floor_to

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)
TICK = timedelta(microseconds=1)

FIXED_UNITS = {
    "microsecond": 1,
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
}
CALENDAR_UNITS = ("week", "month", "year")

# With a format, to_timestamp_ltz and to_timestamp_ntz preserve the underlying microseconds.
# Without one they cast, which applies the session time zone and is many times slower.
_PLACEHOLDER_FORMAT = "yyyy-MM-dd"


def epoch_micros(ts: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00 UTC."""
    return unix_micros(to_timestamp_ltz(ts, lit(_PLACEHOLDER_FORMAT)))


def from_epoch_micros(micros: ColumnLike) -> Column:
    """Convert microseconds since 1970-01-01 00:00 UTC to a timestamp."""
    return to_timestamp_ntz(timestamp_micros(micros), lit(_PLACEHOLDER_FORMAT))


def datetime_to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return (dt - EPOCH) // TICK


def micros_to_datetime(micros: int) -> datetime:
    """Convert epoch microseconds to a naive UTC datetime."""
    return EPOCH + micros * TICK


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. ``lit`` would apply the system time zone."""
    return from_epoch_micros(lit(datetime_to_micros(dt)))


def shift(ts: ColumnLike, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp, returning null on overflow."""
    return from_epoch_micros(try_add(epoch_micros(ts), lit(micros)))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def utc_date(ts: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(epoch_micros(ts), DAY).cast("int"))


def utc_hour(ts: ColumnLike) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor_div(pmod(epoch_micros(ts), lit(DAY)), HOUR).cast("int")


def start_of_day(date: ColumnLike) -> Column:
    """Convert a date to a timestamp at midnight."""
    return from_epoch_micros(unix_date(date) * lit(DAY))


def period_start(ts: ColumnLike, unit: str) -> Column:
    """Truncate a timestamp to ``unit``. Weeks start on Monday."""
    if unit in FIXED_UNITS:
        return from_epoch_micros(floor_to(epoch_micros(ts), FIXED_UNITS[unit]))
    if unit in CALENDAR_UNITS:
        return start_of_day(trunc(utc_date(ts), unit))
    raise ValueError(
        f"Unknown time unit {unit!r}; use one of {[*FIXED_UNITS, *CALENDAR_UNITS]}"
    )


def explode_periods(ts: ColumnLike, units: Sequence[str]) -> Column:
    """Explode a timestamp into one ``(unit, start)`` row per unit, truncated to that unit."""
    periods = (
        struct(lit(unit).alias("unit"), period_start(ts, unit).alias("start"))
        for unit in units
    )
    return inline(array(*periods))


def parse_date(text: ColumnLike) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date (year 1 or later), returning null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
