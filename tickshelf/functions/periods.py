"""Parse period literals: partial timestamps that represent a time range.

``2023`` is a year, ``2023-02`` a month and ``2023-02-13T15`` an hour; the most precise form is
``2023-02-13T15:04:05``. Literals can be given as Python strings or read from a column.
"""

import calendar
import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, concat, lit, substr, when

from tickshelf.functions.columns import ColumnLike, as_column
from tickshelf.functions.times import FIXED_UNITS, TICK, start_of_day, shift, utc_date

PERIOD_INTERPRETATIONS = ("period_start", "period_end")

# Year 9999 is excluded because its exclusive end is outside the supported timestamp range.
_PERIOD_PATTERN = r"(?!0000|9999)[0-9]{4}(-[0-9]{2}(-[0-9]{2}(T([01][0-9]|2[0-3])(:[0-5][0-9]){0,2})?)?)?"
_MIN_TIMESTAMP = "0001-01-01T00:00:00"
_UNIT_BY_LENGTH = {
    4: "year",
    7: "month",
    10: "day",
    13: "hour",
    16: "minute",
    19: "second",
}
_MONTHS_PER_UNIT = {"year": 12, "month": 1}


@dataclass(frozen=True)
class Period:
    """A UTC time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime


def parse_period(literal: str) -> Period:
    """Parse a period literal, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(_PERIOD_PATTERN, literal):
        raise ValueError(
            f"{literal!r} is not a period such as '2023-02' or '2023-02-13T15'"
        )
    try:
        start = datetime.fromisoformat(literal + _MIN_TIMESTAMP[len(literal) :])
    except ValueError as error:
        raise ValueError(f"{literal!r} is not a period: {error}") from error

    unit = _UNIT_BY_LENGTH[len(literal)]
    if unit == "year":
        return Period(start, start.replace(year=start.year + 1))
    if unit == "month":
        _, days = calendar.monthrange(start.year, start.month)
        return Period(start, start + timedelta(days=days))
    return Period(start, start + FIXED_UNITS[unit] * TICK)


def between(lower: str, upper: str, interpretation: str = "period_start") -> Period:
    """Return the time range between two period literals, including both bounds.

    With the ``period_start`` interpretation, an upper bound of ``2023-02`` is the first instant
    of February. With ``period_end``, it includes the whole month.
    """
    if interpretation not in PERIOD_INTERPRETATIONS:
        raise ValueError(
            f"Unknown reading {interpretation!r}; use one of {PERIOD_INTERPRETATIONS}"
        )
    first = parse_period(lower)
    last = parse_period(upper)
    return Period(
        first.start, last.end if interpretation == "period_end" else last.start + TICK
    )


def parse_period_start(literal: ColumnLike) -> Column:
    """Return the inclusive start of each period literal in a column, or null if invalid."""
    literal = as_column(literal)
    padded = concat(literal, substr(lit(_MIN_TIMESTAMP), F.length(literal) + 1))
    return when(
        literal.rlike(rf"\A{_PERIOD_PATTERN}\z"), padded.try_cast("timestamp_ntz")
    )


def parse_period_end(literal: ColumnLike) -> Column:
    """Return the exclusive end of each period literal in a column, or null if invalid."""
    start = parse_period_start(literal)

    def get_duration(duration_by_unit: dict[str, int]) -> Column:
        cases = [
            when(F.length(literal) == length, duration_by_unit[unit])
            for length, unit in _UNIT_BY_LENGTH.items()
            if unit in duration_by_unit
        ]
        return coalesce(*cases)

    return coalesce(
        start_of_day(add_months(utc_date(start), get_duration(_MONTHS_PER_UNIT))),
        shift(start, get_duration(FIXED_UNITS)),
    )
