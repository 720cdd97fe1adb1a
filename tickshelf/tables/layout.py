"""Time-series table layout: partitioning, segmentation and sort order."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_date,
    make_interval,
    pmod,
    trunc,
    unix_date,
    year,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickshelf.functions import times
from tickshelf.functions.numbers import floor_div
from tickshelf.functions.periods import Period

UNITS = ("hour", "day", "week", "month", "year")

# The commit that added the row.
COMMIT = "commit_no"
# The row's timestamp in whole minutes since the epoch. Spark does not push TIMESTAMP_NTZ filters
# down to Parquet, so scans use this highly compressible column to skip row groups.
MINUTE_KEY = "minute_key"
# The start time of the row's partition, encoded as the integer yyyyMMddHH.
PARTITION_KEY = "part_key"
# The same encoding for the row's segment, a partition subdirectory that is rewritten as a unit.
SEGMENT_KEY = "segment_key"

METADATA_COLUMNS = (COMMIT, MINUTE_KEY, PARTITION_KEY, SEGMENT_KEY)

# The key difference between timestamps 400 years apart, one full Gregorian calendar cycle.
_CALENDAR_CYCLE = 400 * 1_000_000


@dataclass(frozen=True)
class Layout:
    """Partitioning, ordering and indexing options, set at table creation.

    Attributes:
        time_column: The designated timestamp column. Values do not have to be unique.
        sequence_column: A sequence number that increases in arrival order. It breaks timestamp
            ties and, together with the timestamp, identifies replayed rows. Without one, ties
            are broken by commit number and rows are added with ``insert``.
        unit: The partition granularity: hour, day, week (from Monday), month or year, in UTC.
        index_column: An optional string column whose values are indexed by segment.
        segment_unit: The segment granularity: hour, day, or the partition unit for small tables.
            A single late or updated row causes its entire segment to be rewritten. Defaults to
            day, or hour for hourly partitions.
    """

    time_column: str = "ts"
    sequence_column: str | None = "seq"
    unit: str = "month"
    index_column: str | None = None
    segment_unit: str | None = None

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(
                f"Unknown partition unit {self.unit!r}; use one of {UNITS}"
            )
        valid_units = {None, "hour", self.unit} | (
            {"day"} if self.unit != "hour" else set()
        )
        if self.segment_unit not in valid_units:
            raise ValueError(
                f"A {self.unit} cannot be cut into segments of a {self.segment_unit}"
            )

    @classmethod
    def from_json(cls, json_str: str) -> Layout:
        """Deserialize a layout from the output of ``to_json``."""
        return cls(**json.loads(json_str))

    def to_json(self) -> str:
        """Serialize the layout for storage in the table properties."""
        return json.dumps(asdict(self))

    @property
    def order(self) -> list[str]:
        """The sort columns used to store and scan rows."""
        return [self.time_column, self.sequence_column or COMMIT]

    @property
    def units(self) -> tuple[str, str]:
        """The partition and segment granularities."""
        return self.unit, self._segment_unit

    def check(self, schema: StructType) -> None:
        """Raise ``ValueError`` if the schema is incompatible with this layout."""
        _require_column_type(
            schema, self.time_column, (TimestampNTZType, TimestampType), "a timestamp"
        )
        if self.sequence_column is not None:
            _require_column_type(
                schema, self.sequence_column, (IntegralType,), "a whole number"
            )
        if self.index_column is not None:
            _require_column_type(schema, self.index_column, (StringType,), "text")
        if reserved := [
            name for name in schema.names if name.lower() in METADATA_COLUMNS
        ]:
            raise ValueError(f"The column names {reserved} are reserved")

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add the minute, partition and segment keys. All are null if the timestamp is null."""
        return df.withColumns(self._keys)

    def key_of(self, timestamp: datetime) -> int:
        """Return the partition key for a timestamp."""
        return _time_to_key(timestamp, self.unit)

    def partition_of(self, segment_key: int) -> int:
        """Return a segment's partition key, even for years outside the ``datetime`` range."""
        cycle_offset = (segment_key // _CALENDAR_CYCLE - 1) * _CALENDAR_CYCLE
        return self.key_of(start_of(segment_key - cycle_offset)) + cycle_offset

    def overlapping(self, segments: Iterable[int], period: Period) -> list[int]:
        """Return the keys in ``segments`` that overlap the period."""
        bounds = (period.start, period.end - times.TICK)
        min_key, max_key = (_time_to_key(bound, self._segment_unit) for bound in bounds)
        return [key for key in segments if min_key <= key <= max_key]

    def within(self, period: Period) -> Column:
        """Build a period predicate that prunes row groups, then filters by exact timestamp."""
        first = times.datetime_to_micros(period.start)
        last = times.datetime_to_micros(period.end) - 1
        in_minute_range = col(MINUTE_KEY).between(
            first // times.MINUTE, last // times.MINUTE
        )
        return in_minute_range & times.epoch_micros(self.time_column).between(
            first, last
        )

    def segment_minutes(self) -> tuple[Column, Column]:
        """Return the inclusive minute key bounds of each row's segment."""
        start = _start_time_column(SEGMENT_KEY)
        unit = self._segment_unit
        bounds = (start, start + make_interval(**{f"{unit}s": lit(1)}))
        lower, upper = (
            floor_div(times.epoch_micros(bound), times.MINUTE) for bound in bounds
        )
        return lower, upper - 1

    @property
    def _segment_unit(self) -> str:
        return self.segment_unit or ("hour" if self.unit == "hour" else "day")

    @cached_property
    def _keys(self) -> dict[str, Column]:
        return {
            MINUTE_KEY: floor_div(times.epoch_micros(self.time_column), times.MINUTE),
            PARTITION_KEY: _key_column(self.time_column, self.unit),
            SEGMENT_KEY: _key_column(self.time_column, self._segment_unit),
        }


def start_of(key: int) -> datetime:
    """Return the start time of the partition or segment with this key."""
    return datetime(key // 1_000_000, key // 10_000 % 100, key // 100 % 100, key % 100)


def partition_start() -> Column:
    """Return a ``partition_start`` column with the start time of each row's source partition."""
    return _start_time_column(PARTITION_KEY).alias("partition_start")


def _time_to_key(timestamp: datetime, unit: str) -> int:
    timestamp = times.micros_to_datetime(times.datetime_to_micros(timestamp))
    day = timestamp.date()
    if unit == "week":
        day -= timedelta(days=day.weekday())
    elif unit == "month":
        day = day.replace(day=1)
    elif unit == "year":
        day = day.replace(month=1, day=1)
    hour = timestamp.hour if unit == "hour" else 0
    return day.year * 1_000_000 + day.month * 10_000 + day.day * 100 + hour


def _key_column(time_column: str, unit: str) -> Column:
    day = times.utc_date(time_column)
    if unit in times.CALENDAR_UNITS:
        day = trunc(day, unit)
    key = year(day).cast("long") * 1_000_000 + F.month(day) * 10_000 + F.day(day) * 100
    return key + times.utc_hour(time_column) if unit == "hour" else key


def _start_time_column(key: str) -> Column:
    month, day, hour = (
        pmod(floor_div(key, scale), lit(100)) for scale in (10_000, 100, 1)
    )
    date = make_date(floor_div(key, 1_000_000), month, day)
    return times.from_epoch_micros(
        unix_date(date) * lit(times.DAY) + hour * lit(times.HOUR)
    )


def _require_column_type(
    schema: StructType, name: str, types: tuple[type, ...], type_label: str
) -> None:
    if name not in schema.names:
        raise ValueError(f"There is no column {name!r} among {schema.names}")
    if not isinstance(schema[name].dataType, types):
        actual_type = schema[name].dataType.simpleString()
        raise ValueError(f"The column {name!r} must be {type_label}, not {actual_type}")
