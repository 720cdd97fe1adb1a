"""Data retention by dropping whole partitions, without scanning rows or touching other files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from tickshelf.functions.periods import Period, parse_period
from tickshelf.tables.commits import commit, recover
from tickshelf.tables.layout import start_of
from tickshelf.tables.state import Changes
from tickshelf.tables.table import TimeSeriesTable


def drop_before(table: TimeSeriesTable, cutoff: datetime | str) -> list[int]:
    """Drop the partitions that end at or before the cutoff, and return their keys.

    A period literal resolves to its start time. The partition containing the cutoff is kept intact.
    """
    if isinstance(cutoff, str):
        cutoff = parse_period(cutoff).start
    cutoff_key = table.layout.key_of(cutoff)
    return _drop_partitions_where(table, lambda key: key < cutoff_key)


def expire(table: TimeSeriesTable, retention: timedelta) -> list[int]:
    """Drop the partitions that end at least ``retention`` before the table's latest timestamp."""
    if retention < timedelta(0):
        raise ValueError(f"The retention period {retention} is negative")
    recover(table)
    last_time = table.last_time()
    return (
        []
        if last_time is None
        else drop_before(table, retention_cutoff(last_time, retention))
    )


def drop_periods(table: TimeSeriesTable, literals: Iterable[str]) -> list[int]:
    """Drop the partitions fully contained in any one of the periods, and return their keys.

    All period literals are validated before anything is dropped.
    """
    periods = [parse_period(literal) for literal in literals]

    def is_in_period(key: int, period: Period) -> bool:
        return key < table.layout.key_of(period.end) and period.start <= start_of(key)

    return _drop_partitions_where(
        table, lambda key: any(is_in_period(key, period) for period in periods)
    )


def retention_cutoff(last_time: datetime, retention: timedelta) -> datetime:
    """Return ``last_time - retention``, clamped to ``datetime.min``."""
    return last_time - min(retention, last_time - datetime.min)


def _drop_partitions_where(
    table: TimeSeriesTable, should_drop: Callable[[int], bool]
) -> list[int]:
    snapshot = recover(table)
    dropped = [key for key in snapshot.partitions if should_drop(key)]
    commit(table, snapshot.state, Changes(dropped=snapshot.segments_of({*dropped})))
    return dropped
