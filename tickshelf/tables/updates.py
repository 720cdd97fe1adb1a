"""Conditional updates and upserts.

Each operation finds the affected segments, then rewrites only those in a single commit.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tickshelf.functions.periods import Period, parse_period
from tickshelf.operators.latest import last_per_key
from tickshelf.plans.lookups import broadcast_if_small
from tickshelf.plans.sharing import alongside, cached
from tickshelf.tables.batches import BatchStats
from tickshelf.tables.commits import update_segments, commit, recover
from tickshelf.tables.layout import SEGMENT_KEY
from tickshelf.tables.state import Changes
from tickshelf.tables.table import (
    MISSING_KEY,
    MISSING_TIME,
    QUARANTINE_REASON,
    TimeSeriesTable,
)

log = logging.getLogger(__name__)


def update(
    table: TimeSeriesTable,
    condition: Column | str,
    assignments: Mapping[str, Column | str],
    *,
    period: Period | str | None = None,
    label: str | None = None,
) -> int:
    """Update the rows that match a condition, and return the number of rows matched.

    As in SQL, the condition and all assignments are evaluated against the pre-update row.

    Args:
        condition: The row filter, as a Column or SQL expression.
        assignments: The new value for each column, as a Column or SQL expression.
        period: Limit the update to this time range, so that other segments are not scanned.
        label: An idempotency key recorded with the commit. An update whose label is already
            recorded is skipped, so rerunning a job cannot apply it twice.
    """
    table.check_assignable(assignments)
    snapshot = recover(table)
    if label in snapshot.state.labels:
        log.info("Skipping the update %r, which %s already has", label, table.name)
        return 0

    segments, predicate = snapshot.segments, _to_column(condition)
    if period is not None:
        period = parse_period(period) if isinstance(period, str) else period
        segments = table.layout.overlapping(segments, period)
        predicate &= table.layout.within(period)
    counts = dict(
        snapshot.rows_in(segments)
        .filter(predicate)
        .groupBy(SEGMENT_KEY)
        .count()
        .collect()
    )

    def build_update_expr(name: str) -> Column:
        value = _to_column(assignments[name]).cast(table.schema[name].dataType)
        return when(predicate, value).otherwise(col(name))

    updates = {name: build_update_expr(name) for name in assignments}
    update_segments(
        table, snapshot, counts, lambda rows: rows.withColumns(updates), label=label
    )
    return sum(counts.values())


def upsert(table: TimeSeriesTable, rows: DataFrame, keys: Sequence[str]) -> int:
    """Upsert rows into a table that is already unique on ``keys``, and return the number written.

    The latest row by timestamp and sequence number is kept regardless of write order, so batches
    can be safely replayed or reordered. Rows with a null timestamp or key are quarantined.

    Args:
        keys: The key columns. If they include the time column, only the batch's time range is
            scanned. Otherwise a key's row may move to another partition.
    """
    table.check_numbered()
    table.check_columns(rows)
    has_null_time = col(table.layout.time_column).isNull()
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    reason = when(has_null_time, MISSING_TIME).when(has_null_key, MISSING_KEY)
    rejected_df = rows.filter(reason.isNotNull()).withColumn(QUARANTINE_REASON, reason)
    with alongside(table.spark, partial(table.quarantine.add, rejected_df)):
        return _upsert_keyed(table, rows.filter(reason.isNull()), list(keys))


def _upsert_keyed(table: TimeSeriesTable, rows: DataFrame, keys: list[str]) -> int:
    snapshot, layout = recover(table), table.layout
    if layout.time_column in keys and snapshot.segments:
        target_df = BatchStats.measure(rows, layout).stored_rows(snapshot)
    else:
        target_df = snapshot.rows

    sort_key = struct(*layout.order)
    old_sort_key = col("_old_place")
    old_segment = col("_old_key")
    existing_df = target_df.select(*keys, sort_key, SEGMENT_KEY).toDF(
        *keys, "_old_place", "_old_key"
    )
    newer_df = (
        layout.with_keys(last_per_key(rows, keys, layout.order))
        .join(existing_df, keys, "left")
        .filter(old_sort_key.isNull() | (sort_key > old_sort_key))
    )
    with cached(newer_df) as upserts_df:
        segment_counts = upserts_df.groupBy(SEGMENT_KEY, old_segment).count().collect()
        segments_with_deletes = {old for _, old, _ in segment_counts if old is not None}
        affected = segments_with_deletes | {new for new, _, _ in segment_counts}
        replaced = affected & {*snapshot.segments}
        retained_df = snapshot.rows_in(replaced)
        if segments_with_deletes:
            superseded_df = upserts_df.filter(old_segment.isNotNull()).select(*keys)
            retained_df = retained_df.join(
                broadcast_if_small(superseded_df), keys, "left_anti"
            )
        changes = Changes(
            appended=sorted(affected - replaced), replaced=sorted(replaced)
        )
        commit(
            table,
            snapshot.state,
            changes,
            added=upserts_df.drop(old_sort_key, old_segment),
            kept=retained_df,
        )
    return sum(count for _, _, count in segment_counts)


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value
