"""Append rows to a table, merge late-arriving data, and compact files.

Rows are deduplicated by timestamp and sequence number, both within a batch and against stored
rows. These writes are therefore idempotent and safe to retry. Rows with a null timestamp are
quarantined. A batch is evaluated more than once, so it must be deterministic; checkpoint it
first if it is not.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tickshelf.functions.times import MINUTE, epoch_micros, datetime_to_micros
from tickshelf.plans.sharing import alongside, cached
from tickshelf.tables.batches import BatchStats
from tickshelf.tables.commits import commit, recover
from tickshelf.tables.layout import MINUTE_KEY, SEGMENT_KEY, Layout
from tickshelf.tables.state import Changes, Snapshot
from tickshelf.tables.table import (
    DELIVERY,
    MISSING_TIME,
    NOT_NEWER,
    QUARANTINE_REASON,
    TimeSeriesTable,
)


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: input batch statistics and the segments that changed."""

    offered: BatchStats
    changes: Changes


def append(table: TimeSeriesTable, rows: DataFrame) -> WriteResult:
    """Append rows, including late-arriving ones, without rewriting any files.

    This is a low-cost way to ingest a high-volume feed. Queries are correct immediately;
    ``compact`` later restores time order across the files of the affected segments.
    """
    return _insert(table, rows, rewrites=False, keeps_order=False)


def append_newer(table: TimeSeriesTable, rows: DataFrame) -> WriteResult:
    """Append rows newer than the table's latest timestamp, and quarantine the rest.

    The table stays in time order, and no files are rewritten.
    """
    table.check_numbered()
    table.check_columns(rows)
    recover(table)
    timestamp = col(table.layout.time_column)
    reason = when(timestamp.isNull(), MISSING_TIME)
    if (last_time := table.last_time()) is not None:
        reason = reason.when(
            epoch_micros(timestamp) <= datetime_to_micros(last_time), NOT_NEWER
        )
    rejected_df = rows.filter(reason.isNotNull()).withColumn(QUARANTINE_REASON, reason)
    with alongside(table.spark, partial(table.quarantine.add, rejected_df)):
        return _insert(
            table, rows.filter(reason.isNull()), rewrites=False, keeps_order=True
        )


def merge(table: TimeSeriesTable, rows: DataFrame) -> WriteResult:
    """Merge rows, including late-arriving ones, into their partitions.

    Every segment that receives rows ends up in time order. It is rewritten only when necessary:
    if all new rows follow its last row, they are appended. Other segments are left untouched.
    """
    return _insert(table, rows, rewrites=True, keeps_order=True)


def insert(table: TimeSeriesTable, rows: DataFrame, delivery: int) -> Changes:
    """Merge rows into a table without sequence numbers, after stored rows with the same timestamp.

    These rows have no unique key, so duplicates are kept in both the table and its quarantine.

    Args:
        delivery: A batch number that increases with each call. A delivery that is already
            committed is skipped, which makes retries safe.
    """
    if table.layout.sequence_column is not None:
        raise ValueError(
            f"{table.name} has arrival numbers; add rows with merge() or append()"
        )
    table.check_columns(rows)
    snapshot, layout = recover(table), table.layout
    if (
        snapshot.state.last_delivery is not None
        and delivery <= snapshot.state.last_delivery
    ):
        return Changes()

    stats = BatchStats.measure(rows, layout)
    quarantine = table.quarantine
    if (
        stats.timeless_seqs
        and quarantine.read().filter(col(DELIVERY) == delivery).isEmpty()
    ):
        metadata = {QUARANTINE_REASON: lit(MISSING_TIME), DELIVERY: lit(delivery)}
        quarantine.append(
            rows.filter(col(layout.time_column).isNull()).withColumns(metadata)
        )
    changes = _build_changes(
        stats, _find_out_of_order_segments(snapshot, layout, stats)
    )
    new_df = layout.with_keys(rows.filter(col(layout.time_column).isNotNull()))
    existing_df = snapshot.rows_in(changes.replaced)
    commit(
        table,
        snapshot.state,
        changes,
        added=new_df,
        kept=existing_df,
        delivery=delivery,
    )
    return changes


def compact(
    table: TimeSeriesTable, partitions: Collection[int] | None = None
) -> list[int]:
    """Compact segments into sorted files and return their partition keys. Rows are unchanged.

    Defaults to the segments that ``append`` has written to since they were last sorted.
    """
    snapshot = recover(table)
    keys = (
        snapshot.state.unsorted
        if partitions is None
        else snapshot.segments_of(partitions)
    )
    rows = snapshot.rows_in(keys)
    commit(table, snapshot.state, Changes(replaced=keys), kept=rows, keeps_counts=True)
    return sorted(snapshot.partitions_of(keys))


def compact_index(table: TimeSeriesTable) -> None:
    """Compact the symbol index files created by appends, without scanning the table."""
    snapshot = recover(table)
    fragmented_segments = snapshot.segments_of(table.index.scattered_partitions())
    commit(table, snapshot.state, Changes(reindexed=fragmented_segments))


def _insert(
    table: TimeSeriesTable, rows: DataFrame, rewrites: bool, keeps_order: bool
) -> WriteResult:
    table.check_numbered()
    table.check_columns(rows)
    snapshot, layout = recover(table), table.layout
    stats = BatchStats.measure(rows, layout)

    with alongside(
        table.spark, partial(_quarantine_null_timestamps, table, rows, stats)
    ):
        if not stats.segments:
            return WriteResult(stats, Changes())
        last_stored_seq = _last_stored_seq(snapshot, layout, stats)
        with _deduplicate_batch(snapshot, layout, rows, stats, last_stored_seq) as (
            new_df,
            new_stats,
        ):
            replaced = (
                _find_out_of_order_segments(snapshot, layout, new_stats)
                if rewrites
                else set()
            )
            changes = _build_changes(new_stats, replaced)
            commit(
                table,
                snapshot.state,
                changes,
                added=layout.with_keys(new_df),
                kept=snapshot.rows_in(replaced) if replaced else None,
                keeps_order=keeps_order,
                last_seq=max(last_stored_seq, stats.overall.last_seq),
            )
    return WriteResult(stats, changes)


def _build_changes(batch: BatchStats, replaced: set[int]) -> Changes:
    return Changes(sorted(batch.segments.keys() - replaced), sorted(replaced))


def _quarantine_null_timestamps(
    table: TimeSeriesTable, rows: DataFrame, batch: BatchStats
) -> None:
    if batch.timeless_seqs is not None:
        null_time_df = rows.filter(col(table.layout.time_column).isNull())
        table.quarantine.add(
            null_time_df.withColumn(QUARANTINE_REASON, lit(MISSING_TIME)),
            batch.timeless_seqs,
        )


@contextmanager
def _deduplicate_batch(
    snapshot: Snapshot,
    layout: Layout,
    rows: DataFrame,
    batch: BatchStats,
    last_stored_seq: int,
) -> Iterator[tuple[DataFrame, BatchStats]]:
    """Drop null timestamps, duplicates and replays; yield the remaining rows and bounding stats."""
    dedup_keys = [layout.sequence_column, layout.time_column]
    deduped_df = rows.filter(col(layout.time_column).isNotNull()).dropDuplicates(
        dedup_keys
    )
    bounds = batch.overall
    if bounds.first_seq > last_stored_seq:
        yield deduped_df, batch
        return

    # Parquet statistics prune the scan to the batch's timestamp and sequence number ranges.
    in_range = col(layout.sequence_column).between(bounds.first_seq, bounds.last_seq)
    existing_df = batch.stored_rows(snapshot).filter(in_range).select(*dedup_keys)
    with cached(deduped_df.join(existing_df, dedup_keys, "left_anti")) as new_df:
        yield new_df, BatchStats.measure(new_df, layout)


def _last_stored_seq(snapshot: Snapshot, layout: Layout, batch: BatchStats) -> int:
    """Return an upper bound on the stored sequence numbers.

    A batch that starts above this bound contains no replays, so most commits avoid a table scan.
    """
    if snapshot.state.last_seq is not None:
        return snapshot.state.last_seq
    seq = col(layout.sequence_column)
    seq_before_batch = batch.overall.first_seq - 1
    if not snapshot.segments:
        return seq_before_batch
    max_seq = (
        snapshot.rows.filter(seq >= batch.overall.first_seq).agg(F.max(seq)).first()[0]
    )
    return seq_before_batch if max_seq is None else max_seq


def _find_out_of_order_segments(
    snapshot: Snapshot, layout: Layout, batch: BatchStats
) -> set[int]:
    """Return the segments that would be out of time order after appending the batch."""
    affected = batch.segments.keys() & snapshot.segments
    unsorted = affected & {*snapshot.state.unsorted}
    if affected == unsorted:
        return unsorted
    max_timestamps = (
        snapshot.rows_in(affected - unsorted)
        .filter(col(MINUTE_KEY) >= batch.overall.first_micros // MINUTE)
        .groupBy(SEGMENT_KEY)
        .agg(F.max(epoch_micros(layout.time_column)))
        .collect()
    )
    out_of_order = {
        key for key, ts in max_timestamps if ts >= batch.segments[key].first_micros
    }
    return unsorted | out_of_order
