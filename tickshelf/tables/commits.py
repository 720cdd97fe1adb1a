"""Atomic multi-segment commits and crash recovery.

A commit has four steps:

1. Record in the table state which segments are about to be written.
2. Write the data in one Spark job. New rows carry the next commit number, and replacement data
   goes to staging segments, so none of it is visible to readers.
3. Publish by incrementing the commit number in the state.
4. Finalize: swap the staged segments in for the old ones and update the symbol index.

The next writer rolls back a commit interrupted before step 3 and finalizes one interrupted after
it. Old files are therefore never deleted before their replacements are complete. A table supports
one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tickshelf.tables.catalog import TableError
from tickshelf.tables.layout import COMMIT, PARTITION_KEY, SEGMENT_KEY, Layout
from tickshelf.tables.state import (
    STAGING_OFFSET,
    STATE_PROPERTY,
    Changes,
    Snapshot,
    TableState,
)
from tickshelf.tables.table import LAYOUT_PROPERTY, TimeSeriesTable

log = logging.getLogger(__name__)


def sort_for_storage(
    df: DataFrame, layout: Layout, presorted: bool = False
) -> DataFrame:
    """Partition and sort keyed rows so that files are sorted and do not overlap in time.

    Rows are range-partitioned by time and sequence number rather than by segment, so a skewed
    month, hour or timestamp spans many tasks. The input partition ID splits even identical rows.
    """
    partitioned_df = df if presorted else _range_partition(df, layout)
    return partitioned_df.sortWithinPartitions(
        PARTITION_KEY, SEGMENT_KEY, *layout.order
    )


def read_presorted_rows(snapshot: Snapshot, layout: Layout) -> DataFrame:
    """Read all rows, partitioned so that tasks sharing a segment do not overlap in time.

    Files in a sorted segment already cover disjoint ranges, so only unsorted segments are shuffled.
    """
    unsorted = snapshot.state.unsorted
    df = snapshot.rows_in({*snapshot.segments} - {*unsorted}, files_apart=True)
    return (
        df.unionByName(_range_partition(snapshot.rows_in(unsorted), layout))
        if unsorted
        else df
    )


def recover(table: TimeSeriesTable) -> Snapshot:
    """Roll back or finalize any interrupted commit, and return a snapshot for the next write.

    Every write calls this first. It must not be called while another writer is active.
    """
    properties = table.storage.properties()
    if Layout.from_json(properties[LAYOUT_PROPERTY]) != table.layout:
        raise TableError(f"The layout of {table.name} has changed; open it again")
    state = TableState.from_json(properties[STATE_PROPERTY])
    if state.writing.keys:
        log.warning(
            "Undoing the unpublished commit %d of %s", state.commit + 1, table.name
        )
        state = _rollback_commit(table, state)
    elif state.settling.keys:
        log.warning("Finishing commit %d of %s", state.commit, table.name)
        # Recomputing the index counts removes files, even if the commit was append-only.
        state = replace(state, last_removal=state.commit)
        state.save(table.storage)
        state = _finalize_commit(table, state, resumed=True)
    return Snapshot.take(table.storage, state)


def commit(
    table: TimeSeriesTable,
    base: TableState,
    changes: Changes,
    *,
    added: DataFrame | None = None,
    kept: DataFrame | None = None,
    keeps_order: bool = True,
    keeps_counts: bool = False,
    presorted: bool = False,
    last_seq: int | None = None,
    label: str | None = None,
    delivery: int | None = None,
) -> TableState:
    """Commit ``changes`` on top of the ``base`` state, and return the new state.

    Args:
        added: New rows, including key columns, for appended and replaced segments.
        kept: Existing rows, possibly updated, to retain in the replaced segments.
        keeps_order: False if appended rows may be older than existing rows in the same segment.
        keeps_counts: True if the commit only rewrites rows and changes no indexed values.
        presorted: True if the input is already range-partitioned by time.
        last_seq: An upper bound on all stored and added sequence numbers, if known.
        label: A name to record with the commit.
        delivery: The number of the delivery that the commit completes.
    """
    if not changes.keys:
        return base
    if added is not None:
        added = added.withColumn(COMMIT, lit(base.commit + 1).cast("long"))
    current = base
    if dfs := [df for df in (kept, added) if df is not None]:
        # During the rollback of an append, its segments stay pending until the rollback succeeds.
        pending = Changes(
            sorted({*base.writing.appended, *changes.appended}), changes.replaced
        )
        current = replace(base, writing=pending, writer=uuid.uuid4().hex)
        _advance_state(table, base, current)
        _write(table, reduce(DataFrame.unionByName, dfs), changes.replaced, presorted)

    unsorted = {*base.unsorted} - {*changes.replaced, *changes.dropped}
    published = TableState(
        commit=base.commit + 1,
        settling=_mark_empty_segments_dropped(table, changes),
        unsorted=sorted(unsorted if keeps_order else unsorted | {*changes.appended}),
        labels=base.labels if label is None else [*base.labels, label],
        last_seq=base.last_seq if added is None else last_seq,
        last_delivery=base.last_delivery if delivery is None else delivery,
        last_removal=base.commit + 1 if changes.removes_files else base.last_removal,
    )
    _advance_state(table, current, published)
    log.info(
        "Published commit %d of %s: %s",
        published.commit,
        table.name,
        published.settling,
    )
    return _finalize_commit(table, published, keeps_counts=keeps_counts)


def update_segments(
    table: TimeSeriesTable,
    snapshot: Snapshot,
    segments: Collection[int],
    transform: Callable[[DataFrame], DataFrame],
    *,
    shuffles: bool = False,
    keeps_counts: bool = False,
    label: str | None = None,
) -> None:
    """Replace the segments' rows with ``transform(df)``, which must preserve their sort keys.

    A sorted segment stays sorted if each of its files is rewritten separately, so only unsorted
    segments are shuffled.

    Args:
        shuffles: True if the transform itself shuffles, so all rows must be repartitioned.
        keeps_counts: True if the indexed column is unchanged, so the index counts remain valid.
    """
    unsorted = {*segments} if shuffles else {*segments} & {*snapshot.state.unsorted}
    df = transform(snapshot.rows_in({*segments} - unsorted, files_apart=True))
    if unsorted:
        df = df.unionByName(
            _range_partition(transform(snapshot.rows_in(unsorted)), table.layout)
        )
    commit(
        table,
        snapshot.state,
        Changes(replaced=sorted(segments)),
        kept=df,
        keeps_counts=keeps_counts,
        presorted=True,
        label=label,
    )


def _range_partition(df: DataFrame, layout: Layout) -> DataFrame:
    salted_df = df.withColumn("_source", spark_partition_id())
    return salted_df.repartitionByRange(*layout.order, "_source").drop("_source")


def _advance_state(
    table: TimeSeriesTable, expected: TableState, new_state: TableState
) -> None:
    if TableState.load(table.storage) != expected:
        raise TableError(f"Another writer has changed {table.name}")
    new_state.save(table.storage)


def _write(
    table: TimeSeriesTable, df: DataFrame, replaced: list[int], presorted: bool
) -> None:
    key = col(SEGMENT_KEY)
    target_key = when(key.isin(replaced), key + STAGING_OFFSET).otherwise(key)
    routed_df = df.withColumn(SEGMENT_KEY, target_key)
    table.storage.insert(sort_for_storage(routed_df, table.layout, presorted))


def _mark_empty_segments_dropped(table: TimeSeriesTable, changes: Changes) -> Changes:
    """Mark replaced segments as dropped if they have no staged rows."""
    staged = _staged_keys(table, changes.replaced)
    empty_keys = {*changes.replaced} - {*staged}
    return replace(
        changes, replaced=staged, dropped=sorted({*changes.dropped, *empty_keys})
    )


def _staged_keys(table: TimeSeriesTable, keys: list[int]) -> list[int]:
    existing_keys = set(table.storage.partitions()) if keys else set()
    return [key for key in keys if key + STAGING_OFFSET in existing_keys]


def _finalize_commit(
    table: TimeSeriesTable,
    state: TableState,
    resumed: bool = False,
    keeps_counts: bool = False,
) -> TableState:
    changes, storage = state.settling, table.storage
    staged = _staged_keys(table, changes.replaced)
    storage.drop_partitions([*staged, *changes.dropped])
    for key in staged:
        storage.rename_partition(key + STAGING_OFFSET, key)
    if table.layout.index_column is not None:
        snapshot = Snapshot.take(storage, state)
        if resumed:
            table.index.recount(snapshot)
        else:
            table.index.follow(snapshot, keeps_counts)
    finalized = replace(state, settling=Changes())
    finalized.save(storage)
    return finalized


def _rollback_commit(table: TimeSeriesTable, state: TableState) -> TableState:
    """Discard staged data and rewrite the appended segments without their uncommitted rows."""
    snapshot = Snapshot.take(table.storage, state)
    appended = {*state.writing.appended}
    staged = [key + STAGING_OFFSET for key in state.writing.replaced]
    table.storage.discard_partitions([*staged, *(appended - {*snapshot.segments})])
    if existing := sorted(appended & {*snapshot.segments}):
        return commit(
            table, state, Changes(replaced=existing), kept=snapshot.rows_in(existing)
        )
    rolled_back = replace(state, writing=Changes())
    rolled_back.save(table.storage)
    return rolled_back
