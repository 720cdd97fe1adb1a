"""Sinks that perform multiple table writes per micro-batch.

The write functions in ``tickshelf.tables`` work directly as sinks, e.g. ``partial(merge, table)``.
Like them, these sinks are idempotent: a batch can be safely replayed after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tickshelf.functions.times import (
    FIXED_UNITS,
    epoch_micros,
    micros_to_datetime,
    period_start,
)
from tickshelf.plans.lookups import lookup_join, rows_fit_broadcast
from tickshelf.tables import (
    SymbolDictionary,
    TimeSeriesTable,
    append,
    drop_before,
    recover,
)
from tickshelf.tables.batches import BatchStats
from tickshelf.tables.commits import commit
from tickshelf.tables.layout import METADATA_COLUMNS, COMMIT, PARTITION_KEY
from tickshelf.tables.retention import retention_cutoff
from tickshelf.tables.side_tables import DeduplicatedTable
from tickshelf.tables.state import Changes


@dataclass(frozen=True)
class RetentionSink:
    """Appends to a table and retains only the partitions within ``keep`` of its latest timestamp.

    A late row is appended if its partition is still retained, and never recreates a dropped one.
    Rows with a null timestamp are discarded to prevent unbounded growth.
    """

    table: TimeSeriesTable
    keep: timedelta

    def __call__(self, batch_df: DataFrame) -> None:
        layout = self.table.layout
        latest_micros = batch_df.agg(epoch_micros(F.max(layout.time_column))).first()[0]
        if latest_micros is None:
            return
        recover(self.table)
        latest_ts = micros_to_datetime(latest_micros)
        cutoff = retention_cutoff(
            max(latest_ts, self.table.last_time() or latest_ts), self.keep
        )
        retained_df = layout.with_keys(batch_df).filter(
            col(PARTITION_KEY) >= layout.key_of(cutoff)
        )
        append(self.table, retained_df.select(*batch_df.columns))
        drop_before(self.table, cutoff)


@dataclass(frozen=True)
class SymbolEncodingSink:
    """Stores rows with their symbols dictionary-encoded as IDs.

    The dictionary is extended first, so every stored ID has a dictionary entry.
    """

    dictionary: SymbolDictionary
    encoded_rows: DeduplicatedTable
    source: str

    def __call__(self, batch_df: DataFrame) -> None:
        self.dictionary.extend(
            batch_df, self.source, sequence_column=self.encoded_rows.id_column
        )
        self.encoded_rows.add(self.dictionary.encode(batch_df))


@dataclass(frozen=True)
class SummarySink:
    """Incrementally maintains a summary table per key and period, including late-arriving rows.

    Rows are appended to ``details``, which deduplicates them. Only groups with new rows are then
    recomputed from that table. Aggregates are replaced rather than incremented, so nothing is
    double-counted, and a batch with no new rows causes no rewrite.

    Attributes:
        summaries: A table with the same partitions and segments as ``details``.
        keys: Grouping columns present in both tables. With the period, they identify a group.
        unit: The aggregation period, such as ``minute``. It must fit within a partition.
        summarize: Aggregates complete groups into rows of ``summaries``, whose designated
            timestamp is the start of the period.
    """

    details: TimeSeriesTable
    summaries: TimeSeriesTable
    keys: Sequence[str]
    unit: str
    summarize: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        partition_unit, segment_unit = self.details.layout.units
        if self.summaries.layout.units != (partition_unit, segment_unit):
            raise ValueError(
                "Summaries must be partitioned like the rows that they summarize"
            )
        if self.unit not in FIXED_UNITS or (self.unit, segment_unit) == ("day", "hour"):
            raise ValueError(
                "A summary's period must be a day at most and fit into a partition"
            )

    def __call__(self, batch_df: DataFrame) -> None:
        changes = append(self.details, batch_df).changes
        detail_snapshot = self.details.snapshot()
        summary_snapshot = recover(self.summaries)
        summarized_commit = (
            -1
            if summary_snapshot.state.last_delivery is None
            else summary_snapshot.state.last_delivery
        )
        if detail_snapshot.state.commit == summarized_commit:
            return
        # After a restart, rows from unsummarized commits may be in any segment.
        only_this_batch_pending = (
            changes.keys and detail_snapshot.state.commit == summarized_commit + 1
        )
        scanned_df = detail_snapshot.rows_in(
            changes.keys if only_this_batch_pending else detail_snapshot.segments
        )
        pending_df = scanned_df.filter(col(COMMIT) > summarized_commit)

        pending_stats = BatchStats.measure(pending_df, self.details.layout)
        affected_groups_df = pending_df.select(self._group(self.details)).distinct()
        can_broadcast = rows_fit_broadcast(
            batch_df.sparkSession,
            sum(stats.row_count for stats in pending_stats.segments.values()),
            fields=1,
        )

        def join_affected_groups(
            table: TimeSeriesTable, df: DataFrame, how: str
        ) -> DataFrame:
            in_range = pending_stats.covers(FIXED_UNITS[self.unit])
            keyed_df = df.withColumn("_group", when(in_range, self._group(table)))
            return lookup_join(
                keyed_df, affected_groups_df, ["_group"], how, broadcast=can_broadcast
            ).drop("_group")

        candidate_df = pending_stats.stored_rows(
            detail_snapshot, FIXED_UNITS[self.unit]
        )
        details_df = join_affected_groups(self.details, candidate_df, "left_semi").drop(
            *METADATA_COLUMNS
        )
        commit(
            self.summaries,
            summary_snapshot.state,
            Changes(replaced=sorted(pending_stats.segments)),
            added=self.summaries.layout.with_keys(self.summarize(details_df)),
            kept=join_affected_groups(
                self.summaries,
                summary_snapshot.rows_in(pending_stats.segments),
                "left_anti",
            ),
            delivery=detail_snapshot.state.commit,
        )

    def _group(self, table: TimeSeriesTable) -> Column:
        """Hash a row's period and keys. A collision only causes an extra group to be recomputed."""
        period = period_start(table.layout.time_column, self.unit)
        return xxhash64(period, *self.keys).alias("_group")
