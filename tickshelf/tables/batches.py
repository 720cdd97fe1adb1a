"""Statistics for an incoming batch, so that a write scans only the affected part of a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tickshelf.functions.times import HOUR, MINUTE, epoch_micros
from tickshelf.tables.layout import MINUTE_KEY, SEGMENT_KEY, Layout
from tickshelf.tables.state import Snapshot


@dataclass(frozen=True)
class RowStats:
    """The row count and the min/max timestamp and sequence number of a set of rows."""

    row_count: int
    first_micros: int
    last_micros: int
    first_seq: int
    last_seq: int


@dataclass(frozen=True)
class BatchStats:
    """Per-segment statistics for a batch.

    Attributes:
        segments: Statistics for the batch's rows in each affected segment.
        timeless_seqs: The sequence number range of rows with a null timestamp, if there are any.
    """

    segments: dict[int, RowStats]
    timeless_seqs: tuple[int, int] | None

    @classmethod
    def measure(cls, df: DataFrame, layout: Layout) -> BatchStats:
        """Compute batch statistics in one pass over the time and sequence columns."""
        micros = epoch_micros(layout.time_column)
        seq = layout.sequence_column or lit(0)
        stats_df = (
            layout.with_keys(df)
            .groupBy(SEGMENT_KEY)
            .agg(
                count(seq),
                count("*"),
                F.min(micros),
                F.max(micros),
                F.min(seq),
                F.max(seq),
            )
        )
        segment_stats = {}
        for key, non_null_seq_count, *metrics in stats_df.collect():
            segment_stats[key] = RowStats(*metrics)
            if non_null_seq_count < segment_stats[key].row_count:
                raise ValueError(
                    f"Rows without {seq!r} cannot be told apart from replays"
                )
        null_ts_stats = segment_stats.pop(None, None)
        return cls(
            segment_stats,
            null_ts_stats and (null_ts_stats.first_seq, null_ts_stats.last_seq),
        )

    @property
    def overall(self) -> RowStats:
        """Combined statistics for all rows with a non-null timestamp. Requires at least one."""
        segment_stats = self.segments.values()
        return RowStats(
            row_count=sum(stats.row_count for stats in segment_stats),
            first_micros=min(stats.first_micros for stats in segment_stats),
            last_micros=max(stats.last_micros for stats in segment_stats),
            first_seq=min(stats.first_seq for stats in segment_stats),
            last_seq=max(stats.last_seq for stats in segment_stats),
        )

    def stored_rows(self, snapshot: Snapshot, step_micros: int = MINUTE) -> DataFrame:
        """Return the snapshot's rows that match ``covers``, reading only the batch's segments."""
        return snapshot.rows_in(self.segments).filter(self.covers(step_micros))

    def covers(self, step_micros: int = MINUTE) -> Column:
        """Return a predicate on the batch's time range in each segment, for row group pruning.

        Ranges are widened to ``step_micros`` boundaries and merged if at most an hour apart.
        """
        ranges: list[list[int]] = []
        for _, stats in sorted(self.segments.items()):
            start = stats.first_micros // step_micros * step_micros
            end = (stats.last_micros // step_micros + 1) * step_micros - 1
            if ranges and start <= ranges[-1][1] + HOUR:
                ranges[-1][1] = end
            else:
                ranges.append([start, end])
        predicates = (
            f"{MINUTE_KEY} BETWEEN {a // MINUTE} AND {b // MINUTE}" for a, b in ranges
        )
        return expr(" OR ".join(predicates) or "false")
