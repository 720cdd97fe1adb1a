"""The symbol index, which maps the values of a string column to the segments containing them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tickshelf.tables.catalog import CatalogTable
from tickshelf.tables.layout import COMMIT, PARTITION_KEY, SEGMENT_KEY
from tickshelf.tables.state import Snapshot


class SymbolIndex:
    """An auxiliary table of row counts by symbol and segment, partitioned like the base table.

    Each commit counts only the rows it wrote. An append adds those counts as a new file, so
    concurrent readers are unaffected. Other commits merge them with the partition's other counts.
    """

    def __init__(self, spark: SparkSession, table_name: str, column: str) -> None:
        self.storage = CatalogTable(
            spark, f"{table_name}__index", "symbol index", PARTITION_KEY
        )
        self.column = column

    def counts(
        self, snapshot: Snapshot, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Return partial row counts per symbol (including null), each with its commit number.

        The counts cover every row. If the index update for the last commit is pending or was
        interrupted, the missing counts are computed from the base table: only the new rows after
        an append, otherwise all partitions affected by the commit.
        """
        state = snapshot.state
        selected = {*(snapshot.partitions if partitions is None else partitions)}
        pending = selected & snapshot.partitions_of(state.settling.keys)
        stale = pending if state.last_removal == state.commit else set()
        # A partition created by an unfinished append may not be in the index yet.
        append_targets = snapshot.partitions_of(
            [*state.writing.appended, *state.settling.appended]
        )
        unindexed = append_targets and append_targets - {*self.storage.partitions()}
        index_df = self.storage.read_partitions(selected - stale - unindexed)
        snapshot.check_files_remain()
        if not pending:
            return index_df.filter(col(COMMIT) <= state.commit)

        if stale:
            pending_df = snapshot.rows_in(snapshot.segments_of(stale))
        else:
            appended_df = snapshot.rows_in(
                {*state.settling.keys} & {*snapshot.segments_of(pending)}
            )
            pending_df = appended_df.filter(col(COMMIT) == state.commit)
        finalized_df = index_df.filter(col(COMMIT) < state.commit)
        return finalized_df.unionByName(self._count(pending_df, snapshot))

    def entries(self, snapshot: Snapshot) -> DataFrame:
        """Return the snapshot's ``row_count`` per symbol and partition."""
        return self._by_partition(self.counts(snapshot))

    def segments_where(
        self, snapshot: Snapshot, condition: Column, candidates: Collection[int]
    ) -> list[int]:
        """Return the candidate segments that have a row in ``counts`` matching the condition."""
        matched_df = self.counts(snapshot, snapshot.partitions_of(candidates)).filter(
            condition
        )
        return sorted(
            {key for (key,) in matched_df.select(SEGMENT_KEY).distinct().collect()}
            & {*candidates}
        )

    def errors(self, snapshot: Snapshot) -> DataFrame:
        """Return ``index_errors`` per partition: how many entries differ from a full recount."""
        expected_df = self._by_partition(self._count(snapshot.rows, snapshot))
        return (
            expected_df.withColumnRenamed("row_count", "counted")
            .join(self.entries(snapshot), [self.column, PARTITION_KEY], "full")
            .filter(~col("counted").eqNullSafe(col("row_count")))
            .groupBy(PARTITION_KEY)
            .agg(F.count("*").alias("index_errors"))
        )

    def scattered_partitions(self) -> set[int]:
        """Return the index partitions that are fragmented across multiple files."""
        files_df = (
            self.storage.read().select(PARTITION_KEY, "_metadata.file_name").distinct()
        )
        return {
            key
            for key, count in files_df.groupBy(PARTITION_KEY).count().collect()
            if count > 1
        }

    def build(self, snapshot: Snapshot) -> None:
        """Rebuild the index from all rows in the snapshot."""
        counts_df = self._count(snapshot.rows, snapshot)
        self.storage.drop()
        self.storage.create(counts_df.schema)
        self._write(counts_df)

    def follow(self, snapshot: Snapshot, counts_unchanged: bool = False) -> None:
        """Update the index for the commit being finalized, writing only the affected partitions.

        Args:
            counts_unchanged: Whether the commit only rewrote rows without changing their symbols.
                If so, its segments' counts get the new commit number and the table is not scanned.
        """
        changes = snapshot.state.settling
        segment = col(SEGMENT_KEY)
        affected = snapshot.partitions_of(changes.keys)
        self.storage.drop_partitions(affected - {*snapshot.partitions})
        if affected.isdisjoint(snapshot.partitions):
            return
        if counts_unchanged:
            commit_no = when(segment.isin(changes.replaced), snapshot.state.commit)
            existing_df = self.storage.read_partitions(affected)
            counts_df = existing_df.withColumn(COMMIT, commit_no.otherwise(col(COMMIT)))
            self._write(self._merged(counts_df), overwrite=True)
            return

        is_written = (col(COMMIT) == snapshot.state.commit) | segment.isin(
            changes.replaced
        )
        written_df = snapshot.rows_in([*changes.appended, *changes.replaced]).filter(
            is_written
        )
        counts_df = self._count(written_df, snapshot)
        if changes.removes_files:
            existing_df = self.storage.read_partitions(
                affected & {*self.storage.partitions()}
            )
            retained_df = existing_df.filter(
                ~segment.isin([*changes.replaced, *changes.dropped])
            )
            counts_df = self._merged(retained_df.unionByName(counts_df))
        self._write(counts_df, overwrite=changes.removes_files)

    def recount(self, snapshot: Snapshot) -> None:
        """Reindex an unfinalized commit's partitions, discarding any partial ``follow`` output."""
        affected = snapshot.partitions_of(snapshot.state.settling.keys)
        self.storage.discard_partitions(affected)
        self._write(
            self._count(snapshot.rows_in(snapshot.segments_of(affected)), snapshot)
        )

    def _count(self, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        return df.groupBy(self.column, PARTITION_KEY, SEGMENT_KEY).agg(
            F.count("*").alias("row_count"),
            lit(snapshot.state.commit).cast("long").alias(COMMIT),
        )

    def _merged(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(self.column, PARTITION_KEY, SEGMENT_KEY).agg(
            F.sum("row_count").alias("row_count"), F.max(COMMIT).alias(COMMIT)
        )

    def _by_partition(self, counts_df: DataFrame) -> DataFrame:
        non_null_df = counts_df.filter(col(self.column).isNotNull())
        return non_null_df.groupBy(self.column, PARTITION_KEY).agg(
            F.sum("row_count").alias("row_count")
        )

    def _write(self, counts_df: DataFrame, overwrite: bool = False) -> None:
        self.storage.insert(counts_df.hint("rebalance", PARTITION_KEY), overwrite)
