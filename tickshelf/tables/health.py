"""Integrity checks that validate a table's data files against its layout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tickshelf.tables.layout import MINUTE_KEY, PARTITION_KEY, Layout, partition_start
from tickshelf.tables.state import Snapshot
from tickshelf.tables.table import TimeSeriesTable


def audit(table: TimeSeriesTable) -> DataFrame:
    """Return one row per partition, with its size and a count of each type of issue.

    ``misplaced_rows`` have keys that do not match their timestamp, so time-range scans could miss
    them. ``repeated_rows`` duplicate another row's timestamp and sequence number. ``index_errors``
    are symbols with a missing or incorrect index entry. ``overlapping_files`` start before an
    earlier file ends; they slow scans until the partition is compacted, but do not affect results.
    """
    snapshot = table.snapshot()
    report = _file_health_stats(snapshot, table.layout).join(
        _count_duplicates(snapshot, table.layout), PARTITION_KEY, "left"
    )
    if table.layout.index_column is None:
        report = report.withColumn("index_errors", lit(0).cast("long"))
    else:
        report = report.join(table.index.errors(snapshot), PARTITION_KEY, "full")
    return report.fillna(0).select(partition_start(), "*").drop(PARTITION_KEY)


def _file_health_stats(snapshot: Snapshot, layout: Layout) -> DataFrame:
    keys = struct(PARTITION_KEY, MINUTE_KEY)
    sort_key = struct(*layout.order)
    stored_df = snapshot.rows.select(
        *layout.order, "_metadata.file_path", keys.alias("stored")
    )
    file_stats = (
        layout.with_keys(stored_df)
        .groupBy(col("stored")[PARTITION_KEY].alias("partition"), "file_path")
        .agg(
            count("*").alias("rows"),
            count_if(~col("stored").eqNullSafe(keys)).alias("misplaced"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    window = Window.partitionBy("partition").orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        file_stats.withColumn("overlaps", col("first") < max_previous_end)
        .groupBy(col("partition").alias(PARTITION_KEY))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("file_count"),
            count_if("overlaps").alias("overlapping_files"),
            F.sum("misplaced").alias("misplaced_rows"),
        )
    )


def _count_duplicates(snapshot: Snapshot, layout: Layout) -> DataFrame:
    key_counts = snapshot.rows.groupBy(*layout.order, PARTITION_KEY).count()
    return key_counts.groupBy(PARTITION_KEY).agg(
        F.sum(col("count") - 1).alias("repeated_rows")
    )
