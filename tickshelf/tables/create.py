"""Create a time-series table from a DataFrame or from another table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tickshelf.plans.settings import MAX_FILE_ROWS
from tickshelf.tables.catalog import CatalogTable, TableError
from tickshelf.tables.commits import sort_for_storage, read_presorted_rows, recover
from tickshelf.tables.layout import (
    METADATA_COLUMNS,
    COMMIT,
    PARTITION_KEY,
    SEGMENT_KEY,
    Layout,
)
from tickshelf.tables.state import PARKING_KEY, Snapshot, TableState
from tickshelf.tables.table import (
    DELIVERY,
    LAYOUT_PROPERTY,
    MISSING_TIME,
    QUARANTINE_REASON,
    TimeSeriesTable,
    quarantine_table_name,
    table_exists,
    get_storage_table,
)

log = logging.getLogger(__name__)


def create_table(
    name: str,
    df: DataFrame,
    layout: Layout = Layout(),
    *,
    if_absent: bool = False,
    presorted: bool = False,
) -> TimeSeriesTable:
    """Create a table from a DataFrame's schema and rows, and return it once it is readable.

    All rows are kept, including duplicates. Rows with a null timestamp are quarantined.

    Args:
        if_absent: If the table already exists, return it unchanged instead of raising
            ``TableError``. No other error is suppressed.
        presorted: True if the input is already range-partitioned by time, so no shuffle is
            needed.
    """
    spark = df.sparkSession
    if if_absent and table_exists(spark, name):
        log.info("Keeping the existing table %s", name)
        return TimeSeriesTable.open(spark, name)
    with creating(spark, name, df.schema, layout) as table:
        table.storage.insert(
            sort_for_storage(prepare_initial_load(df, layout), layout, presorted)
        )
    return table


def create_empty_table(
    spark: SparkSession, name: str, schema: StructType, layout: Layout = Layout()
) -> TimeSeriesTable:
    """Open a table, creating an empty one if it does not exist."""
    if table_exists(spark, name):
        return TimeSeriesTable.open(spark, name)
    with creating(spark, name, schema, layout) as table:
        return table


def copy_table(
    source: TimeSeriesTable, name: str, unit: str, *, if_absent: bool = False
) -> TimeSeriesTable:
    """Copy a table's rows into a new one with another partition unit.

    Sorted segments are copied file by file, in one pass and without a shuffle. Hourly segments
    that become daily ones are arranged anew, so that a day does not keep a file for every hour.
    """
    layout = replace(source.layout, unit=unit, segment_unit=None)
    if "hour" in source.layout.units and unit != "hour":
        return create_table(name, source.read(), layout, if_absent=if_absent)
    df = read_presorted_rows(source.snapshot(), source.layout).drop(*METADATA_COLUMNS)
    return create_table(name, df, layout, if_absent=if_absent, presorted=True)


def add_index(table: TimeSeriesTable, column: str) -> TimeSeriesTable:
    """Index a string column of an existing table, unless it is already indexed.

    Use the returned handle for all subsequent writes; older handles can still read.
    """
    if table.layout.index_column == column:
        return table
    if table.layout.index_column is not None:
        raise TableError(
            f"{table.name} is already indexed on {table.layout.index_column!r}"
        )
    indexed_table = TimeSeriesTable(
        table.storage, replace(table.layout, index_column=column)
    )
    indexed_table.layout.check(table.schema)
    indexed_table.index.build(recover(table))
    table.storage.set_property(LAYOUT_PROPERTY, indexed_table.layout.to_json())
    return indexed_table


def prepare_initial_load(df: DataFrame, layout: Layout) -> DataFrame:
    """Add the metadata columns required for a table's initial load."""
    keys = {
        name: coalesce(name, lit(PARKING_KEY)) for name in (PARTITION_KEY, SEGMENT_KEY)
    }
    return layout.with_keys(df.withColumn(COMMIT, lit(0).cast("long"))).withColumns(
        keys
    )


@contextmanager
def creating(
    spark: SparkSession, name: str, schema: StructType, layout: Layout
) -> Iterator[TimeSeriesTable]:
    """Create and yield an empty table to populate with rows from ``prepare_initial_load``.

    The quarantine and index are written on successful exit. Until then the table cannot be
    opened, and another attempt to create it starts from scratch.
    """
    layout.check(schema)
    storage = get_storage_table(spark, name, layout)
    _ensure_name_available(storage)
    storage.create(
        StructType(
            [*schema, *(StructField(column, LongType()) for column in METADATA_COLUMNS)]
        ),
        properties={LAYOUT_PROPERTY: layout.to_json()},
        options={"maxRecordsPerFile": str(MAX_FILE_ROWS.get(spark))},
    )
    table = TimeSeriesTable(storage, layout)

    yield table

    _quarantine_parked_rows(table)
    if layout.index_column is not None:
        table.index.build(Snapshot.take(storage, TableState()))
    TableState().save(storage)
    log.info("Created the table %s", name)


def _ensure_name_available(storage: CatalogTable) -> None:
    """Ensure the name is available, dropping only tables left by an incomplete creation."""
    spark, name = storage.spark, storage.name
    if table_exists(spark, name):
        raise TableError(f"The table {name} exists already")
    if storage.exists():
        log.warning("Starting the unfinished creation of %s over", name)
        TimeSeriesTable(storage, Layout()).quarantine.storage.drop()
        storage.drop()
    elif spark.catalog.tableExists(quarantine_table_name(name)):
        raise TableError(
            f"{quarantine_table_name(name)} exists, but was not created as part of {name}"
        )


def _quarantine_parked_rows(table: TimeSeriesTable) -> None:
    if PARKING_KEY in table.storage.partitions():
        null_time_df = table.storage.read().filter(col(SEGMENT_KEY) == PARKING_KEY)
        metadata = {QUARANTINE_REASON: lit(MISSING_TIME)}
        if table.layout.sequence_column is None:
            metadata[DELIVERY] = lit(None)
        table.quarantine.append(null_time_df.withColumns(metadata))
        table.storage.drop_partitions([PARKING_KEY])
