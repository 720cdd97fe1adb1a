"""Open and read time-series tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickshelf.functions.periods import Period, parse_period
from tickshelf.functions.times import epoch_micros, micros_to_datetime
from tickshelf.tables.catalog import CatalogTable, OuterPartition, TableError
from tickshelf.tables.layout import (
    METADATA_COLUMNS,
    COMMIT,
    PARTITION_KEY,
    SEGMENT_KEY,
    Layout,
    partition_start,
)
from tickshelf.tables.side_tables import DeduplicatedTable
from tickshelf.tables.state import (
    PARKING_KEY,
    STAGING_OFFSET,
    STATE_PROPERTY,
    Snapshot,
    TableState,
)
from tickshelf.tables.symbol_index import SymbolIndex

LAYOUT_PROPERTY = "tickshelf.layout"

# The column that records why a row was quarantined, and its possible values.
QUARANTINE_REASON = "quarantine_reason"
MISSING_TIME = "missing_time"
MISSING_KEY = "missing_key"
NOT_NEWER = "not_newer_than_table"

# Identifies a quarantined row's source batch when the table has no sequence column.
DELIVERY = "delivery_no"


def get_storage_table(
    spark: SparkSession, name: str, layout: Layout = Layout()
) -> CatalogTable:
    """Return the catalog table that backs the time-series table ``name``."""

    def get_partition_key(key: int) -> int:
        if key == PARKING_KEY:
            return key
        return layout.partition_of(key - STAGING_OFFSET if key > PARKING_KEY else key)

    outer_partition = OuterPartition(PARTITION_KEY, get_partition_key)
    return CatalogTable(spark, name, "time series", SEGMENT_KEY, outer_partition)


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected by writes to ``name``."""
    return f"{name}__quarantine"


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a time-series table exists and its creation has completed."""
    storage = get_storage_table(spark, name)
    return storage.exists() and STATE_PROPERTY in storage.properties()


class TimeSeriesTable:
    """A named Parquet table, partitioned by time and sorted by timestamp and arrival order.

    The handle caches no data and never goes stale: each read looks up the last published commit
    in the catalog. Appends can run concurrently with any number of readers. A DataFrame fails on
    evaluation if one of its segments has since been rewritten or dropped; read the table again.
    """

    def __init__(self, storage: CatalogTable, layout: Layout) -> None:
        self.storage = storage
        self.layout = layout
        self.spark = storage.spark
        self.name = storage.name
        storage_schema = self.spark.table(self.name).schema
        self.schema = StructType(
            [field for field in storage_schema if field.name not in METADATA_COLUMNS]
        )

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> TimeSeriesTable:
        """Open a table by name, using the layout saved at creation."""
        if not table_exists(spark, name):
            raise TableError(f"There is no time-series table {name}")
        layout = Layout.from_json(
            get_storage_table(spark, name).properties()[LAYOUT_PROPERTY]
        )
        return cls(get_storage_table(spark, name, layout), layout)

    @property
    def index(self) -> SymbolIndex:
        """The table's symbol index. Raises ``TableError`` if it was created without one."""
        if self.layout.index_column is None:
            raise TableError(f"{self.name} has no symbol index")
        return SymbolIndex(self.spark, self.name, self.layout.index_column)

    @property
    def quarantine(self) -> DeduplicatedTable:
        """The table of rejected rows, each with its ``quarantine_reason``."""
        schema = StructType(
            [*self.schema, StructField(QUARANTINE_REASON, StringType())]
        )
        name = quarantine_table_name(self.name)
        layout = self.layout
        if layout.sequence_column is None:
            return DeduplicatedTable(
                self.spark, name, schema.add(DELIVERY, LongType()), DELIVERY
            )
        return DeduplicatedTable(
            self.spark, name, schema, layout.sequence_column, layout.time_column
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the table as of the last published commit."""
        return Snapshot.take(self.storage, TableState.load(self.storage))

    def read(
        self,
        period: Period | str | None = None,
        symbols: Collection[str] | str | None = None,
        *,
        with_origin: bool = False,
    ) -> DataFrame:
        """Read the table's rows, in no particular order.

        Args:
            period: Filter to this time range, scanning only the segments that overlap it.
            symbols: Filter to these values of the indexed column, using the index to skip
                segments that do not contain them.
            with_origin: Include each row's ``partition_start`` and the ``commit_no`` that added it.
        """
        if isinstance(period, str):
            period = parse_period(period)
        if isinstance(symbols, str):
            symbols = [symbols]
        snapshot = self.snapshot()
        segments = snapshot.segments
        predicate = lit(True)
        if period is not None:
            segments = self.layout.overlapping(segments, period)
            predicate = self.layout.within(period)
        if symbols is not None:
            has_symbol = col(self.index.column).isin(list(symbols))
            segments = self.index.segments_where(snapshot, has_symbol, segments)
            predicate &= has_symbol
        df = snapshot.rows_in(segments).filter(predicate)
        if with_origin:
            columns_to_drop = [name for name in METADATA_COLUMNS if name != COMMIT]
            return df.select("*", partition_start()).drop(*columns_to_drop)
        return df.drop(*METADATA_COLUMNS)

    def oldest_first(self, period: Period | str | None = None) -> DataFrame:
        """Return rows in ascending timestamp order, breaking ties by arrival order."""
        return self.read(period).orderBy(*self.layout.order)

    def newest_first(self, limit: int | None = None) -> DataFrame:
        """Return rows in the reverse order of ``oldest_first``, up to ``limit`` if given."""
        descending = [desc(name) for name in self.layout.order]
        if limit is None:
            return self.read().orderBy(*descending)
        return self._newest_segments(limit).orderBy(*descending).limit(limit)

    def last_time(self) -> datetime | None:
        """Return the latest timestamp, scanning newest segments first; ``None`` if there is none."""
        snapshot = self.snapshot()
        max_micros = epoch_micros(F.max(self.layout.time_column))
        for key in reversed(snapshot.segments):
            micros = snapshot.rows_in([key]).agg(max_micros).first()[0]
            if micros is not None:
                return micros_to_datetime(micros)
        return None

    def partition_sizes(self) -> DataFrame:
        """Return ``partition_start``, ``row_count`` and ``file_count`` for each partition."""
        files_df = (
            self.snapshot().rows.groupBy(PARTITION_KEY, "_metadata.file_path").count()
        )
        return (
            files_df.groupBy(PARTITION_KEY)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("file_count"))
            .select(partition_start(), "row_count", "file_count")
        )

    def index_entries(self) -> DataFrame:
        """Return the index's ``row_count`` per symbol and ``partition_start``."""
        entries_df = self.index.entries(self.snapshot())
        return entries_df.select(self.index.column, partition_start(), "row_count")

    def check_columns(self, df: DataFrame) -> None:
        """Raise ``ValueError`` unless column names and types match the table's, in any order."""
        expected = sorted(field.simpleString() for field in self.schema)
        actual = sorted(field.simpleString() for field in df.schema)
        if actual != expected:
            raise ValueError(
                f"The rows do not fit {self.name}: they lack {sorted({*expected} - {*actual})} "
                f"and add {sorted({*actual} - {*expected})}"
            )

    def check_numbered(self) -> None:
        """Raise ``ValueError`` if the table has no sequence column to identify its rows."""
        if self.layout.sequence_column is None:
            raise ValueError(
                f"{self.name} has no arrival numbers; add rows with insert()"
            )

    def check_assignable(self, columns: Collection[str]) -> None:
        """Raise ``ValueError`` if ``columns`` is empty or includes sort or unknown columns."""
        if not columns:
            raise ValueError("There is no column to assign to")
        if immutable := {*columns} & {*self.layout.order}:
            raise ValueError(
                f"{sorted(immutable)} cannot be assigned: rows keep their place in time"
            )
        if unknown := {*columns} - {*self.schema.names}:
            raise ValueError(f"{self.name} has no columns {sorted(unknown)}")

    def _newest_segments(self, limit: int) -> DataFrame:
        """Read just enough of the newest segments for ``limit`` rows, skipping older partitions."""
        if limit < 0:
            raise ValueError(f"Cannot read {limit} rows")
        snapshot = self.snapshot()
        partitions = snapshot.partitions
        selected = []
        remaining = limit
        while partitions and remaining > 0:
            partition_df = snapshot.rows_in(snapshot.segments_of([partitions.pop()]))
            for key, count in sorted(
                partition_df.groupBy(SEGMENT_KEY).count().collect(), reverse=True
            ):
                if remaining > 0:
                    selected.append(key)
                    remaining -= count
        return snapshot.rows_in(selected).drop(*METADATA_COLUMNS)
