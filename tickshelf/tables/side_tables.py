"""Auxiliary tables that accompany time-series tables and support idempotent writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from tickshelf.plans.settings import MAX_FILE_ROWS
from tickshelf.tables.catalog import CatalogTable, TableError

ENTRY = "entry_no"

# AppendOnlyTable partition key = write number * multiplier + count of preceding writes replaced.
_KEY_MULTIPLIER = 10**9
_COMPACTION_THRESHOLD = 8


def save_report(name: str, df: DataFrame, file_format: str = "parquet") -> CatalogTable:
    """Save a DataFrame as the report table ``name``, overwriting any previous run's output."""
    report = CatalogTable(df.sparkSession, name, f"{file_format} report")
    if not report.exists():
        report.create(df.schema, file_format=file_format)
    report.insert(df, overwrite=True)
    return report


class AppendOnlyTable:
    """An append-only table with automatic file compaction.

    Each write atomically adds one partition, whose key encodes the write number and how many
    preceding writes it replaces. Compaction is therefore just another write, and hides the
    superseded partitions from readers even before they are dropped.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType) -> None:
        self.storage = CatalogTable(spark, name, "ledger", ENTRY)
        self.schema = schema

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> AppendOnlyTable:
        """Open an existing table using its stored schema."""
        return cls(spark, name, spark.table(name).drop(ENTRY).schema)

    def read(self) -> DataFrame:
        """Read the current rows. After a later compaction, the result fails rather than omit rows."""
        if not self.storage.exists():
            return _empty_df(self.storage.spark, self.schema)
        active_keys = _active_keys(self.storage.partitions())
        df = self.storage.read_partitions(active_keys)
        if not {*active_keys} <= {*self.storage.partitions()}:
            raise TableError(
                f"{self.storage.name} was compacted during the read. Try again."
            )
        return df.drop(ENTRY)

    def append(self, df: DataFrame) -> None:
        """Append rows as is, and compact once the partition count reaches the threshold."""
        if not self.storage.exists():
            self.storage.create(
                StructType([*self.schema, StructField(ENTRY, LongType())])
            )
        self._write(df, replaced=[])
        if len(self.storage.partitions()) >= _COMPACTION_THRESHOLD:
            self.compact()

    def compact(self, keep: Column | None = None) -> None:
        """Compact the table's files, retaining only the rows that match ``keep`` if it is given."""
        active_keys = self._drop_replaced() if self.storage.exists() else []
        if len(active_keys) > 1 or (active_keys and keep is not None):
            df = self.storage.read_partitions(active_keys).filter(
                lit(True) if keep is None else keep
            )
            num_files = 1 + df.count() // MAX_FILE_ROWS.get(self.storage.spark)
            self._write(df.repartition(num_files), replaced=active_keys)

    def _write(self, df: DataFrame, replaced: list[int]) -> None:
        write_no = max(self._drop_replaced(), default=-1) // _KEY_MULTIPLIER + 1
        key = (
            write_no * _KEY_MULTIPLIER
            + write_no
            - min(map(_first_write_number, replaced), default=write_no)
        )
        self.storage.insert(df.withColumn(ENTRY, lit(key)), overwrite=True)
        self.storage.drop_partitions(replaced)

    def _drop_replaced(self) -> list[int]:
        """Drop partitions left over from an interrupted compaction, and return the active keys."""
        all_keys = self.storage.partitions()
        active_keys = _active_keys(all_keys)
        self.storage.drop_partitions({*all_keys} - {*active_keys})
        return active_keys


class DeduplicatedTable(AppendOnlyTable):
    """An append-only table deduplicated on an increasing ID and optional extra key columns."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        id_column: str,
        *extra_keys: str,
    ) -> None:
        super().__init__(spark, name, schema)
        self.id_column = id_column
        self._identity = [id_column, *extra_keys]

    def add(self, df: DataFrame, id_range: tuple[int, int] | None = None) -> None:
        """Append rows that are not already stored, using null-safe equality on the extra keys.

        Only stored rows within the batch's ID range are compared. The range is computed from the
        batch unless the caller passes ``id_range``.
        """
        id_column = self.id_column
        dedup_key = struct(*self._identity)
        min_id, max_id = id_range or df.agg(F.min(id_column), F.max(id_column)).first()
        if min_id is None:
            return
        existing_df = self.read().filter(col(id_column).between(min_id, max_id))
        existing_keys_df = existing_df.select(dedup_key.alias("_known"))
        deduped_df = df.dropDuplicates(self._identity)
        self.append(
            deduped_df.join(existing_keys_df, dedup_key == col("_known"), "left_anti")
        )


class EntryLog:
    """A table of numbered entries, each written atomically as its own partition."""

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType | str
    ) -> None:
        self.storage = CatalogTable(spark, name, "entry log", ENTRY)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.storage.exists():
            self.storage.create(
                StructType([*self.schema, StructField(ENTRY, LongType())])
            )

    def entries(self) -> list[int]:
        """Return the entry numbers in ascending order."""
        return self.storage.partitions()

    def put(self, entry_no: int, df: DataFrame) -> None:
        """Write an entry, overwriting any previous attempt with the same number."""
        self.storage.insert(df.withColumn(ENTRY, lit(entry_no)), overwrite=True)

    def append(self, df: DataFrame) -> None:
        """Write the rows under the next entry number."""
        self.put(max(self.entries(), default=-1) + 1, df)

    def read(self) -> DataFrame:
        """Read the current entries. Later entries never appear in the result."""
        last_entry_no = max(self.entries(), default=None)
        return self.storage.read().filter(col(ENTRY) <= lit(last_entry_no)).drop(ENTRY)


def _first_write_number(key: int) -> int:
    return key // _KEY_MULTIPLIER - key % _KEY_MULTIPLIER


def _active_keys(keys: list[int]) -> list[int]:
    """Return the partition keys not superseded by a later write. ``keys`` must be ascending."""
    active_keys: list[int] = []
    for key in reversed(keys):
        if not active_keys or key // _KEY_MULTIPLIER < _first_write_number(
            active_keys[0]
        ):
            active_keys.insert(0, key)
    return active_keys


def _empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns)
