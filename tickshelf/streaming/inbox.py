"""A landing directory used as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickshelf.sources.datasets import file_stream_reader
from tickshelf.tables.side_tables import EntryLog


class Inbox:
    """Stores a feed's numbered deliveries. The files of each delivery appear atomically."""

    def __init__(self, spark: SparkSession, name: str, schema: str) -> None:
        self._spark = spark
        self._deliveries = EntryLog(spark, name, schema)
        self.schema = self._deliveries.schema

    def deliver(self, df: DataFrame, number: int | None = None) -> None:
        """Write ``df`` as the next delivery, or as delivery ``number`` unless it already exists."""
        if number is None:
            self._deliveries.append(df)
        elif number not in self._deliveries.entries():
            self._deliveries.put(number, df)

    def stream(self, files_per_commit: int | None = None) -> DataFrame:
        """Read the deliveries as a stream with the declared schema, oldest first."""
        # Skip partition discovery: directory names hold delivery numbers, not feed columns.
        reader = file_stream_reader(self._spark, self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_commit is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_commit)
        return reader.parquet(self._deliveries.storage.location())
