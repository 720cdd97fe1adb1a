"""Session settings for performance tuning. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Maximum estimated size of a broadcast lookup table, in bytes.
MAX_BROADCAST_BYTES = Setting("spark.tickshelf.maxBroadcastBytes", 64 * 1024 * 1024)

# Minimum number of rows per slice when splitting a series.
MIN_SLICE_ROWS = Setting("spark.tickshelf.minSliceRows", 20_000)

# Maximum number of rows per data file.
MAX_FILE_ROWS = Setting("spark.tickshelf.maxFileRows", 20_000_000)

# Maximum input bytes per micro-batch. A file above the limit gets a batch of its own.
MAX_BATCH_BYTES = Setting("spark.tickshelf.maxBatchBytes", 16 * 1024**3)
