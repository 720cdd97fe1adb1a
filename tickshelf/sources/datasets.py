"""Readers for the Parquet input datasets, and the required schemas of their streaming feeds."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickshelf.plans.settings import MAX_BATCH_BYTES

FEED_SCHEMAS = {
    "trade_feed": (
        "seq BIGINT, symbol STRING, price DOUBLE, amount DOUBLE, ts TIMESTAMP_NTZ, side STRING, "
        "account_id BIGINT, venue_id BIGINT, settle_date STRING, memo STRING, batch_no INT"
    ),
    "trade_corrections": (
        "correction_id BIGINT, trade_seq BIGINT, new_price DOUBLE, new_amount DOUBLE"
    ),
    "quotes": (
        "seq BIGINT, symbol STRING, venue_id BIGINT, bid DOUBLE, ask DOUBLE, ts TIMESTAMP_NTZ"
    ),
    "sensor_readings": (
        "seq BIGINT, sensor STRING, temperature DOUBLE, humidity DOUBLE, "
        "measured_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "venue_messages": "msg_id BIGINT, venue_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a feed's existing and new files in place, using its declared schema.

    The feed may be a single file, a directory or a partitioned directory.
    """
    schema = StructType.fromDDL(FEED_SCHEMAS[name])
    reader = file_stream_reader(spark, schema).options(
        basePath=data_dir, maxBytesPerTrigger=MAX_BATCH_BYTES.get(spark)
    )
    # The file stream source rejects a single-file path, but accepts a glob matching only that file.
    return reader.parquet(posixpath.join(data_dir, f"{{{name}}}.parquet")).select(
        *schema.names
    )


def file_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a stream reader that processes each file once, oldest first."""
    # By default Spark skips files more than a week older than the latest file it has seen.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")
