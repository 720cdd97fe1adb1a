"""Detection of sensors that report conflicting values for the same timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.sources.datasets import read_dataset

READING_KEYS = ["measured_at", "sensor"]
VALUE_COLUMNS = ["temperature", "humidity"]


def timestamp_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamps at which a sensor reported conflicting (temperature, humidity) pairs."""
    readings = select_keyed_readings(read_dataset(spark, data_dir, "sensor_readings"))
    return find_conflicts(readings.distinct())


def sensor_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive conflicting timestamps into episodes with a recovery time.

    Faulty timestamps are in the same episode exactly when they share the next healthy timestamp.
    """
    readings = select_keyed_readings(read_dataset(spark, data_dir, "sensor_readings"))
    is_faulty = _has_multiple_values("temperature") | _has_multiple_values("humidity")
    fault_flags = readings.groupBy(*READING_KEYS).agg(is_faulty.alias("faulty"))
    healthy_ts = when(~col("faulty"), col("measured_at"))
    aggregates = {"recovered_at": RunningAggregate("min", healthy_ts, "after")}
    return (
        with_running_aggregates(
            fault_flags, ["sensor"], ["measured_at"], aggregates, sized_like=readings
        )
        .filter("faulty")
        .groupBy("sensor", "recovered_at")
        .agg(
            F.min("measured_at").alias("started_at"),
            F.max("measured_at").alias("ended_at"),
            count("*").alias("faulty_times"),
        )
        .select("sensor", "started_at", "ended_at", "faulty_times", "recovered_at")
    )


def select_keyed_readings(readings: DataFrame) -> DataFrame:
    """Select ``seq`` and the key and value columns, dropping readings with a null key."""
    has_keys = col("sensor").isNotNull() & col("measured_at").isNotNull()
    return readings.filter(has_keys).select("seq", *READING_KEYS, *VALUE_COLUMNS)


def find_conflicts(readings: DataFrame) -> DataFrame:
    """Return the (sensor, timestamp) keys with multiple variants. Input must be deduplicated.

    A variant is a distinct (temperature, humidity) pair. Null equals null, NaN equals NaN, and
    0.0 equals -0.0.
    """
    variants = readings.groupBy(*READING_KEYS, *VALUE_COLUMNS).agg(
        count("*").alias("readings"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    return (
        variants.groupBy("sensor", "measured_at")
        .agg(
            F.sum("readings").alias("reading_count"),
            count("*").alias("variant_count"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
        )
        .filter(col("variant_count") > 1)
    )


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that checks for multiple distinct values, counting null as a value."""
    is_partially_null = count(column).between(1, count("*") - 1)
    return is_partially_null | ~F.min(column).eqNullSafe(F.max(column))
