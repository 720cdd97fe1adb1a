"""Gap detection and gap filling for sensor time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from tickshelf.functions.numbers import is_finite
from tickshelf.functions.times import HOUR, MINUTE
from tickshelf.jobs.sensors.faults import READING_KEYS, select_keyed_readings
from tickshelf.operators.gaps import fill_grid, find_gaps
from tickshelf.sources.datasets import read_dataset


def sensor_outages(
    spark: SparkSession, data_dir: str, *, longer_than_minutes: int = 60
) -> DataFrame:
    """Find the intervals in which a sensor reported no readings, including ongoing outages."""
    readings = select_keyed_readings(read_dataset(spark, data_dir, "sensor_readings"))
    return find_gaps(readings, ["sensor"], "measured_at", longer_than_minutes * MINUTE)


def sensor_hourly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperatures to an hourly grid and fill gaps using two methods.

    Finite readings are deduplicated by sensor and timestamp, keeping the last to arrive.
    """
    readings = (
        select_keyed_readings(read_dataset(spark, data_dir, "sensor_readings"))
        .filter(is_finite("temperature"))
        .groupBy(*READING_KEYS)
        .agg(max_by("temperature", "seq").alias("temperature"))
    )
    return fill_grid(
        readings, ["sensor"], "measured_at", "temperature", HOUR
    ).withColumnsRenamed(
        {
            "step_start": "hour_start",
            "row_count": "reading_count",
            "mean": "mean_temperature",
        }
    )
