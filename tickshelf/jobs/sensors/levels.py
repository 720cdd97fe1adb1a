"""Baseline statistics for sensor temperature and upload delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, percentile_approx

from tickshelf.functions.numbers import is_finite
from tickshelf.functions.times import SECOND, micros_between, period_start
from tickshelf.operators.clipping import clip_outliers
from tickshelf.sources.datasets import read_dataset

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_DELAY_ACCURACY = 2_000


def sensor_clipped_baseline(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute each sensor's baseline temperature and noise by sigma clipping until convergence."""
    readings = (
        read_dataset(spark, data_dir, "sensor_readings")
        .filter(col("sensor").isNotNull() & is_finite("temperature"))
        .select("seq", "sensor", "temperature")
        .distinct()
    )
    clipped_stats = clip_outliers(
        readings, ["sensor"], "temperature", deviations=deviations
    )
    return clipped_stats.withColumnsRenamed(
        {"passes": "rounds", "mean": "baseline", "deviation": "noise"}
    )


def approx_sensor_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and 99th percentile upload delay, to help choose a commit lag."""
    delays = (
        read_dataset(spark, data_dir, "sensor_readings")
        .filter(col("measured_at").isNotNull() & col("received_at").isNotNull())
        .select(
            "seq",
            period_start("measured_at", "hour").alias("hour_start"),
            micros_between("measured_at", "received_at").alias("delay"),
        )
        .distinct()
    )
    quantiles = percentile_approx("delay", [0.5, 0.99], _DELAY_ACCURACY)
    return delays.groupBy("hour_start").agg(
        count("*").alias("reading_count"),
        count_if(col("delay") > 10 * SECOND).alias("over_10s_count"),
        quantiles[0].alias("p50_micros"),
        quantiles[1].alias("p99_micros"),
    )
