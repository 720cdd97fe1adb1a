"""Approximate aggregates using mergeable sketches, whose size does not grow with trade count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from tickshelf.functions.numbers import is_finite
from tickshelf.functions.times import period_start, explode_periods
from tickshelf.jobs.market_data import filter_with_symbol_and_time
from tickshelf.sources.datasets import read_dataset

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_PRICE_ACCURACY = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile price per symbol and month."""
    quantiles = percentile_approx("price", [0.5, 0.95, 0.99], _PRICE_ACCURACY)
    return (
        filter_with_symbol_and_time(read_dataset(spark, data_dir, "trades"))
        .filter(is_finite("price"))
        .groupBy("symbol", period_start("ts", "month").alias("month_start"))
        .agg(
            count("*").alias("trade_count"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
            quantiles[2].alias("p99"),
        )
    )


def approx_partition_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and accounts per day, month and year.

    Daily HyperLogLog (HLL) sketches are built once, then merged into months and years.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _REGISTER_BITS).alias(column)

    daily_sketches = (
        read_dataset(spark, data_dir, "trades")
        .filter(col("ts").isNotNull())
        .groupBy(period_start("ts", "day").alias("day"))
        .agg(
            count("*").alias("rows"),
            build_hll_sketch("symbol"),
            build_hll_sketch("account_id"),
        )
    )
    periods = explode_periods("day", ["day", "month", "year"]).alias(
        "unit", "partition_start"
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("unit", "partition_start")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("symbol")).alias("symbol_count"),
            hll_sketch_estimate(hll_union_agg("account_id")).alias("account_count"),
        )
    )
