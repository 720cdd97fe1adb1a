"""Statistical models of price returns and intraday trading activity by symbol."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    exp,
    lag,
    lit,
    map_from_entries,
    max_by,
    regr_intercept,
    regr_slope,
    struct,
    transform,
    zeroifnull,
)

from tickshelf.functions.numbers import floor_div, log_ratio
from tickshelf.functions.times import DAY, HOUR, epoch_micros, utc_hour
from tickshelf.jobs.market_data import filter_with_symbol_and_time, filter_priced_trades
from tickshelf.operators.bars import last_in_time
from tickshelf.operators.clustering import k_means
from tickshelf.operators.correlation import correlation_matrix
from tickshelf.sources.datasets import read_dataset

_HOURS_PER_DAY = 24


def symbol_return_correlation(
    spark: SparkSession, data_dir: str, *, min_common_days: int = 10
) -> DataFrame:
    """Compute pairwise symbol correlations of log returns between consecutive days' closes."""
    returns = _compute_log_returns(read_dataset(spark, data_dir, "trades"), DAY).filter(
        "steps_apart = 1"
    )
    matrix = correlation_matrix(
        returns, "symbol", "step", "log_return", min_common_days
    )
    return matrix.toDF("symbol_a", "symbol_b", "common_days", "correlation")


def learn_price_model(
    spark: SparkSession, data_dir: str, *, min_pairs: int = 10
) -> DataFrame:
    """Fit an AR(1) model to each symbol's hourly log returns, and predict its next hourly close."""
    returns = _compute_log_returns(read_dataset(spark, data_dir, "trades"), HOUR)
    lagged_return = lag("log_return").over(Window.partitionBy("symbol").orderBy("step"))
    next_return = col("intercept") + col("slope") * col("last_return")
    return (
        returns.withColumn("earlier", lagged_return)
        .filter(col("earlier").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("pair_count"),
            regr_intercept("log_return", "earlier").alias("intercept"),
            regr_slope("log_return", "earlier").alias("slope"),
            max_by("close", "step").alias("last_close"),
            max_by("log_return", "step").alias("last_return"),
            (F.min("earlier") < F.max("earlier")).alias("varies"),
        )
        .filter(col("varies") & (col("pair_count") >= min_pairs))
        .withColumn("next_close", col("last_close") * exp(next_return))
        .drop("last_return", "varies")
    )


def cluster_symbol_activity(
    spark: SparkSession, data_dir: str, *, clusters: int = 3, min_trades: int = 20
) -> DataFrame:
    """Cluster symbols with k-means on the distribution of their trades by hour of day."""
    hourly_counts = (
        filter_with_symbol_and_time(read_dataset(spark, data_dir, "trades"))
        .groupBy("symbol", utc_hour("ts").alias("hour"))
        .count()
    )
    count_vector = transform(
        lit(list(range(_HOURS_PER_DAY))), lambda hour: zeroifnull(col("by_hour")[hour])
    )
    profiles = (
        hourly_counts.groupBy("symbol")
        .agg(
            F.sum("count").alias("trade_count"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("trade_count") >= min_trades)
        .withColumn("counts", count_vector)
        .select(
            "symbol",
            "trade_count",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("trade_count")).alias(
                "profile"
            ),
        )
    )
    return k_means(profiles, "profile", clusters).drop("profile")


def _compute_log_returns(trades: DataFrame, interval_micros: int) -> DataFrame:
    """Compute each symbol's ``close`` per non-empty time bucket, and the close-to-close log return.

    The window runs over one row per bucket, so its size is bounded by the number of buckets.
    """
    time_bucket = floor_div(epoch_micros("ts"), interval_micros).alias("step")
    closes = (
        filter_priced_trades(trades)
        .groupBy(time_bucket, "symbol")
        .agg(last_in_time("price").alias("close"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("step")
    return closes.withColumns(
        {
            "log_return": log_ratio("close", lag("close").over(symbol_window)),
            "steps_apart": col("step") - lag("step").over(symbol_window),
        }
    )
