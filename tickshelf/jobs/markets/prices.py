"""Per-symbol price analytics: OHLCV bars, moving averages, volatility, latest and top trades."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from tickshelf.functions.numbers import log_ratio
from tickshelf.functions.periods import parse_period
from tickshelf.functions.times import MINUTE, time_literal, utc_date
from tickshelf.jobs.market_data import (
    TRADE_COLUMNS,
    filter_with_symbol_and_time,
    filter_priced_trades,
    filter_trades_with_volume,
)
from tickshelf.operators.bars import price_bars
from tickshelf.operators.latest import last_per_key
from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.operators.smoothing import with_ema
from tickshelf.operators.trailing import with_trailing_aggregates
from tickshelf.sources.datasets import read_dataset

_TIME_ORDER_COLUMNS = ["ts", "seq"]


def hourly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample trades to hourly OHLCV bars with the volume-weighted average price (VWAP)."""
    bars = price_bars(
        filter_trades_with_volume(read_dataset(spark, data_dir, "trades")), "hour"
    )
    return bars.drop("last_seq")


def latest_trade_per_symbol(
    spark: SparkSession, data_dir: str, *, as_of: str = "2023-02"
) -> DataFrame:
    """Return the latest trade per symbol, both overall and at the start of the ``as_of`` period.

    A single pass finds each symbol's last trade on either side of the cutoff, and both snapshots
    are derived from those candidates.
    """
    is_within_cutoff = col("ts") <= time_literal(parse_period(as_of).start)
    trades = filter_with_symbol_and_time(
        read_dataset(spark, data_dir, "trades")
    ).select(*TRADE_COLUMNS)
    candidates = last_per_key(
        trades.withColumn("past", is_within_cutoff),
        ["symbol", "past"],
        _TIME_ORDER_COLUMNS,
    )
    snapshot_labels = when(col("past"), lit(["latest", as_of])).otherwise(
        lit(["latest"])
    )
    snapshot_trades = candidates.select(
        explode(snapshot_labels).alias("snapshot"), *TRADE_COLUMNS
    )
    return last_per_key(snapshot_trades, ["snapshot", "symbol"], _TIME_ORDER_COLUMNS)


def trailing_hour_average(
    spark: SparkSession, data_dir: str, *, minutes: int = 60
) -> DataFrame:
    """Return each trade with its symbol's VWAP and price range over the trailing ``minutes``."""
    trades = filter_trades_with_volume(read_dataset(spark, data_dir, "trades")).select(
        *TRADE_COLUMNS
    )
    aggregates = {
        "trade_count": ("sum", lit(1)),
        "turnover": ("sum", col("price") * col("amount")),
        "volume": ("sum", "amount"),
        "low_price": ("min", "price"),
        "high_price": ("max", "price"),
    }
    vwap = try_divide("turnover", "volume").alias("vwap")
    return with_trailing_aggregates(
        trades, ["symbol"], minutes * MINUTE, aggregates
    ).select(
        "seq", "symbol", "ts", "price", "trade_count", vwap, "low_price", "high_price"
    )


def smoothed_price(
    spark: SparkSession, data_dir: str, *, weight: float = 0.1
) -> DataFrame:
    """Compute the exponential moving average of each symbol's price over its full history."""
    trades = filter_priced_trades(read_dataset(spark, data_dir, "trades")).select(
        "seq", "symbol", "ts", "price"
    )
    return with_ema(
        trades, ["symbol"], _TIME_ORDER_COLUMNS, "price", weight, "smoothed"
    ).drop("price")


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day."""
    trades = filter_priced_trades(read_dataset(spark, data_dir, "trades")).select(
        "symbol", utc_date("ts").alias("trade_date"), *_TIME_ORDER_COLUMNS, "price"
    )
    aggregates = {
        "previous": RunningAggregate("last", "price", "before"),
        "peak": RunningAggregate("max", "price"),
    }
    log_return = log_ratio("price", "previous")
    return (
        with_running_aggregates(
            trades, ["trade_date", "symbol"], _TIME_ORDER_COLUMNS, aggregates
        )
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("previous").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(1 - col("price") / col("peak")).alias("max_drawdown"),
        )
        .filter(col("return_count") > 0)
    )


def largest_trades_per_day(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top trades by notional per symbol and day, with their share of daily turnover.

    Spark also applies the rank limit before the shuffle, so each task emits only its local top N.
    """
    group_keys = ["trade_date", "symbol"]
    trades = filter_trades_with_volume(
        read_dataset(spark, data_dir, "trades")
    ).withColumns(
        {"trade_date": utc_date("ts"), "notional": col("price") * col("amount")}
    )
    daily_turnover = trades.groupBy(*group_keys).agg(
        F.sum("notional").alias("turnover")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("notional"), *_TIME_ORDER_COLUMNS
    )
    day_share = try_divide("notional", "turnover").alias("day_share")
    return (
        trades.withColumn("size_rank", row_number().over(rank_window))
        .filter(col("size_rank") <= count)
        .join(daily_turnover, group_keys)
        .select("symbol", "trade_date", "size_rank", "seq", "notional", day_share)
    )
