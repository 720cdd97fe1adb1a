"""Downsampling trades to OHLCV price bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, try_divide

from tickshelf.functions.times import period_start


def first_in_time(column: str) -> Column:
    """Return an aggregate for the group's first value, ordered by ``ts``, then ``seq``."""
    return min_by(column, struct("ts", "seq"))


def last_in_time(column: str) -> Column:
    """Return an aggregate for the group's last value, ordered by ``ts``, then ``seq``."""
    return max_by(column, struct("ts", "seq"))


def price_bars(trades: DataFrame, unit: str) -> DataFrame:
    """Aggregate trades into one OHLCV bar per symbol and non-empty period.

    Each bar contains ``bar_start``, the open, high, low and close prices, ``trade_count``,
    ``volume``, the volume-weighted price ``vwap`` and the highest sequence number ``last_seq``.
    """
    return trades.groupBy("symbol", period_start("ts", unit).alias("bar_start")).agg(
        first_in_time("price").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last_in_time("price").alias("close_price"),
        count("*").alias("trade_count"),
        F.sum("amount").alias("volume"),
        try_divide(F.sum(col("price") * col("amount")), F.sum("amount")).alias("vwap"),
        F.max("seq").alias("last_seq"),
    )
