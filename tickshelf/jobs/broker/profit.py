"""Profit and loss, in exact decimal arithmetic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when, zeroifnull

from tickshelf.functions.numbers import clamp
from tickshelf.functions.times import utc_date
from tickshelf.jobs.market_data import filter_pnl_trades
from tickshelf.operators.bars import last_in_time
from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.sources.datasets import read_dataset

# Spark reduces the scale when a result's precision could exceed 38 digits. These types keep every
# product of a position and a price, and every sum of two monetary amounts, within that limit.
_QUANTITY_TYPE = "decimal(14, 4)"
_POSITION_TYPE = "decimal(23, 4)"
_MONEY_TYPE = "decimal(37, 8)"


def daily_broker_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the broker's end-of-day position and P&L per symbol, marked to the closing price.

    The broker is the counterparty to every trade. Trades are aggregated by day first, so the
    running totals process only one row per symbol and day.
    """
    trades = _to_decimal_trades(read_dataset(spark, data_dir, "trades"))
    position_change = when(col("direction") > 0, -col("amount")).otherwise(
        col("amount")
    )
    daily_totals = trades.groupBy(utc_date("ts").alias("trade_date"), "symbol").agg(
        count("*").alias("trade_count"),
        F.sum(position_change).alias("taken"),
        F.sum(-position_change * col("price")).alias("cash_flow"),
        last_in_time("price").alias("close_price"),
    )

    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    position = F.sum("taken").over(symbol_window).cast(_POSITION_TYPE)
    cash = F.sum("cash_flow").over(symbol_window).cast(_MONEY_TYPE)
    total_pnl = (cash + (position * col("close_price")).cast(_MONEY_TYPE)).cast(
        _MONEY_TYPE
    )
    return daily_totals.withColumns(
        {"end_position": position, "total_pnl": total_pnl}
    ).select(
        "symbol",
        "trade_date",
        "trade_count",
        col("end_position").cast("decimal(28, 4)"),
        col("close_price").cast("decimal(18, 4)"),
        col("total_pnl").cast("decimal(38, 8)"),
        (col("total_pnl") - lag("total_pnl", 1, 0).over(symbol_window)).alias(
            "day_pnl"
        ),
    )


def account_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's realized P&L and open position per symbol, using FIFO matching.

    Buys and sells need not be paired explicitly: the matched units are the earliest ones on each
    side. The trades of each position are ordered with all sells before all buys, and a running
    balance gives the quantity still unmatched on the opposite side at each trade.
    """
    position_keys = ["account_id", "symbol"]
    is_buy = col("direction") > 0
    amount = col("amount")
    signed_amount = when(is_buy, amount).otherwise(-amount)
    trades = _to_decimal_trades(read_dataset(spark, data_dir, "trades")).dropna(
        subset="account_id"
    )
    aggregates = {
        "balance": RunningAggregate("sum", signed_amount, "before"),
        "bought": RunningAggregate("sum", when(is_buy, amount), "all"),
    }

    balance, bought = (zeroifnull(name).cast(_POSITION_TYPE) for name in aggregates)
    unmatched = when(is_buy, -balance).otherwise(bought + balance)
    matched = col("matched")
    return (
        with_running_aggregates(
            trades, position_keys, ["direction", "ts", "seq"], aggregates
        )
        .withColumn("matched", clamp(unmatched, 0, amount).cast(_QUANTITY_TYPE))
        .groupBy(*position_keys)
        .agg(
            zeroifnull(F.sum(when(is_buy, matched))).alias("matched_amount"),
            F.sum(when(is_buy, -matched).otherwise(matched) * col("price")).alias(
                "proceeds"
            ),
            F.sum(signed_amount).alias("open_amount"),
        )
        .select(
            *position_keys,
            col("matched_amount").cast("decimal(28, 4)"),
            col("proceeds").cast("decimal(38, 8)").alias("realized_pnl"),
            col("open_amount").cast("decimal(28, 4)"),
        )
    )


def _to_decimal_trades(trades: DataFrame) -> DataFrame:
    """Return valid buys (direction 1) and sells (-1), rounded half up to four decimal places."""
    return filter_pnl_trades(trades).select(
        "seq",
        "ts",
        "symbol",
        "account_id",
        when(col("side") == "buy", 1).otherwise(-1).alias("direction"),
        col("price").cast(_QUANTITY_TYPE),
        col("amount").cast(_QUANTITY_TYPE),
    )
