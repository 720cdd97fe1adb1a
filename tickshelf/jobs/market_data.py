"""Validity filters and table layouts for trades and quotes, shared across jobs."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickshelf.functions.numbers import is_above, is_positive
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.tables import Layout, TimeSeriesTable, add_index, create_table

TRADE_COLUMNS = ("seq", "symbol", "price", "amount", "ts")

MONTHLY_LAYOUT = Layout(time_column="ts", sequence_column="seq", unit="month")
MONTHLY_INDEXED_LAYOUT = replace(MONTHLY_LAYOUT, index_column="symbol")
# For tables with roughly one row per symbol, which are too small to split into daily segments.
BOARD_LAYOUT = replace(MONTHLY_LAYOUT, segment_unit="month")

# Symbol, thresholds and time range for the standard report on notable trades.
REPORT_SYMBOL = "EURO"
REPORT_PRICE_ABOVE = 49.99
REPORT_AMOUNT_ABOVE = 15.0
REPORT_START, REPORT_END = "2022-12", "2023-02"

# Prices and amounts at or above this limit are treated as invalid.
_PLAUSIBILITY_LIMIT = 1e9


def get_or_create_trade_table(
    workspace: Workspace,
    data_dir: str,
    layout: Layout = MONTHLY_LAYOUT,
    table_name: str = "trades",
) -> TimeSeriesTable:
    """Return the workspace's trade history table, creating it if it does not exist.

    An existing table keeps its rows and partition unit; the layout's index is added if missing.
    """
    trades = read_dataset(workspace.spark, data_dir, "trades")
    table = create_table(workspace.name(table_name), trades, layout, if_absent=True)
    return (
        table if layout.index_column is None else add_index(table, layout.index_column)
    )


def read_feed_trades(workspace: Workspace, data_dir: str) -> DataFrame:
    """Read the trades that arrived after the trade history, with the same columns."""
    return read_dataset(workspace.spark, data_dir, "trade_feed").drop("batch_no")


def read_trades_with_partition(table: TimeSeriesTable) -> DataFrame:
    """Read the core columns of all stored trades, along with each row's source partition."""
    return table.read(with_origin=True).select(*TRADE_COLUMNS, "partition_start")


def exceeds_trade_thresholds(price_above: float, amount_above: float) -> Column:
    """Check whether both price and amount exceed their thresholds. Null and NaN never do."""
    return is_above("price", price_above) & is_above("amount", amount_above)


def filter_pnl_trades(trades: DataFrame) -> DataFrame:
    """Keep the buys and sells eligible for P&L, with a positive, plausible price and amount."""
    is_plausible = is_positive("price", _PLAUSIBILITY_LIMIT) & is_positive(
        "amount", _PLAUSIBILITY_LIMIT
    )
    return filter_with_symbol_and_time(trades).filter(
        col("side").isin("buy", "sell") & is_plausible
    )


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a symbol, a timestamp and a finite, positive price."""
    return filter_with_symbol_and_time(trades).filter(is_positive("price"))


def filter_trades_with_volume(trades: DataFrame) -> DataFrame:
    """Keep priced trades that also have a finite, positive amount."""
    return filter_priced_trades(trades).filter(is_positive("amount"))


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep tradable quotes: those with a symbol, a timestamp and finite ``0 < bid <= ask``."""
    is_valid = is_positive("bid") & is_positive("ask") & (col("bid") <= col("ask"))
    return filter_with_symbol_and_time(quotes).filter(is_valid)


def filter_with_symbol_and_time(df: DataFrame) -> DataFrame:
    """Keep trades or quotes with a non-null symbol and timestamp."""
    return df.filter(col("symbol").isNotNull() & col("ts").isNotNull())


def with_tier(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the ``tier`` of each row's account; null for a missing or unknown account."""
    return lookup_join(df, accounts.select("account_id", "tier"), ["account_id"])
