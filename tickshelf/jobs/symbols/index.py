"""Trade lookups that use the symbol index for partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from tickshelf.functions.periods import parse_period
from tickshelf.jobs.market_data import (
    MONTHLY_INDEXED_LAYOUT,
    TRADE_COLUMNS,
    read_feed_trades,
    get_or_create_trade_table,
)
from tickshelf.plans.workspace import Workspace
from tickshelf.tables import drop_before, merge


def symbol_index_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    keep_from: str = "2022-12",
) -> DataFrame:
    """Merge the feed into an indexed table, expire old partitions, and return the stored index."""
    cutoff = parse_period(keep_from).start
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir, MONTHLY_INDEXED_LAYOUT)
    merge(table, read_feed_trades(workspace, data_dir))
    drop_before(table, cutoff)
    return table.index_entries()


def symbol_index_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    symbols: tuple[str, ...] = ("KIVORA", "UNLISTED"),
) -> DataFrame:
    """Merge the feed, then read all trades for ``symbols`` from the partitions that contain them."""
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir, MONTHLY_INDEXED_LAYOUT)
    merge(table, read_feed_trades(workspace, data_dir))
    return table.read(symbols=symbols, with_origin=True).select(
        *TRADE_COLUMNS, "partition_start"
    )
