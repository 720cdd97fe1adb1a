"""End-of-day P&L ledger, with restatement of days affected by late trades and corrections."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tickshelf.functions.times import period_start, utc_date
from tickshelf.jobs.broker.pricing import BPS, RuleBook
from tickshelf.jobs.market_data import (
    MONTHLY_INDEXED_LAYOUT,
    filter_pnl_trades,
    read_feed_trades,
    get_or_create_trade_table,
    with_tier,
)
from tickshelf.jobs.storage.changes import correct_trades
from tickshelf.operators.bars import last_in_time
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.tables import (
    Layout,
    TimeSeriesTable,
    append,
    compact,
    create_table,
    recover,
    table_exists,
)
from tickshelf.tables.commits import commit
from tickshelf.tables.layout import COMMIT
from tickshelf.tables.state import Changes

_LEDGER_LAYOUT = Layout(time_column="day_start", sequence_column=None)
_LEDGER_KEYS = ["day_start", "venue_id", "tier"]
_FIRST_REPORTED_COLUMNS = {"first_count": "trade_count", "first_pnl": "pnl"}

log = logging.getLogger(__name__)


def restate_closed_days(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Record P&L by day, venue and tier, then restate it after applying the feed and corrections.

    ``first_count`` and ``first_pnl`` are the figures first reported from the trade history alone;
    ``trade_count`` and ``pnl`` are the current ones. Only days whose trades changed are recomputed
    and rewritten. Every stage is idempotent, so an interrupted job can simply be rerun.
    """
    workspace = Workspace.open(spark, database)
    accounts = read_dataset(spark, data_dir, "accounts")
    rules = RuleBook(read_dataset(spark, data_dir, "pricing_rules"))
    trades = get_or_create_trade_table(
        workspace, data_dir, MONTHLY_INDEXED_LAYOUT, "booked_trades"
    )
    if not table_exists(spark, ledger_name := workspace.name("daily_books")):
        first_report = compute_daily_pnl(trades.read(), accounts, rules)
        first_reported_cols = {
            first: col(current) for first, current in _FIRST_REPORTED_COLUMNS.items()
        }
        create_table(
            ledger_name, first_report.withColumns(first_reported_cols), _LEDGER_LAYOUT
        )
    ledger = TimeSeriesTable.open(spark, ledger_name)

    append(trades, read_feed_trades(workspace, data_dir))
    correct_trades(
        trades, read_dataset(spark, data_dir, "trade_corrections"), recount=False
    )
    compact(trades)
    _restate_stale_days(ledger, trades, accounts, rules)
    trade_date = utc_date("day_start").alias("trade_date")
    return ledger.read().select(
        trade_date,
        "venue_id",
        "tier",
        *_FIRST_REPORTED_COLUMNS,
        *_FIRST_REPORTED_COLUMNS.values(),
    )


def compute_daily_pnl(
    trades: DataFrame, accounts: DataFrame, rules: RuleBook
) -> DataFrame:
    """Compute ``trade_count`` and ``pnl`` for complete days, by venue and client tier.

    The broker earns its markup on every trade and takes the opposite position, which is marked to
    the symbol's closing price for the day.
    """
    pnl_trades = filter_pnl_trades(trades).select(
        period_start("ts", "day").alias("day_start"),
        *("seq", "ts", "symbol", "side", "price", "amount", "account_id", "venue_id"),
    )
    closes = pnl_trades.groupBy("day_start", "symbol").agg(
        last_in_time("price").alias("close")
    )
    trades_with_close = lookup_join(
        pnl_trades, checkpoint(closes), ["day_start", "symbol"]
    )
    price, close = col("price"), col("close")
    mark_to_market = when(col("side") == "buy", price - close).otherwise(close - price)
    trade_pnl = col("amount") * (
        price * zeroifnull("markup_bps") / BPS + mark_to_market
    )
    return checkpoint(
        rules.apply(with_tier(trades_with_close, accounts))
        .groupBy(*_LEDGER_KEYS)
        .agg(count("*").alias("trade_count"), F.sum(trade_pnl).alias("pnl"))
    )


def _restate_stale_days(
    ledger: TimeSeriesTable,
    trades: TimeSeriesTable,
    accounts: DataFrame,
    rules: RuleBook,
) -> None:
    """Overwrite the days that the trade index shows have changed since the last ledger update."""
    trades_snapshot = recover(trades)
    ledger_snapshot = recover(ledger)
    is_newer = col(COMMIT) > (ledger_snapshot.state.last_delivery or 0)
    stale_days = trades.index.segments_where(
        trades_snapshot, is_newer, trades_snapshot.segments
    )
    log.info("Restating %d of %d days", len(stale_days), len(trades_snapshot.segments))
    if not stale_days:
        return
    restated = (
        compute_daily_pnl(trades_snapshot.rows_in(stale_days), accounts, rules)
        .unionByName(
            ledger_snapshot.rows_in(stale_days).select(
                *_LEDGER_KEYS, *_FIRST_REPORTED_COLUMNS
            ),
            allowMissingColumns=True,
        )
        .groupBy(*_LEDGER_KEYS)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (
                    *_FIRST_REPORTED_COLUMNS,
                    *_FIRST_REPORTED_COLUMNS.values(),
                )
            )
        )
    )
    added = _LEDGER_LAYOUT.with_keys(restated)
    commit(
        ledger,
        ledger_snapshot.state,
        Changes(replaced=stale_days),
        added=added,
        delivery=trades_snapshot.state.commit,
    )
