"""End-to-end trade reports: load raw trades, filter them, and format the matches as text."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickshelf.functions.periods import between
from tickshelf.functions.rendering import (
    format_client_timestamp,
    iso_text,
    format_trade_line,
)
from tickshelf.jobs.market_data import (
    MONTHLY_INDEXED_LAYOUT,
    REPORT_AMOUNT_ABOVE,
    REPORT_END,
    REPORT_PRICE_ABOVE,
    REPORT_START,
    REPORT_SYMBOL,
    TRADE_COLUMNS,
    exceeds_trade_thresholds,
    get_or_create_trade_table,
)
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.sources.text_export import export_lines
from tickshelf.tables.sql import create_table_as, query_table

RECEIVED_TRADES_SQL = "SELECT * FROM {received}"

FILTERED_TRADES_SQL = """
SELECT seq, symbol, price, amount, ts
FROM IDENTIFIER(:table)
WHERE symbol = :symbol
  AND price > :price_above AND NOT isnan(price)
  AND amount > :amount_above AND NOT isnan(amount)
  AND ts >= CAST(:start AS TIMESTAMP_NTZ) AND ts < CAST(:end AS TIMESTAMP_NTZ)
"""

log = logging.getLogger(__name__)


def trades_store_filter_report(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    table: str = "trades",
    symbol: str = REPORT_SYMBOL,
    price_above: float = REPORT_PRICE_ABOVE,
    amount_above: float = REPORT_AMOUNT_ABOVE,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """Store trades by month, and report those matching the symbol, thresholds and time range.

    An existing table is reused. The query reads only the days in the range that the index lists
    for the symbol. Each matching trade is returned with a formatted ``line``, and the lines are
    exported as ``<table>_report``.
    """
    period = between(start, end)
    workspace = Workspace.open(spark, database)
    trade_table = get_or_create_trade_table(
        workspace, data_dir, MONTHLY_INDEXED_LAYOUT, table
    )
    matches = checkpoint(
        trade_table.read(period, symbols=[symbol])
        .filter(exceeds_trade_thresholds(price_above, amount_above))
        .select(*TRADE_COLUMNS, format_trade_line(iso_text("ts")).alias("line"))
    )
    export_lines(
        workspace.name(f"{table}_report"),
        matches,
        trade_table.layout.order,
        col("line"),
    )
    return matches


def sql_client_report(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    table: str = "client_trades",
    symbol: str = REPORT_SYMBOL,
    price_above: float = REPORT_PRICE_ABOVE,
    amount_above: float = REPORT_AMOUNT_ABOVE,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """Create and query a trade table using SQL, and format the results as a SQL client would.

    Each line shows the timestamp twice: truncated to milliseconds and at full precision. The
    query's elapsed time is logged.
    """
    period = between(start, end)
    workspace = Workspace.open(spark, database)
    trade_table = create_table_as(
        spark,
        workspace.name(table),
        RECEIVED_TRADES_SQL,
        MONTHLY_INDEXED_LAYOUT,
        if_absent=True,
        received=read_dataset(spark, data_dir, "trades"),
    )

    query_start = time.perf_counter()
    query_params = {
        "table": table,
        "symbol": symbol,
        "price_above": price_above,
        "amount_above": amount_above,
        "start": period.start.isoformat(),
        "end": period.end.isoformat(),
    }
    matches = checkpoint(query_table(trade_table, FILTERED_TRADES_SQL, query_params))
    log.info(
        "The query on %s took %.0f ms",
        trade_table.name,
        1_000 * (time.perf_counter() - query_start),
    )
    return matches.select(
        "seq", format_trade_line(format_client_timestamp("ts")).alias("line")
    )


def export_trade_lines(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Export trades with a non-null timestamp as text lines, oldest first, and read them back."""
    trades = read_dataset(spark, data_dir, "trades").filter(col("ts").isNotNull())
    export_name = Workspace.open(spark, database).name("trade_lines")
    return export_lines(
        export_name, trades, ["ts", "seq"], format_trade_line(iso_text("ts"))
    ).read()
