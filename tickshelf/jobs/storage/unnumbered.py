"""A minimal trade table with no primary key or sequence number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tickshelf.functions.periods import between
from tickshelf.functions.times import time_literal
from tickshelf.jobs.deliveries import deliveries
from tickshelf.jobs.market_data import (
    REPORT_AMOUNT_ABOVE,
    REPORT_END,
    REPORT_PRICE_ABOVE,
    REPORT_START,
    REPORT_SYMBOL,
    exceeds_trade_thresholds,
)
from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.tables import Layout, create_table, insert

UNSEQUENCED_LAYOUT = Layout(
    time_column="timestamp", sequence_column=None, index_column="symbol"
)


def unnumbered_trade_table(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Load a table of only symbol, price, amount and timestamp, with one commit per feed batch.

    Duplicate rows are preserved. Returns the table with ``scan_rank``, on which rows with the same
    timestamp and commit tie, and ``hit``, which flags matches for the standard notable-trades report.
    """

    def select_trade_columns(trades: DataFrame) -> DataFrame:
        return trades.select("symbol", "price", "amount", col("ts").alias("timestamp"))

    workspace = Workspace.open(spark, database)
    history = select_trade_columns(read_dataset(spark, data_dir, "trades"))
    table = create_table(
        workspace.name("plain_trades"), history, UNSEQUENCED_LAYOUT, if_absent=True
    )
    for batch_no, batch_df in deliveries(read_dataset(spark, data_dir, "trade_feed")):
        insert(table, select_trade_columns(batch_df), delivery=batch_no)

    stored_df = table.read(with_origin=True)
    sort_key_counts = stored_df.groupBy(*UNSEQUENCED_LAYOUT.order).count()
    aggregates = {"earlier_rows": RunningAggregate("sum", "count", "before")}
    ranks = checkpoint(
        with_running_aggregates(
            sort_key_counts,
            [],
            UNSEQUENCED_LAYOUT.order,
            aggregates,
            sized_like=stored_df,
        )
    )

    period = between(REPORT_START, REPORT_END)
    timestamp = col("timestamp")
    in_period = (timestamp >= time_literal(period.start)) & (
        timestamp < time_literal(period.end)
    )
    is_match = in_period & exceeds_trade_thresholds(
        REPORT_PRICE_ABOVE, REPORT_AMOUNT_ABOVE
    )
    return lookup_join(stored_df, ranks, UNSEQUENCED_LAYOUT.order).select(
        *table.schema.names,
        (zeroifnull("earlier_rows") + 1).alias("scan_rank"),
        (is_match & (col("symbol") == REPORT_SYMBOL)).eqNullSafe(True).alias("hit"),
    )
