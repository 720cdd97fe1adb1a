"""Retention jobs that limit table size by dropping whole partitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tickshelf.functions.numbers import is_positive
from tickshelf.functions.periods import Period, parse_period
from tickshelf.functions.times import period_start, utc_date
from tickshelf.jobs.market_data import (
    get_or_create_trade_table,
    read_trades_with_partition,
)
from tickshelf.plans.sharing import cached, checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.tables import (
    Layout,
    TimeSeriesTable,
    create_empty_table,
    drop_before,
    drop_periods,
    expire,
    merge,
    recover,
)
from tickshelf.tables.layout import COMMIT, start_of


def expire_old_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    keep_days: int = 60,
) -> DataFrame:
    """Drop monthly partitions that ended at least ``keep_days`` before the latest trade.

    Returns each partition's row count before and after expiration.
    """
    table = get_or_create_trade_table(Workspace.open(spark, database), data_dir)

    def get_row_counts(alias: str) -> DataFrame:
        return table.partition_sizes().select(
            "partition_start", col("row_count").alias(alias)
        )

    counts_before = checkpoint(get_row_counts("rows_before"))
    expire(table, timedelta(days=keep_days))
    return counts_before.join(
        get_row_counts("remaining"), "partition_start", "left"
    ).select(
        "partition_start",
        col("remaining").isNull().alias("dropped"),
        "rows_before",
        zeroifnull("remaining").alias("rows_after"),
    )


def drop_named_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    periods: tuple[str, ...] = (
        "2021",
        "2022-11",
        "2022-11-28",
        "2023-01-01",
        "2023-02-13T15",
    ),
) -> DataFrame:
    """Drop the daily partitions contained in ``periods`` and return the remaining trades."""
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(
        workspace, data_dir, Layout(unit="day"), "trades_by_day"
    )
    drop_periods(table, periods)
    return read_trades_with_partition(table)


def downsample_then_expire(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    keep_from: str = "2023-02",
) -> DataFrame:
    """Replace old months with daily summaries, then aggregate both tables by day and symbol.

    The metrics match those computed from the full raw table.
    """
    workspace = Workspace.open(spark, database)
    trades = get_or_create_trade_table(workspace, data_dir)
    summary_table = roll_up(trades, workspace.name("trade_summaries"), keep_from)

    summary_df = summary_table.read().withColumn("source", lit("summary"))
    recent_df = _aggregate_daily(trades.read(with_origin=True)).withColumn(
        "source", lit("raw")
    )
    return (
        summary_df.unionByName(recent_df)
        .groupBy(utc_date("day_start").alias("trade_date"), "symbol", "source")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
    )


def roll_up(
    trades: TimeSeriesTable, summary_name: str, keep_from: str
) -> TimeSeriesTable:
    """Aggregate the partitions that end by ``keep_from`` into a summary table, then drop them.

    Trades are aggregated per commit, and each summary is keyed by its day and first sequence
    number. This makes the rollup idempotent: a rerun after an interruption produces the same rows,
    which the merge skips, while late trades for an expired month add to its existing summaries.
    """
    cutoff = start_of(trades.layout.key_of(parse_period(keep_from).start))
    oldest_start = min(map(start_of, recover(trades).partitions), default=cutoff)
    daily_df = _aggregate_daily(
        trades.read(Period(oldest_start, cutoff), with_origin=True)
    )
    layout = Layout(time_column="day_start", sequence_column="first_seq")
    summary_table = create_empty_table(
        trades.spark, summary_name, daily_df.schema, layout
    )
    with cached(daily_df) as cached_df:
        merge(summary_table, cached_df)
    drop_before(trades, cutoff)
    return summary_table


def _aggregate_daily(trades: DataFrame) -> DataFrame:
    valid_price = when(is_positive("price"), col("price"))
    return (
        trades.groupBy(period_start("ts", "day").alias("day_start"), "symbol", COMMIT)
        .agg(
            F.min("seq").alias("first_seq"),
            count("*").alias("trade_count"),
            F.sum(when(is_positive("amount"), col("amount"))).alias("volume"),
            F.min(valid_price).alias("low_price"),
            F.max(valid_price).alias("high_price"),
        )
        .drop(COMMIT)
    )
