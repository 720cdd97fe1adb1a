"""Materialized views that are updated on every streaming commit."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickshelf.jobs.market_data import (
    BOARD_LAYOUT,
    TRADE_COLUMNS,
    filter_with_symbol_and_time,
    filter_trades_with_volume,
)
from tickshelf.jobs.sensors.faults import select_keyed_readings, find_conflicts
from tickshelf.operators.bars import price_bars
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import stream_dataset
from tickshelf.streaming.runner import drain, with_incremental_commits
from tickshelf.streaming.sinks import SummarySink
from tickshelf.tables import Layout, create_empty_table, upsert


def stream_minute_bars(
    spark: SparkSession, data_dir: str, *, database: str | None = None, commits: int = 3
) -> DataFrame:
    """Maintain a table of one-minute price bars, updating past bars when late trades arrive."""
    workspace = Workspace.open(spark, database)
    feed = filter_trades_with_volume(
        stream_dataset(spark, data_dir, "trade_feed")
    ).select(*TRADE_COLUMNS)
    build_minute_bars = partial(price_bars, unit="minute")
    trades = create_empty_table(
        spark, workspace.name("bar_trades"), feed.schema, Layout(unit="day")
    )
    bars = create_empty_table(
        spark,
        workspace.name("minute_bars"),
        build_minute_bars(trades.read()).schema,
        Layout(time_column="bar_start", sequence_column="last_seq", unit="day"),
    )
    sink = SummarySink(
        trades, bars, keys=["symbol"], unit="minute", summarize=build_minute_bars
    )
    drain(
        feed,
        with_incremental_commits(sink, commits),
        workspace.folder("minute_bars_progress"),
    )
    return bars.read().drop("vwap", "last_seq")


def stream_sensor_conflicts(
    spark: SparkSession, data_dir: str, *, database: str | None = None, commits: int = 3
) -> DataFrame:
    """Raise an alert in the commit where a sensor first has conflicting values for a timestamp.

    Later readings for that timestamp update the existing alert instead of creating another.
    """
    workspace = Workspace.open(spark, database)
    feed = select_keyed_readings(stream_dataset(spark, data_dir, "sensor_readings"))
    readings = create_empty_table(
        spark,
        workspace.name("watched_readings"),
        feed.schema,
        Layout("measured_at", unit="day"),
    )
    alerts = create_empty_table(
        spark,
        workspace.name("conflict_alerts"),
        find_conflicts(readings.read()).schema,
        Layout(time_column="measured_at", sequence_column="last_seq", unit="day"),
    )
    sink = SummarySink(
        readings, alerts, ["sensor"], unit="microsecond", summarize=find_conflicts
    )
    drain(
        feed,
        with_incremental_commits(sink, commits),
        workspace.folder("conflict_alerts_progress"),
    )
    return alerts.read().select("sensor", "measured_at", "variant_count", "last_seq")


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, *, database: str | None = None, commits: int = 3
) -> DataFrame:
    """Upsert the latest quote for each symbol and venue into a quote board.

    The board is partitioned by quote time, so symbols that are no longer quoted remain in older
    partitions that later commits do not rewrite.
    """
    workspace = Workspace.open(spark, database)
    quotes = filter_with_symbol_and_time(stream_dataset(spark, data_dir, "quotes"))
    board = create_empty_table(
        spark, workspace.name("quote_board"), quotes.schema, BOARD_LAYOUT
    )
    sink = with_incremental_commits(
        partial(upsert, board, keys=["symbol", "venue_id"]), commits
    )
    drain(
        quotes.filter(col("venue_id").isNotNull()),
        sink,
        workspace.folder("board_progress"),
    )
    return board.read().select("symbol", "venue_id", "seq", "bid", "ask", "ts")
