"""Streaming ingestion of feeds into dedicated tables."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tickshelf.jobs.market_data import MONTHLY_LAYOUT
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import stream_dataset
from tickshelf.streaming.runner import drain, with_incremental_commits
from tickshelf.streaming.sinks import SymbolEncodingSink, RetentionSink
from tickshelf.tables import Layout, SymbolDictionary, append, create_empty_table
from tickshelf.tables.layout import COMMIT
from tickshelf.tables.side_tables import DeduplicatedTable


def stream_ingest_quotes(
    spark: SparkSession, data_dir: str, *, database: str | None = None, commits: int = 3
) -> DataFrame:
    """Append each quote exactly once to a table partitioned by month, and return the table."""
    workspace = Workspace.open(spark, database)
    quotes = stream_dataset(spark, data_dir, "quotes")
    table = create_empty_table(
        spark, workspace.name("quotes"), quotes.schema, MONTHLY_LAYOUT
    )
    drain(
        quotes,
        with_incremental_commits(partial(append, table), commits),
        workspace.folder("quotes_progress"),
    )
    return table.read(with_origin=True).drop(COMMIT)


def stream_rolling_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    commits: int = 3,
    keep_hours: int = 24,
) -> DataFrame:
    """Ingest sensor readings into hourly partitions, dropping those past the retention window.

    Returns the retained readings.
    """
    workspace = Workspace.open(spark, database)
    readings = stream_dataset(spark, data_dir, "sensor_readings")
    layout = Layout(time_column="measured_at", unit="hour")
    table = create_empty_table(
        spark, workspace.name("recent_readings"), readings.schema, layout
    )
    sink = RetentionSink(table, timedelta(hours=keep_hours))
    drain(
        readings,
        with_incremental_commits(sink, commits),
        workspace.folder("recent_readings_progress"),
    )
    return table.read(with_origin=True).drop("received_at", COMMIT)


def stream_symbol_dictionary(
    spark: SparkSession, data_dir: str, *, database: str | None = None, commits: int = 3
) -> DataFrame:
    """Store the trade feed with dictionary-encoded symbols, adding new symbols as they appear.

    Returns each symbol with its ID, stored row count and first sequence number.
    """
    workspace = Workspace.open(spark, database)
    feed = stream_dataset(spark, data_dir, "trade_feed")
    dictionary = SymbolDictionary(spark, workspace.name("feed_symbols"))
    schema = feed.drop("symbol").withColumn("symbol_id", lit(0)).schema
    encoded_table = DeduplicatedTable(
        spark, workspace.name("encoded_feed"), schema, "seq"
    )
    sink = SymbolEncodingSink(dictionary, encoded_table, source="trade_feed")
    drain(
        feed,
        with_incremental_commits(sink, commits),
        workspace.folder("encoded_feed_progress"),
    )

    symbol_stats = (
        encoded_table.read()
        .groupBy("symbol_id")
        .agg(count("*").alias("row_count"), F.min("seq").alias("first_seq"))
    )
    symbols = dictionary.entries().select("symbol", "symbol_id")
    return symbols.join(symbol_stats, "symbol_id").select(
        "symbol", "symbol_id", "row_count", "first_seq"
    )
