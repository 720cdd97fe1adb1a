"""Normalize raw venue messages into a single trade table, in batch or streaming mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickshelf.plans.sharing import cached
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import FEED_SCHEMAS, stream_dataset, read_dataset
from tickshelf.sources.venue_messages import OK, VenueDecoder
from tickshelf.streaming.runner import Sink, drain, with_incremental_commits
from tickshelf.tables import Layout, create_empty_table, merge
from tickshelf.tables.side_tables import DeduplicatedTable

_TRADE_SCHEMA = "msg_id BIGINT, venue_id BIGINT, symbol STRING, price DOUBLE, amount DOUBLE, ts TIMESTAMP_NTZ"
_REJECT_SCHEMA = f"{FEED_SCHEMAS['venue_messages']}, status STRING"


class MarketFeed:
    """A day-partitioned table of venue trades, with a dead-letter table for rejected messages."""

    def __init__(self, workspace: Workspace, data_dir: str) -> None:
        spark = workspace.spark
        self._decoder = VenueDecoder(
            read_dataset(spark, data_dir, "venues"),
            read_dataset(spark, data_dir, "venue_tickers"),
        )
        self.trades = create_empty_table(
            spark,
            workspace.name("market_trades"),
            StructType.fromDDL(_TRADE_SCHEMA),
            Layout(sequence_column="msg_id", unit="day"),
        )
        self.rejects = DeduplicatedTable(
            spark,
            workspace.name("rejected_messages"),
            StructType.fromDDL(_REJECT_SCHEMA),
            "msg_id",
        )

    def ingest(self, messages: DataFrame, then: Sink | None = None) -> None:
        """Write each message as either a trade or a reject, deduplicating redelivered messages.

        Args:
            then: Callback invoked after the write with the batch's trades, including duplicates.
        """
        with cached(self._decoder.decode(messages)) as decoded:
            is_valid = col("status") == OK
            self.rejects.add(
                decoded.filter(~is_valid).select(*self.rejects.schema.names)
            )
            trades = decoded.filter(is_valid).select(*self.trades.schema.names)
            merge(self.trades, trades)
            if then is not None:
                then(trades)


def normalize_venue_feeds(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Decode all venue messages into a day-partitioned table, and return each with its status."""
    feed = MarketFeed(Workspace.open(spark, database), data_dir)
    feed.ingest(read_dataset(spark, data_dir, "venue_messages"))
    valid_trades = feed.trades.read().withColumn("status", lit(OK))
    return valid_trades.unionByName(
        feed.rejects.read(), allowMissingColumns=True
    ).select("msg_id", "venue_id", "status", "symbol", "price", "amount", "ts")


def stream_normalize_venue_feeds(
    spark: SparkSession, data_dir: str, *, database: str | None = None, commits: int = 3
) -> DataFrame:
    """Decode venue messages as a stream, tolerating malformed payloads, and return the trades."""
    workspace = Workspace.open(spark, database)
    feed = MarketFeed(workspace, data_dir)
    messages = stream_dataset(spark, data_dir, "venue_messages")
    sink = with_incremental_commits(feed.ingest, commits, "msg_id")
    drain(messages, sink, workspace.folder("market_trades_progress"))
    return feed.trades.read()
