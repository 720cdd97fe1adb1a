"""Streaming pipeline that derives client prices from venue messages."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tickshelf.jobs.broker.pricing import BPS, RuleBook
from tickshelf.jobs.feeds.venues import MarketFeed
from tickshelf.jobs.market_data import BOARD_LAYOUT
from tickshelf.operators.latest import last_per_key
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import stream_dataset, read_dataset
from tickshelf.streaming.runner import drain, with_incremental_commits
from tickshelf.tables import create_empty_table, upsert

# Venue and tier share a struct because tier is nullable and an upsert key cannot be null.
_BOARD_SCHEMA = (
    "symbol STRING, audience STRUCT<venue_id: BIGINT, tier: STRING>, msg_id BIGINT, "
    "ts TIMESTAMP_NTZ, price DOUBLE, rule_id BIGINT, buy_price DOUBLE, sell_price DOUBLE"
)


def stream_client_price_board(
    spark: SparkSession, data_dir: str, *, database: str | None = None, commits: int = 3
) -> DataFrame:
    """Ingest live venue messages and keep the client price board up to date.

    The board holds the latest price per symbol, venue and client tier, marked up and down by the
    pricing rule in effect at the price's timestamp. There is no client price if no rule applies.
    Invalid messages are written to ``rejected_messages``. Returns the board.
    """
    workspace = Workspace.open(spark, database)
    feed = MarketFeed(workspace, data_dir)
    rules = RuleBook(read_dataset(spark, data_dir, "pricing_rules"))
    tiers = read_dataset(spark, data_dir, "accounts").select("tier").distinct()
    buy_tiers = checkpoint(tiers.withColumn("side", lit("buy")))
    schema = StructType.fromDDL(_BOARD_SCHEMA)
    layout = replace(BOARD_LAYOUT, sequence_column="msg_id")
    board = create_empty_table(spark, workspace.name("client_prices"), schema, layout)

    def update_board(trades: DataFrame) -> None:
        latest_trades = last_per_key(trades, ["symbol", "venue_id"], layout.order)
        tier_prices = lookup_join(
            latest_trades.withColumn("side", lit("buy")), buy_tiers, ["side"], "inner"
        )
        price = col("price")
        markup = col("markup_bps") / BPS
        client_prices = rules.apply(tier_prices).withColumns(
            {
                "audience": struct("venue_id", "tier"),
                "buy_price": price * (1 + markup),
                "sell_price": price * (1 - markup),
            }
        )
        upsert(board, client_prices.select(*schema.names), ["symbol", "audience"])

    messages = stream_dataset(spark, data_dir, "venue_messages")
    sink = with_incremental_commits(
        partial(feed.ingest, then=update_board), commits, "msg_id"
    )
    drain(messages, sink, workspace.folder("client_prices_progress"))
    return board.read().select("symbol", "audience.*", *schema.names[2:])
