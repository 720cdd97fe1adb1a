"""Split the recorded trade feed into its original batches."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import FEED_SCHEMAS
from tickshelf.streaming.inbox import Inbox
from tickshelf.tables.catalog import CatalogTable


def deliveries(
    feed: DataFrame, skipped: Collection[int] = ()
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each ``batch_no`` not in ``skipped`` along with its rows, in ascending order.

    The feed is read once, into a staging table partitioned by batch. That table is dropped after
    the last batch, so consume each batch before requesting the next.
    """
    spark = feed.sparkSession
    feed = feed.filter(~col("batch_no").isin(list(skipped)))
    with Workspace.temporary(spark) as workspace:
        staging_table = CatalogTable(
            spark, workspace.name("deliveries"), "staged feed", "batch_no"
        )
        staging_table.create(feed.schema)
        staging_table.insert(feed.hint("rebalance", "batch_no"))
        for batch_no in staging_table.partitions():
            yield batch_no, staging_table.read_partitions([batch_no])


def open_inbox(workspace: Workspace, purpose: str) -> Inbox:
    """Open a trade feed inbox in the workspace, using the feed's declared schema."""
    name = workspace.name(f"trade_feed_{purpose}_inbox")
    return Inbox(workspace.spark, name, FEED_SCHEMAS["trade_feed"])
