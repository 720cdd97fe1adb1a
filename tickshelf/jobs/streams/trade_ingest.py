"""Streaming ingestion of the trade feed into the historical trade table."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from tickshelf.functions.periods import between
from tickshelf.jobs.deliveries import deliveries, open_inbox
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
    read_trades_with_partition,
)
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import stream_dataset, read_dataset
from tickshelf.streaming.runner import (
    Sink,
    validate_commit_lag,
    drain,
    with_incremental_commits,
    ingesting,
    with_cached_batch,
    wait_until_committed,
)
from tickshelf.tables import TimeSeriesTable, append, merge
from tickshelf.tables.layout import COMMIT, SEGMENT_KEY
from tickshelf.tables.side_tables import EntryLog

_STATUS_SCHEMA = (
    "batch_no INT, table_rows BIGINT, last_ts TIMESTAMP_NTZ, euro_price DOUBLE"
)

log = logging.getLogger(__name__)


def stream_merge_late_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    commits: int = 3,
    commit_lag_seconds: float = 2.0,
) -> DataFrame:
    """Merge the live feed into the trade table once per commit lag interval and return the table.

    The lag (2 to 10 seconds) only delays writes. Rows are merged into their monthly partition no
    matter how late they arrive.
    """
    commit_lag = timedelta(seconds=commit_lag_seconds)
    validate_commit_lag(commit_lag)
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir)
    feed = stream_dataset(spark, data_dir, "trade_feed").drop("batch_no")
    checkpoint_dir = workspace.folder("trade_merge_progress")
    sink = with_cached_batch(with_incremental_commits(partial(merge, table), commits))
    with ingesting(feed, sink, checkpoint_dir, commit_lag) as query:
        query.processAllAvailable()
    return read_trades_with_partition(table)


def stream_drain_then_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    symbol: str = REPORT_SYMBOL,
    price_above: float = REPORT_PRICE_ABOVE,
    amount_above: float = REPORT_AMOUNT_ABOVE,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """Commit the entire feed backlog, then filter for large, high-priced trades.

    ``from_feed`` flags matches that arrived after the initial load. The job fails if ingestion
    fails, so it never returns results from a partially ingested feed.
    """
    period = between(start, end)
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir)
    feed = stream_dataset(spark, data_dir, "trade_feed").drop("batch_no")
    drain(feed, partial(append, table), workspace.folder("trade_backlog_progress"))
    return (
        table.read(period, with_origin=True)
        .filter(
            (col("symbol") == symbol)
            & exceeds_trade_thresholds(price_above, amount_above)
        )
        .select(*TRADE_COLUMNS, (col(COMMIT) > 0).alias("from_feed"))
    )


def stream_query_during_ingest(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Query the table from a separate session after each batch while the stream keeps running.

    The stream is append-only, so files are never deleted during a read, and readers see only
    complete commits. Returns the logged results: row count, latest timestamp and EURO price.
    """
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir, MONTHLY_INDEXED_LAYOUT)
    inbox = open_inbox(workspace, "live")
    reader_table = TimeSeriesTable.open(spark.newSession(), table.name)
    status_log = EntryLog(
        reader_table.spark, workspace.name("reader_answers"), _STATUS_SCHEMA
    )

    recorded_feed = read_dataset(spark, data_dir, "trade_feed")
    feed = inbox.stream().drop("batch_no")
    with ingesting(
        feed, partial(append, table), workspace.folder("trade_live_progress")
    ) as query:
        for batch_no, batch_df in deliveries(
            recorded_feed, skipped=status_log.entries()
        ):
            inbox.deliver(batch_df, batch_no)
            wait_until_committed(query)
            status_log.put(
                batch_no,
                _query_table_status(reader_table).withColumn("batch_no", lit(batch_no)),
            )
    return EntryLog(spark, status_log.storage.name, status_log.schema).read()


def stream_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    stop_after_batch: int = 4,
) -> DataFrame:
    """Simulate a worst-case crash, restart ingestion, and audit the table and index.

    The first run ingests the batches up to ``stop_after_batch`` in two commits, and crashes after
    the second is written to the table but before it is checkpointed. The second run replays that
    commit and ingests the remaining batches. The audit has one row per month and symbol.
    """
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir, MONTHLY_INDEXED_LAYOUT)
    inbox = open_inbox(workspace, "rehearsal")
    checkpoint_dir = workspace.folder("trade_rehearsal_progress")
    recorded_feed = read_dataset(spark, data_dir, "trade_feed")
    is_before_crash = col("batch_no") <= stop_after_batch
    median_seq = (
        recorded_feed.filter(is_before_crash)
        .agg(percentile_approx("seq", 0.5, 100))
        .first()[0]
    )
    is_first_half = col("seq") < lit(median_seq)

    feed = inbox.stream().drop("batch_no")
    sink = partial(append, table)
    inbox.deliver(recorded_feed.filter(is_before_crash & is_first_half), number=1)
    drain(feed, sink, checkpoint_dir)
    inbox.deliver(recorded_feed.filter(is_before_crash & ~is_first_half), number=2)
    _drain_and_crash(feed, sink, checkpoint_dir)
    inbox.deliver(recorded_feed.filter(~is_before_crash), number=3)
    drain(feed, sink, checkpoint_dir)

    group_keys = ["partition_start", "symbol"]
    index = table.index_entries().select(*group_keys, lit(True).alias("indexed"))
    return (
        table.read(with_origin=True)
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"), F.max("seq").alias("last_seq"))
        .join(index, group_keys, "left")
        .fillna({"indexed": False})
    )


def _query_table_status(table: TimeSeriesTable) -> DataFrame:
    """Return the table's row count, latest timestamp and latest EURO price.

    The count comes from the index; the other values require scanning at most two segments.
    """
    snapshot = table.snapshot()
    is_euro = col("symbol") == "EURO"
    latest_segment_exprs = (
        F.max(when(condition, col(SEGMENT_KEY))) for condition in (lit(True), is_euro)
    )
    row_count, *segments = (
        table.index.counts(snapshot)
        .agg(F.sum("row_count"), *latest_segment_exprs)
        .first()
    )
    return snapshot.rows_in(segments).agg(
        lit(row_count or 0).alias("table_rows"),
        F.max("ts").alias("last_ts"),
        max_by("price", when(is_euro, struct("ts", "seq"))).alias("euro_price"),
    )


def _drain_and_crash(stream: DataFrame, sink: Sink, checkpoint_dir: str) -> None:
    """Drain a stream, injecting a failure between a sink commit and its checkpoint."""
    committed = False

    def commit_then_crash(batch_df: DataFrame) -> None:
        nonlocal committed
        sink(batch_df)
        committed = True
        raise InterruptedError(
            "The stream was stopped on purpose, to rehearse a restart"
        )

    try:
        drain(stream, commit_then_crash, checkpoint_dir)
    except StreamingQueryException:
        if not committed:
            raise
        log.info("Stopped before the last commit was recorded")
