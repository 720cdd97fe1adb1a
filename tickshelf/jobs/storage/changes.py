"""Incremental table updates for new, late-arriving and corrected rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tickshelf.functions.numbers import is_positive
from tickshelf.functions.periods import parse_period
from tickshelf.functions.times import time_literal
from tickshelf.jobs.deliveries import deliveries
from tickshelf.jobs.market_data import (
    MONTHLY_INDEXED_LAYOUT,
    TRADE_COLUMNS,
    read_feed_trades,
    get_or_create_trade_table,
    read_trades_with_partition,
)
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.tables import (
    Layout,
    TimeSeriesTable,
    append,
    append_newer,
    apply_corrections,
    audit,
    compact,
    create_empty_table,
    drop_before,
    merge,
    update,
    upsert,
)


def append_new_trades(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Append the feed trades that are newer than the stored data, and return the full table.

    Existing files are not rewritten. Other feed rows are quarantined with a rejection reason.
    """
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir)
    append_newer(table, read_feed_trades(workspace, data_dir))
    return read_trades_with_partition(table)


def merge_late_trades(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Merge feed trades, however late, into their monthly partitions and return the full table."""
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir)
    merge(table, read_feed_trades(workspace, data_dir))
    return read_trades_with_partition(table)


def compact_appended_partitions(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Append each feed batch as is, then sort and compact the affected partitions once.

    Returns each partition's appended row count and its file counts before and after compaction.
    """
    table = get_or_create_trade_table(Workspace.open(spark, database), data_dir)
    initial_sizes = checkpoint(table.partition_sizes()).toDF(
        "partition_start", "loaded_rows", "_files"
    )
    for _, batch in deliveries(read_dataset(spark, data_dir, "trade_feed")):
        append(table, batch.drop("batch_no"))
    sizes_after_append = checkpoint(table.partition_sizes()).toDF(
        "partition_start", "_rows", "files_before"
    )
    compact(table)

    appended_count = col("row_count") - zeroifnull("loaded_rows")
    return (
        table.partition_sizes()
        .join(sizes_after_append, "partition_start")
        .join(initial_sizes, "partition_start", "left")
        .select(
            "partition_start",
            "row_count",
            appended_count.alias("appended_rows"),
            (appended_count > 0).alias("compacted"),
            "files_before",
            col("file_count").alias("files_after"),
        )
    )


def update_trades_where(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    condition: str = "symbol = 'OTHER'",
    period: str = "2023-01",
    assignments: dict[str, str] | None = None,
) -> DataFrame:
    """Update the stored trades in ``period`` that match ``condition``, and return the full table.

    The condition and assignments are SQL expressions. The defaults adjust one month of a symbol's
    trades for a two-for-one split. Rerunning the same update is idempotent.
    """
    assignments = assignments or {"price": "price / 2", "amount": "amount * 2"}
    table = get_or_create_trade_table(Workspace.open(spark, database), data_dir)
    set_clause = ", ".join(
        f"{column} = {expr}" for column, expr in sorted(assignments.items())
    )
    label = f"{set_clause} where {condition} in {period}"
    update(table, condition, assignments, period=period, label=label)
    return table.read().select(*TRADE_COLUMNS)


def apply_trade_corrections(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Apply the latest price and amount corrections to the stored trades, and return the table."""
    table = get_or_create_trade_table(Workspace.open(spark, database), data_dir)
    correct_trades(table, read_dataset(spark, data_dir, "trade_corrections"))
    return table.read().select(*TRADE_COLUMNS)


def upsert_sensor_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    second_load_from: str = "2023-02-13",
) -> DataFrame:
    """Upsert readings in two batches, keeping the last to arrive per sensor and timestamp.

    The first batch has the readings received before ``second_load_from``; the second has the rest.
    """
    readings = read_dataset(spark, data_dir, "sensor_readings")
    table_name = Workspace.open(spark, database).name("current_readings")
    table = create_empty_table(
        spark, table_name, readings.schema, Layout("measured_at", unit="day")
    )

    cutoff = time_literal(parse_period(second_load_from).start)
    in_first_batch = (col("received_at") < cutoff).eqNullSafe(True)
    for batch in (readings.filter(in_first_batch), readings.filter(~in_first_batch)):
        upsert(table, batch, ["sensor", "measured_at"])
    return table.read().select(
        "sensor", "measured_at", "seq", "temperature", "humidity"
    )


def nightly_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    keep_from: str = "2022-12",
) -> DataFrame:
    """Merge the feed, apply corrections, drop expired months, and summarize by month and symbol.

    The feed is appended first and compacted last, so a day with both late and corrected trades is
    rewritten only once, and expired days are never rewritten. Each step is a single commit that
    also updates the symbol index. If interrupted at any point, the job can simply be rerun.
    """
    cutoff = parse_period(keep_from).start
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir, MONTHLY_INDEXED_LAYOUT)
    append(table, read_feed_trades(workspace, data_dir))
    correct_trades(
        table, read_dataset(spark, data_dir, "trade_corrections"), keep_from=cutoff
    )
    drop_before(table, cutoff)
    compact(table)

    is_valid = is_positive("price") & is_positive("amount")
    notional = when(is_valid, col("price") * col("amount"))
    return (
        table.read(with_origin=True)
        .groupBy("partition_start", "symbol")
        .agg(
            count("*").alias("row_count"),
            F.max("ts").alias("last_ts"),
            F.sum(notional).alias("turnover"),
        )
    )


def audit_trade_table(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Merge the feed, then audit each month for misplaced, duplicate and unindexed rows."""
    workspace = Workspace.open(spark, database)
    table = get_or_create_trade_table(workspace, data_dir, MONTHLY_INDEXED_LAYOUT)
    merge(table, read_feed_trades(workspace, data_dir))
    return audit(table)


def correct_trades(
    table: TimeSeriesTable,
    corrections: DataFrame,
    keep_from: datetime | None = None,
    *,
    recount: bool = True,
) -> int:
    """Apply ``trade_corrections`` rows to a trade table and return the number of trades changed."""
    return apply_corrections(
        table,
        corrections,
        id_column="correction_id",
        target_column="trade_seq",
        new_values={"price": "new_price", "amount": "new_amount"},
        keep_from=keep_from,
        recount=recount,
    )
