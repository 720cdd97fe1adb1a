"""Trade arrival analysis: lateness, per-batch statistics and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tickshelf.functions.numbers import floor_div
from tickshelf.functions.times import SECOND, micros_between, period_start, utc_date
from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.sharing import checkpoint
from tickshelf.sources.datasets import read_dataset
from tickshelf.streaming.runner import MAX_COMMIT_LAG, MIN_COMMIT_LAG

# Trades that match on all of these columns are duplicates.
_TRADE_DEDUP_KEYS = [
    "ts",
    "symbol",
    "price",
    "amount",
    "side",
    "account_id",
    "venue_id",
]

# Sentinel batch number for the trade history; sorts before every possible feed batch.
_HISTORY = -(2**32)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's trades by lateness, relative to the maximum event time seen so far.

    The bands give an upper bound on the share that a 2- or 10-second commit lag could reorder.
    ``past_partition_count`` counts the trades that would need merging into an earlier month.
    """
    lateness = col("lateness")
    band = (
        when(lateness == 0, "in_order")
        .when(lateness <= 2 * SECOND, "within_2s")
        .when(lateness <= 10 * SECOND, "within_10s")
        .otherwise("beyond_10s")
    )
    return (
        _with_lateness(read_dataset(spark, data_dir, "trades"))
        .groupBy(utc_date("ts").alias("trade_date"), band.alias("band"))
        .agg(
            count("*").alias("trade_count"),
            F.max(lateness).alias("max_late_micros"),
            count_if(col("ts") < period_start("newest", "month")).alias(
                "past_partition_count"
            ),
        )
    )


def commit_lag_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each venue's late trades each possible commit lag could reorder.

    A late trade is reordered without a rewrite only if no commit falls between it and the newer
    trade that arrived before it. That depends on commit timing, so the figures are bounds:
    ``sorted_at_most`` counts trades late by no more than the lag, and ``merged_at_least`` counts
    those beyond it, which force a rewrite on a busy market regardless of commit timing.
    """
    seconds_late = floor_div(col("lateness") + (SECOND - 1), SECOND)
    capped_lateness = least(seconds_late, lit(MAX_COMMIT_LAG.seconds + 1)).alias(
        "seconds_late"
    )
    lags = sequence(lit(MIN_COMMIT_LAG.seconds), lit(MAX_COMMIT_LAG.seconds))
    lateness = col("seconds_late")
    lag = col("lag_seconds")

    def count_trades_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        _with_lateness(read_dataset(spark, data_dir, "trades"))
        .groupBy("venue_id", capped_lateness)
        .count()
        .withColumn("lag_seconds", explode(lags))
        .groupBy("venue_id", "lag_seconds")
        .agg(
            F.sum("count").alias("trade_count"),
            count_trades_where(lateness.between(1, lag)).alias("sorted_at_most"),
            count_trades_where(lateness > lag).alias("merged_at_least"),
        )
    )


def resent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades resent under a new sequence number, and link each to its original."""
    trades = read_dataset(spark, data_dir, "trades").filter(col("ts").isNotNull())
    duplicate_aggregates = {
        "original_seq": RunningAggregate("min", "seq", "before"),
        "copy_no": RunningAggregate("sum", lit(1), "before"),
    }
    return (
        with_running_aggregates(
            trades, _TRADE_DEDUP_KEYS, ["seq"], duplicate_aggregates
        )
        .filter(col("original_seq").isNotNull())
        .select("seq", "symbol", "ts", "original_seq", "copy_no")
    )


def feed_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch could be appended to a month-partitioned table or needs a merge.

    This is a dry run: all batches are evaluated together, from timestamps and sequence numbers.
    """
    has_timestamp = col("ts").isNotNull()
    history = (
        read_dataset(spark, data_dir, "trades")
        .filter(has_timestamp)
        .select("seq", "ts")
    )
    feed = read_dataset(spark, data_dir, "trade_feed")
    first_seq = feed.agg(F.min("seq")).first()[0]
    new_trades = checkpoint(
        feed.filter(has_timestamp)
        .groupBy("seq", "ts")
        .agg(F.min("batch_no").cast("long").alias("batch_no"))
        .join(history.filter(col("seq") >= lit(first_seq)), ["seq", "ts"], "left_anti")
    )

    received_counts = feed.groupBy("batch_no").agg(count("*").alias("received_rows"))
    all_trades = history.withColumn("batch_no", lit(_HISTORY)).unionByName(new_trades)
    batches = with_running_aggregates(
        checkpoint(
            received_counts.join(_summarize_batches(all_trades), "batch_no", "full")
        ),
        [],
        ["batch_no"],
        {
            "table_rows": RunningAggregate("sum", "added_rows"),
            "table_end": RunningAggregate("max", "last", "before"),
        },
    )
    late_counts = (
        lookup_join(new_trades, batches.select("batch_no", "table_end"), ["batch_no"])
        .groupBy("batch_no")
        .agg(count_if(col("ts") <= col("table_end")).alias("late_rows"))
    )
    write_kind = (
        when(col("added_rows") == 0, "none")
        .when(col("late_rows") > 0, "merge")
        .otherwise("append")
    )
    return (
        batches.filter(col("batch_no") != _HISTORY)
        .join(late_counts, "batch_no", "left")
        .fillna(0)
        .select(
            col("batch_no").cast("int"),
            "received_rows",
            "added_rows",
            "late_rows",
            write_kind.alias("write_kind"),
            "touched_partitions",
            "new_partitions",
            "table_rows",
        )
    )


def _with_lateness(trades: DataFrame) -> DataFrame:
    """Drop null timestamps, then add the running maximum time (``newest``) and ``lateness``."""
    timestamped = trades.filter(col("ts").isNotNull())
    arrivals = with_running_aggregates(
        timestamped, [], ["seq"], {"newest": RunningAggregate("max", "ts")}
    )
    return arrivals.withColumn("lateness", micros_between("ts", "newest"))


def _summarize_batches(trades: DataFrame) -> DataFrame:
    """Compute each batch's row count, latest timestamp, and touched and new partition counts."""
    partition_stats = trades.groupBy(
        "batch_no", period_start("ts", "month").alias("month")
    ).agg(count("*").alias("rows"), F.max("ts").alias("last"))
    first_batch_no = F.min("batch_no").over(Window.partitionBy("month"))
    return (
        partition_stats.withColumn("opens", col("batch_no") == first_batch_no)
        .groupBy("batch_no")
        .agg(
            F.sum("rows").alias("added_rows"),
            F.max("last").alias("last"),
            count("*").alias("touched_partitions"),
            count_if("opens").alias("new_partitions"),
        )
    )
