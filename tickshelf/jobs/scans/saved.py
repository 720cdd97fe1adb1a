"""Batch evaluation of the filters saved by client tools, avoiding a separate scan per filter."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    row_number,
    when,
    zeroifnull,
)

from tickshelf.functions.numbers import is_above
from tickshelf.functions.periods import parse_period_end, parse_period_start
from tickshelf.functions.times import period_start, shift
from tickshelf.jobs.market_data import TRADE_COLUMNS
from tickshelf.operators.range_join import join_time_ranges
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.tables.side_tables import save_report

_FILTER_COLUMNS = ("scan_id", "symbol", "price_above", "amount_above")


def saved_period_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades matching each saved period filter in a single pass over the trades.

    Filters with a malformed period literal are returned with ``valid`` set to false.
    """
    scans = (
        read_dataset(spark, data_dir, "saved_scans")
        .filter(col("in_period").isNotNull())
        .select(
            *_FILTER_COLUMNS,
            parse_period_start("in_period").alias("range_start"),
            parse_period_end("in_period").alias("range_end"),
        )
    )
    scans = checkpoint(scans)
    match_stats = (
        _join_matching_trades(read_dataset(spark, data_dir, "trades"), scans)
        .groupBy("scan_id")
        .agg(
            count("*").alias("hits"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    is_valid = col("range_start").isNotNull()
    return scans.join(match_stats, "scan_id", "left").select(
        "scan_id",
        is_valid.alias("valid"),
        col("range_start").alias("period_start"),
        col("range_end").alias("period_end"),
        when(is_valid, zeroifnull("hits")).alias("trade_count"),
        "first_ts",
        "last_ts",
    )


def saved_range_scans(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    hits_per_scan: int = 10
) -> DataFrame:
    """Return the latest matching trades and total match count for each saved time-range filter.

    The first pass counts matches per hour to find each filter's lookback, so the second pass
    ranks only a few hours of trades instead of all matches. Filters with a malformed or missing
    range bound are written to the ``rejected_scans`` table.
    """
    has_from = col("range_from").isNotNull()
    has_to = col("range_to").isNotNull()
    is_malformed = col("range_start").isNull() | col("range_end").isNull()
    rejection_reason = when(has_from != has_to, "one_ended").when(
        is_malformed, "malformed"
    )
    parsed_scans = checkpoint(
        read_dataset(spark, data_dir, "saved_scans")
        .filter(has_from | has_to)
        .withColumn("range_start", parse_period_start("range_from"))
        .withColumn("range_end", shift(parse_period_start("range_to"), 1))
        .withColumn("reason", rejection_reason)
    )
    rejected_scans = parsed_scans.dropna(subset="reason").select(
        "scan_id", "range_from", "range_to", "reason"
    )
    save_report(Workspace.open(spark, database).name("rejected_scans"), rejected_scans)

    trades = read_dataset(spark, data_dir, "trades")
    valid_scans = parsed_scans.filter(col("reason").isNull()).select(
        *_FILTER_COLUMNS, "range_start", "range_end"
    )
    rank_window = Window.partitionBy("scan_id").orderBy(desc("ts"), desc("seq"))
    return (
        _join_matching_trades(
            trades, checkpoint(_narrow_scan_ranges(trades, valid_scans, hits_per_scan))
        )
        .withColumn("hit_no", row_number().over(rank_window))
        .filter(col("hit_no") <= hits_per_scan)
        .select("scan_id", "hit_no", "match_count", *TRADE_COLUMNS)
    )


def _narrow_scan_ranges(
    trades: DataFrame, scans: DataFrame, hits_per_scan: int
) -> DataFrame:
    """Add ``match_count`` and narrow each scan to the latest hours that contain enough matches."""
    hour = period_start("ts", "hour").alias("hour")
    hourly_counts = (
        _join_matching_trades(trades, scans).groupBy("scan_id", hour).count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("scan_id").orderBy(desc("hour"))
    )
    lookbacks = (
        hourly_counts.withColumn(
            "needed", cumulative_count - col("count") < hits_per_scan
        )
        .groupBy("scan_id")
        .agg(
            F.sum("count").alias("match_count"),
            F.min(when(col("needed"), col("hour"))).alias("first_hour"),
        )
    )
    return scans.join(lookbacks, "scan_id").withColumn(
        "range_start", greatest("range_start", "first_hour")
    )


def _join_matching_trades(trades: DataFrame, scans: DataFrame) -> DataFrame:
    def passes_threshold(value_column: str, threshold_column: str) -> Column:
        return col(threshold_column).isNull() | is_above(
            value_column, col(threshold_column)
        )

    join_condition = passes_threshold("price", "price_above") & passes_threshold(
        "amount", "amount_above"
    )
    return join_time_ranges(
        trades.select(*TRADE_COLUMNS), scans, "symbol", condition=join_condition
    )
