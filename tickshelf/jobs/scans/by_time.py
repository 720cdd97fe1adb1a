"""Time-range and time-ordered trade scans."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from tickshelf.functions.numbers import is_above
from tickshelf.functions.periods import PERIOD_INTERPRETATIONS, between, parse_period
from tickshelf.functions.times import period_start, explode_periods
from tickshelf.jobs.market_data import TRADE_COLUMNS, get_or_create_trade_table
from tickshelf.operators.numbering import number_rows
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.tables.layout import UNITS


def hour_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    period: str = "2023-02-13T15",
    price_above: float = 0.1,
) -> DataFrame:
    """Return the trades in ``period`` above a price threshold, using partition pruning."""
    scan_period = parse_period(period)
    table = get_or_create_trade_table(Workspace.open(spark, database), data_dir)
    return (
        table.read(scan_period)
        .filter(is_above("price", price_above))
        .select(*TRADE_COLUMNS)
    )


def time_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    start: str = "2022-12",
    end: str = "2023-02",
    readings: tuple[str, ...] = PERIOD_INTERPRETATIONS,
) -> DataFrame:
    """Return the trades between two period literals, once per interpretation of the upper bound.

    ``readings`` lists the interpretations: ``period_start`` stops at the first instant of
    ``end``, and ``period_end`` includes the entire ``end`` period.
    """
    periods = {
        interpretation: between(start, end, interpretation)
        for interpretation in readings
    }
    table = get_or_create_trade_table(Workspace.open(spark, database), data_dir)
    scans = (
        table.read(period).select(lit(interpretation).alias("reading"), *TRADE_COLUMNS)
        for interpretation, period in periods.items()
    )
    return reduce(DataFrame.unionByName, scans)


def scan_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades in timestamp order, numbered from 1, breaking ties by arrival order."""
    trades = read_dataset(spark, data_dir, "trades").filter(col("ts").isNotNull())
    numbered_trades = number_rows(
        trades.select(*TRADE_COLUMNS), ["ts", "seq"], "scan_position"
    )
    return numbered_trades.select("scan_position", *TRADE_COLUMNS)


def scan_newest_first(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    count: int = 1_000,
) -> DataFrame:
    """Return the ``count`` most recent trades from the stored table, newest first."""
    latest_trades = get_or_create_trade_table(
        Workspace.open(spark, database), data_dir
    ).newest_first(count)
    position = row_number().over(Window.orderBy(desc("ts"), desc("seq"))).cast("long")
    return latest_trades.select(
        position.alias("scan_position"), *TRADE_COLUMNS
    ).orderBy("scan_position")


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and time range each partition would have under each partition unit.

    Trades are aggregated once by hour, then rolled up to the coarser units.
    """
    hourly_stats = (
        read_dataset(spark, data_dir, "trades")
        .filter(col("ts").isNotNull())
        .groupBy(period_start("ts", "hour").alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    return (
        hourly_stats.select(
            "*", explode_periods("hour", UNITS).alias("unit", "partition_start")
        )
        .groupBy("unit", "partition_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )
