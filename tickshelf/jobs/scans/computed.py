"""Row-level trade filters and conversions that need no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from tickshelf.functions.numbers import is_finite
from tickshelf.functions.rendering import iso_text
from tickshelf.functions.times import (
    epoch_micros,
    micros_between,
    start_of_day,
    parse_date,
    period_start,
    shift,
)
from tickshelf.plans.lookups import lookup_join
from tickshelf.sources.datasets import read_dataset


def arithmetic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select large non-EURO trades using arithmetic predicates on price and amount.

    Rows with a null or non-finite value, or a zero divisor, are dropped without failing the job.
    """
    price, amount = col("price"), col("amount")
    notional = price * amount
    price_ratio = try_divide(price, amount)
    return (
        read_dataset(spark, data_dir, "trades")
        .filter(is_finite(price) & is_finite(amount) & (col("symbol") != "EURO"))
        .filter((notional > 500) & (price_ratio <= 10) & (price - 0.1 * amount >= 20))
        .select(
            "seq",
            "symbol",
            col("ts").alias("traded_at"),
            notional.alias("notional"),
            price_ratio.alias("price_ratio"),
        )
    )


def timestamp_renderings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade timestamps as epoch microseconds, truncated to milliseconds, and as ISO text."""
    client_ts = period_start("ts", "millisecond")
    return read_dataset(spark, data_dir, "trades").select(
        "seq",
        epoch_micros("ts").alias("epoch_micros"),
        epoch_micros(client_ts).alias("client_micros"),
        client_ts.alias("client_ts"),
        iso_text("ts").alias("iso_text"),
    )


def settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's settlement timestamp from its settlement date and venue closing time.

    When the timestamp is null, ``status`` gives the reason: a ``missing`` or ``malformed`` date,
    or an ``unknown_venue``.
    """
    trades = read_dataset(spark, data_dir, "trades").select(
        "seq", "ts", "venue_id", "settle_date"
    )
    venues = read_dataset(spark, data_dir, "venues").select("venue_id", "close_micros")
    status = (
        when(col("settle_date").isNull(), "missing")
        .when(col("settle_start").isNull(), "malformed")
        .when(col("close_micros").isNull(), "unknown_venue")
        .otherwise("ok")
    )
    return (
        lookup_join(trades, venues, ["venue_id"])
        .withColumn("settle_start", start_of_day(parse_date("settle_date")))
        .withColumn("settles_at", shift("settle_start", col("close_micros")))
        .select(
            "seq",
            status.alias("status"),
            "settle_start",
            "settles_at",
            micros_between("ts", "settles_at").alias("wait_micros"),
        )
    )
