"""Quote analytics: best bid and offer, prevailing quote per trade, and time-weighted spreads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, max_by, struct

from tickshelf.functions.times import (
    DAY,
    HOUR,
    micros_between,
    period_start,
    shift,
    utc_date,
)
from tickshelf.jobs.market_data import filter_valid_quotes
from tickshelf.operators.asof import asof_join
from tickshelf.operators.order_book import consolidate_quotes
from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.sources.datasets import read_dataset

# A quote is treated as expired after this duration unless its venue replaces it sooner.
_MAX_QUOTE_AGE = HOUR


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and ask across all venues after each quote. The book resets daily."""
    quotes = filter_valid_quotes(read_dataset(spark, data_dir, "quotes"))
    return consolidate_quotes(quotes.filter(col("venue_id").isNotNull()))


def trades_with_prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to its symbol's latest quote from any venue, and add the quote age."""
    trades = read_dataset(spark, data_dir, "trades").select(
        "seq", "symbol", "price", "ts"
    )
    quotes = filter_valid_quotes(read_dataset(spark, data_dir, "quotes"))
    quote_columns = {"quote_seq": "seq", "bid": "bid", "ask": "ask", "quoted_at": "ts"}
    return (
        asof_join(trades, quotes, ["symbol"], quote_columns)
        .withColumn("quote_age_micros", micros_between("quoted_at", "ts"))
        .drop("quoted_at")
    )


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average spread per symbol, venue and day.

    A quote is valid until the venue's next quote, for at most one hour. Any time past midnight
    is attributed to the next day.
    """
    series_keys = ["symbol", "venue_id"]
    quotes = filter_valid_quotes(read_dataset(spark, data_dir, "quotes")).filter(
        col("venue_id").isNotNull()
    )
    spreads = quotes.groupBy(*series_keys, "ts").agg(
        max_by(col("ask") - col("bid"), "seq").alias("spread")
    )
    aggregates = {"replaced_at": RunningAggregate("min", "ts", "after")}

    valid_until = least("replaced_at", shift("ts", _MAX_QUOTE_AGE))
    next_midnight = shift(period_start("ts", "day"), DAY)
    intervals = array(
        struct(
            col("ts").alias("start"), least(valid_until, next_midnight).alias("end")
        ),
        struct(next_midnight.alias("start"), valid_until.alias("end")),
    )
    return (
        with_running_aggregates(
            spreads, series_keys, ["ts"], aggregates, sized_like=quotes
        )
        .select(*series_keys, "spread", inline(intervals))
        .withColumn("stood", micros_between("start", "end"))
        .filter(col("stood") > 0)
        .groupBy(*series_keys, utc_date("start").alias("quote_date"))
        .agg(
            F.sum("stood").alias("quoted_micros"),
            (F.sum(col("spread") * col("stood")) / F.sum("stood")).alias("mean_spread"),
        )
    )
