"""Synthetic time series for testing tables and queries at scale."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickshelf.functions.draws import random_double, random_symbol
from tickshelf.functions.periods import parse_period
from tickshelf.functions.times import TICK, shift, time_literal
from tickshelf.plans.settings import MAX_FILE_ROWS


def long_sequence(spark: SparkSession, row_count: int) -> DataFrame:
    """Generate ``seq`` from 1 to ``row_count``, in contiguous partitions that each fit one file."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / MAX_FILE_ROWS.get(spark)),
    )
    return spark.range(1, row_count + 1, numPartitions=num_partitions).toDF("seq")


def random_trades(
    spark: SparkSession,
    row_count: int,
    *,
    symbols: Sequence[str] = ("EURO", "USD", "OTHER"),
    start: str = "2023-01-01",
    spacing: timedelta = timedelta(seconds=6),
    seed: int = 42,
    max_price: float = 50.0,
    max_amount: float = 20.0,
) -> DataFrame:
    """Generate evenly spaced trades with independent, uniformly random symbol, price and amount.

    Each trade's timestamp is ``start + seq * spacing``. Rows are in time order, and the same seed
    produces the same rows on any cluster.
    """
    if row_count < 0 or spacing < timedelta(0):
        raise ValueError("The row count and the spacing cannot be negative")
    start_ts = time_literal(parse_period(start).start)
    return long_sequence(spark, row_count).select(
        "seq",
        random_symbol("seq", seed, "symbol", symbols).alias("symbol"),
        (random_double("seq", seed, "price") * max_price).alias("price"),
        (random_double("seq", seed, "amount") * max_amount).alias("amount"),
        shift(start_ts, col("seq") * (spacing // TICK)).alias("ts"),
    )
