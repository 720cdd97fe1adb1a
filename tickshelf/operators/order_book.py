"""Consolidated best bid and ask across venues."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tickshelf.functions.numbers import floor_div
from tickshelf.functions.times import utc_date
from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.sharing import checkpoint

# Maximum venue count for the wide layout, which uses one bid and one ask column per venue.
MAX_COLUMN_VENUES = 32

_BOOK = ["_day", "symbol"]
_ORDER = ["ts", "seq"]


def consolidate_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return each symbol's consolidated top of book after every quote.

    The book holds each venue's latest quote from the same UTC day. Each output row has the quote's
    ``seq``, ``symbol`` and ``ts``, the ``best_bid`` and ``best_ask``, their venues ``bid_venue_id``
    and ``ask_venue_id`` (lowest ID on a tie), and the ``venue_count``.

    Args:
        quotes_df: Quotes without nulls. Duplicate rows are dropped.
    """
    dated_df = quotes_df.select(
        *_ORDER, "symbol", "venue_id", "bid", "ask", utc_date("ts").alias("_day")
    )
    venues = dated_df.select("venue_id").distinct().take(MAX_COLUMN_VENUES + 1)
    if 0 < len(venues) <= MAX_COLUMN_VENUES:
        books_df = _books_by_column(dated_df, sorted(venue for (venue,) in venues))
    else:
        books_df = _books_by_span(dated_df)
    return books_df.select(
        "seq",
        "symbol",
        "ts",
        "best_bid",
        col("bid_venue_id").cast("long"),
        "best_ask",
        col("ask_venue_id").cast("long"),
        col("venue_count").cast("int"),
    )


def _books_by_column(quotes_df: DataFrame, venues: Sequence[int]) -> DataFrame:
    """Build daily books for a few venues by forward-filling their bids and asks in one pass."""
    price_columns = {
        side: {venue: f"_{side}{i}" for i, venue in enumerate(venues)}
        for side in ("bid", "ask")
    }
    forward_fills = {
        name: RunningAggregate("last", when(col("venue_id") == venue, col(side)))
        for side, names in price_columns.items()
        for venue, name in names.items()
    }
    books_df = with_running_aggregates(
        quotes_df.distinct(), _BOOK, _ORDER, forward_fills, sized_like=quotes_df
    )

    def with_best_price(
        df: DataFrame, side: str, best_func: Callable[..., Column]
    ) -> DataFrame:
        best_column = f"best_{side}"
        venue_columns = price_columns[side]
        best_venues = (
            when(col(name) == col(best_column), venue)
            for venue, name in venue_columns.items()
        )
        df = df.withColumn(best_column, best_func(side, *venue_columns.values()))
        return df.withColumn(f"{side}_venue_id", coalesce(*best_venues))

    has_quote_flags = (
        col(name).isNotNull().cast("int") for name in price_columns["bid"].values()
    )
    counted_df = books_df.withColumn("venue_count", reduce(add, has_quote_flags))
    return with_best_price(with_best_price(counted_df, "bid", greatest), "ask", least)


def _books_by_span(quotes_df: DataFrame) -> DataFrame:
    """Build daily books with a segment tree, in time independent of the venue count.

    Quotes are numbered per symbol and day, and each is valid from its position until its venue's
    next quote. That interval is decomposed into aligned power-of-two blocks, each storing the
    best quote that covers it. Every position then looks up its enclosing block of each size.
    """
    count_aggs = {
        "_count": RunningAggregate("sum", lit(1)),
        "_total": RunningAggregate("sum", lit(1), "all"),
    }
    counted_df = with_running_aggregates(
        quotes_df.distinct(), _BOOK, _ORDER, count_aggs, sized_like=quotes_df
    )
    numbered_df = checkpoint(counted_df.withColumn("_position", col("_count") - 1))
    max_daily_quotes = numbered_df.agg(F.max("_total")).first()[0] or 1
    block_sizes = explode(
        lit([1 << bit for bit in range(max_daily_quotes.bit_length())])
    )

    next_position_agg = {"_next": RunningAggregate("min", "_position", "after")}
    intervals_df = with_running_aggregates(
        numbered_df, [*_BOOK, "venue_id"], ["_position"], next_position_agg
    )
    block_size = col("_size")
    low = floor_div(col("_position") + block_size - 1, block_size)
    high = floor_div(coalesce("_next", "_total"), block_size)
    # Only the first and last blocks in [low, high) can lack a sibling to merge into a parent block.
    unpaired_blocks = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    blocks_df = (
        intervals_df.withColumn("_size", block_sizes)
        .filter(low < high)
        .withColumn("_block", explode(array_compact(unpaired_blocks)))
        .groupBy(*_BOOK, "_size", "_block")
        .agg(
            F.min(struct((-col("bid")).alias("negated"), "venue_id")).alias("_bid"),
            F.min(struct("ask", "venue_id")).alias("_ask"),
            count("*").alias("_venues"),
        )
    )

    probe_df = numbered_df.select(
        *_BOOK, *_ORDER, "_position", block_sizes.alias("_size")
    )
    probe_df = probe_df.withColumn("_block", floor_div("_position", block_size))
    return (
        lookup_join(
            probe_df, checkpoint(blocks_df), [*_BOOK, "_size", "_block"], "inner"
        )
        .groupBy("seq", "symbol", "ts")
        .agg(
            (-F.min("_bid")["negated"]).alias("best_bid"),
            F.min("_bid")["venue_id"].alias("bid_venue_id"),
            F.min("_ask")["ask"].alias("best_ask"),
            F.min("_ask")["venue_id"].alias("ask_venue_id"),
            F.sum("_venues").alias("venue_count"),
        )
    )
