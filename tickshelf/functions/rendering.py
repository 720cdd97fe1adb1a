"""Format timestamps, numbers and trades as strings, independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    translate,
)

from tickshelf.functions.columns import ColumnLike, as_column
from tickshelf.functions.times import SECOND, epoch_micros, period_start


def iso_text(ts: ColumnLike) -> Column:
    """Format a timestamp as ``2023-01-09T08:30:00.250750Z``, always with six fractional digits."""
    seconds = replace(_format_whole_seconds(ts), lit(" "), lit("T"))
    return concat(seconds, lit("."), _format_fractional_seconds(ts), lit("Z"))


def format_sql_timestamp(ts: ColumnLike) -> Column:
    """A time as SQL clients print it: ``2023-01-09 08:30:00.25075``, or ``...:00.0``."""
    fraction = regexp_replace(_format_fractional_seconds(ts), "0{1,5}$", "")
    return concat(_format_whole_seconds(ts), lit("."), fraction)


def format_client_timestamp(ts: ColumnLike) -> Column:
    """Format a timestamp as ISO 8601 truncated to milliseconds, followed by its full SQL form."""
    return concat(
        iso_text(period_start(ts, "millisecond")), lit(" - "), format_sql_timestamp(ts)
    )


def format_trade_line(formatted_ts: Column) -> Column:
    """Format a trade as ``EURO [price=50.125, amount=18.0, timestamp=<formatted_ts>]``.

    Line breaks in the symbol are replaced with spaces, and nulls are rendered as ``null``.
    """
    return concat(
        _format_nullable(translate("symbol", "\r\n", "  ")),
        lit(" [price="),
        _format_nullable("price"),
        lit(", amount="),
        _format_nullable("amount"),
        lit(", timestamp="),
        _format_nullable(formatted_ts),
        lit("]"),
    )


def _format_whole_seconds(ts: ColumnLike) -> Column:
    return period_start(ts, "second").cast("string")


def _format_fractional_seconds(ts: ColumnLike) -> Column:
    return lpad(pmod(epoch_micros(ts), lit(SECOND)).cast("string"), 6, "0")


def _format_nullable(value: ColumnLike) -> Column:
    return coalesce(as_column(value).cast("string"), lit("null"))
