"""Decoding the trade reports that each venue sends in its own format and units."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    least,
    lit,
    md5,
    regexp_replace,
    size,
    split,
    struct,
    try_multiply,
    when,
)

from tickshelf.functions.times import from_epoch_micros, datetime_to_micros
from tickshelf.plans.lookups import fits_broadcast, lookup_join

OK = "ok"

# Trade report fields, in CSV column order.
_FIELDS = ("ticker", "price", "amount", "time")
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"
# Spark would parse an unquoted -0 as the valid string "0", so it is rewritten to stay negative.
_NEGATIVE_ZERO = r'("(?:price|amount|time)"\s*:\s*)-0'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class VenueDecoder:
    """Decodes raw messages into trades using each venue's units and ticker-to-symbol mapping."""

    def __init__(self, venues: DataFrame, tickers: DataFrame) -> None:
        unit_columns = ["price_divisor", "amount_divisor", "clock_micros"]
        is_supported = col("wire_format").isin("csv", "json") & (
            least(*unit_columns) >= 1
        )
        self._venues = venues.filter(is_supported).select(
            "venue_id", "wire_format", *unit_columns
        )
        self._tickers = tickers.select("venue_id", "ticker", "symbol")
        self._venues_fit = fits_broadcast(self._venues)
        self._tickers_fit = fits_broadcast(self._tickers)

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add a ``status`` to each message and, if it is ``ok``, the decoded trade columns.

        The trade columns are ``symbol``, ``price``, ``amount`` and ``ts``. An invalid message gets
        the first matching status of ``unknown_venue``, ``malformed``, ``bad_time`` (after year
        9999) and ``unknown_ticker``. A bad payload never fails the job.
        """
        payload = col("payload")
        wire_format = col("wire_format")
        fields = coalesce(
            _csv_fields(col("_parts")), _json_fields(col("_json"), payload)
        )
        parsed_df = (
            lookup_join(
                messages, self._venues, ["venue_id"], broadcast=self._venues_fit
            )
            .withColumn("_parts", when(wire_format == "csv", split(payload, ",")))
            .withColumn("_json", when(wire_format == "json", _parse_json(payload)))
            .withColumn("_fields", fields)
            .withColumn("ticker", col("_fields.ticker"))
        )
        enriched_df = lookup_join(
            parsed_df,
            self._tickers,
            ["venue_id", "ticker"],
            broadcast=self._tickers_fit,
        )

        price, amount, time = (col("_fields")[name] for name in _FIELDS[1:])
        checks = (field.rlike(_UNSIGNED_INT_PATTERN) for field in (price, amount, time))
        is_well_formed = reduce(and_, checks, col("ticker").isNotNull()).eqNullSafe(
            True
        )
        micros = try_multiply(time.try_cast("long"), "clock_micros")
        status = (
            when(wire_format.isNull(), "unknown_venue")
            .when(~is_well_formed, "malformed")
            .when(
                micros.isNull() | (micros > datetime_to_micros(datetime.max)),
                "bad_time",
            )
            .when(col("symbol").isNull(), "unknown_ticker")
            .otherwise(OK)
        )
        trade = {
            "symbol": col("symbol"),
            "price": price.try_cast("long") / col("price_divisor"),
            "amount": amount.try_cast("long") / col("amount_divisor"),
            "ts": from_epoch_micros(micros),
        }
        return enriched_df.withColumn("status", status).select(
            *messages.columns,
            "status",
            *(
                when(col("status") == OK, value).alias(name)
                for name, value in trade.items()
            ),
        )


def _csv_fields(parts: Column) -> Column:
    """Return the CSV fields as a struct of strings, or null unless there are exactly four."""
    fields = (get(parts, position).alias(name) for position, name in enumerate(_FIELDS))
    return when(size(parts) == len(_FIELDS), struct(*fields))


def _parse_json(payload: Column) -> Column:
    """Parse the payload wrapped in a JSON array, with its digest appended as a sentinel.

    ``from_json`` stops after the first value and would accept any trailing text. With the wrapper,
    a payload that closes the array or is unterminated stops the parser from reaching the sentinel.
    The sentinel cannot be forged, because a payload cannot contain its own digest.
    """
    body = regexp_replace(payload, _NEGATIVE_ZERO, "$1-1")
    wrapped = concat(lit("["), body, lit(',{"digest":"'), md5(payload), lit('"}]'))
    fields_ddl = ", ".join(f"{name}: STRING" for name in (*_FIELDS, "digest"))
    return from_json(wrapped, f"ARRAY<STRUCT<{fields_ddl}>>", _STRICT_JSON)


def _json_fields(parsed: Column, payload: Column) -> Column:
    """Return the fields as strings, or null unless the payload is exactly one JSON object."""
    is_single_object = (size(parsed) == 2) & (get(parsed, 1)["digest"] == md5(payload))
    return when(is_single_object, get(parsed, 0).dropFields("digest"))
