"""Tests for timestamp arithmetic, period parsing, numeric checks and formatting."""

import math
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_micros

from tests.awkward_data import PERIOD_LITERALS
from tests.support import at, column, create_df, settings
from tickshelf.functions import times
from tickshelf.functions.numbers import (
    floor_div,
    is_above,
    is_finite,
    is_positive,
    log_ratio,
)
from tickshelf.functions.periods import (
    Period,
    between,
    parse_period_end,
    parse_period_start,
    parse_period,
)
from tickshelf.functions.rendering import (
    format_client_timestamp,
    iso_text,
    format_trade_line,
)
from tickshelf.tables.layout import (
    PARTITION_KEY,
    UNITS,
    Layout,
    partition_start,
    start_of,
)

TIMESTAMPS = [
    at("2023-03-12 02:30:00.250750"),
    at("2022-11-06 01:30:00"),
    at("2023-01-01 23:59:59.999999"),
    at("2023-01-02 00:00:00"),
    at("2024-02-29 12:00:00"),
    at("1969-12-31 23:59:59.999999"),
    at("1582-10-10 10:00:00"),
    at("9999-12-31 23:59:59.999999"),
]


@pytest.fixture
def moments(spark):
    return create_df(spark, [(ts,) for ts in TIMESTAMPS], "ts TIMESTAMP_NTZ")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_conversions_ignore_session_time_zone(spark, moments, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        micros = times.epoch_micros("ts")
        converted_df = moments.repartition(1).select(
            micros,
            times.from_epoch_micros(micros),
            times.epoch_micros(timestamp_micros(micros)),
            times.utc_date("ts"),
            times.utc_hour("ts"),
            iso_text("ts"),
        )
        actual = sorted(map(tuple, converted_df.collect()))

    assert actual == [
        (
            times.datetime_to_micros(ts),
            ts,
            times.datetime_to_micros(ts),
            ts.date(),
            ts.hour,
            ts.isoformat(timespec="microseconds") + "Z",
        )
        for ts in sorted(TIMESTAMPS)
    ]


@pytest.mark.parametrize("unit", UNITS)
def test_spark_and_python_compute_same_partition_key(moments, unit):
    layout = Layout(unit=unit)
    keyed_df = layout.with_keys(moments).select(
        "ts", PARTITION_KEY, partition_start(), times.period_start("ts", unit)
    )
    for ts, key, start_from_key, start_from_ts in keyed_df.collect():
        assert key == layout.key_of(ts)
        assert start_from_key == start_from_ts == start_of(key)


@given(st.datetimes(min_value=datetime(2, 1, 1)), st.sampled_from(UNITS))
def test_partitions_are_contiguous_and_non_overlapping(ts, unit):
    layout = Layout(unit=unit)
    key = layout.key_of(ts)
    start = start_of(key)

    assert start <= ts
    assert layout.key_of(start) == key > layout.key_of(start - times.TICK)
    assert unit != "week" or start.weekday() == 0


def test_timezone_aware_datetime_is_converted_to_utc():
    assert Layout(unit="hour").key_of(at("2023-01-01 00:30+02:00")) == 2022123122


@pytest.mark.parametrize(
    ("literal", "start", "end"),
    [
        ("2023", "2023-01-01", "2024-01-01"),
        ("2022-12", "2022-12-01", "2023-01-01"),
        ("2024-02", "2024-02-01", "2024-03-01"),
        ("2023-02-28", "2023-02-28", "2023-03-01"),
        ("2023-02-13T15", "2023-02-13 15:00", "2023-02-13 16:00"),
        ("2023-02-13T15:59", "2023-02-13 15:59", "2023-02-13 16:00"),
        ("2023-02-13T15:04:05", "2023-02-13 15:04:05", "2023-02-13 15:04:06"),
    ],
)
def test_literal_parses_to_full_period(literal, start, end):
    assert parse_period(literal) == Period(at(start), at(end))


MALFORMED_PERIODS = [
    "",
    "23",
    "2023-1",
    " 2023",
    "2023\n",
    "2023-02-30",
    "2023-02-13T24",
    "٢٠٢٣",
    "9999",
]


@pytest.mark.parametrize("literal", MALFORMED_PERIODS)
def test_malformed_literals_are_rejected(literal):
    with pytest.raises(ValueError, match="not a period"):
        parse_period(literal)


def test_spark_period_parsing_matches_python(spark):
    literals = [
        *PERIOD_LITERALS,
        *MALFORMED_PERIODS,
        "2023-02-13T15:04:60",
        "2023-02-13T15:04:05.1",
    ]
    df = create_df(spark, [(literal,) for literal in literals], "text STRING")
    periods_df = df.select("text", parse_period_start("text"), parse_period_end("text"))
    for text, start, end in periods_df.collect():
        try:
            expected = parse_period(text)
        except ValueError:
            expected = Period(None, None)
        assert Period(start, end) == expected, text


def test_between_supports_two_upper_bound_modes():
    assert between("2022-12", "2023-02").end == at("2023-02-01") + timedelta(
        microseconds=1
    )
    assert between("2022-12", "2023-02", "period_end").end == at("2023-03-01")
    with pytest.raises(ValueError, match="reading"):
        between("2022-12", "2023-02", "both")


def test_shift_returns_null_on_timestamp_overflow(moments):
    shifted_df = moments.select(
        times.shift("ts", 6 * times.SECOND), times.shift("ts", 2**63 - 1)
    )
    assert tuple(shifted_df.first()) == (TIMESTAMPS[0] + timedelta(seconds=6), None)


def test_numeric_checks_handle_nan_and_infinity(spark):
    values = [-math.inf, -1.0, 0.0, 2.0, math.inf, math.nan, None]
    df = create_df(spark, [(value,) for value in values], "x DOUBLE")

    assert column(df.filter(is_finite("x")), "x") == [-1.0, 0.0, 2.0]
    assert column(df.filter(is_positive("x")), "x") == [2.0]
    assert column(df.filter(is_above("x", 0.0)), "x") == [2.0, math.inf]


def test_floor_division_is_exact_for_negative_and_large_numbers(spark):
    values = [-11, -10, -1, 0, 9, 2**62 + 1]
    df = create_df(spark, [(value,) for value in values], "x BIGINT")
    assert column(df.select(floor_div("x", 10).alias("q")), "q") == [
        x // 10 for x in values
    ]


def test_log_ratio_handles_ratios_outside_double_range(spark):
    df = create_df(
        spark, [(3.0, 2.0), (1e-300, 1e300), (1.0, None)], "a DOUBLE, b DOUBLE"
    )
    expected = [math.log(1.5), -600 * math.log(10), None]
    assert column(df.select(log_ratio("a", "b").alias("r")), "r") == pytest.approx(
        expected
    )


def test_formats_trade_lines(spark):
    trades_df = create_df(
        spark,
        [
            (1, "EURO", 50.125, 18.0, at("2023-01-09 08:30:00.250750")),
            (2, "a\r\nb", math.nan, -0.5, at("2023-01-09 08:30:00")),
            (3, None, None, None, None),
        ],
    )
    assert column(
        trades_df.select(
            format_trade_line(format_client_timestamp("ts")).alias("line")
        ),
        "line",
    ) == [
        "EURO [price=50.125, amount=18.0, "
        "timestamp=2023-01-09T08:30:00.250000Z - 2023-01-09 08:30:00.25075]",
        "a  b [price=NaN, amount=-0.5, "
        "timestamp=2023-01-09T08:30:00.000000Z - 2023-01-09 08:30:00.0]",
        "null [price=null, amount=null, timestamp=null]",
    ]
