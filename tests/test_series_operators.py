"""Tests for time-series operators, checked against pure Python reference implementations."""

from datetime import timedelta
from random import Random

import pytest

from tests.support import at, create_df, settings
from tickshelf.functions.times import HOUR
from tickshelf.operators.asof import asof_join
from tickshelf.operators.gaps import fill_grid, find_gaps
from tickshelf.operators.latest import last_per_key
from tickshelf.operators.numbering import number_rows
from tickshelf.operators.order_book import MAX_COLUMN_VENUES, consolidate_quotes
from tickshelf.operators.range_join import join_time_ranges
from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.operators.smoothing import with_ema
from tickshelf.operators.trailing import with_trailing_aggregates

START = at("2023-01-31 21:00")
SCHEMA = "ts TIMESTAMP_NTZ, seq BIGINT, symbol STRING, value DOUBLE"


def generate_ticks(seed, count=400, values=(None, 1.0, 2.5, -4.0, 1e3)):
    """Generate shuffled ticks spanning midnight, skewed toward one symbol and one timestamp."""
    rng = Random(seed)

    def random_timestamp():
        offset = timedelta(
            minutes=20 * rng.randrange(20), microseconds=rng.choice([0, 1])
        )
        return START + rng.choice([offset, offset, timedelta(hours=2)])

    symbols = ["EURO", "EURO", "EURO", "USD", None]
    rows = [
        (random_timestamp(), seq, rng.choice(symbols), rng.choice(values))
        for seq in range(count)
    ]
    return rng.sample(rows, count)


def get_non_null_values(rows):
    return [value for *_, value in sorted(rows) if value is not None]


def test_running_aggregates(spark, any_slicing):
    rows = generate_ticks(1)
    aggregates = {"sum": sum, "min": min, "max": max, "last": lambda values: values[-1]}
    frames = {
        "so_far": lambda other, current: other <= current,
        "before": lambda other, current: other < current,
        "after": lambda other, current: other > current,
        "all": lambda other, current: True,
    }
    columns = {
        f"{aggregate}_{frame}": RunningAggregate(aggregate, "value", frame)
        for aggregate in aggregates
        for frame in frames
        if aggregate != "last" or frame in ("so_far", "before")
    }
    actual = with_running_aggregates(
        create_df(spark, rows, SCHEMA), ["symbol"], ["ts", "seq"], columns
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        series = [other for other in rows if other[2] == row.symbol]
        for name, spec in columns.items():
            values = get_non_null_values(
                other for other in series if frames[spec.over](other[:2], row[:2])
            )
            assert row[name] == (
                aggregates[spec.aggregate](values) if values else None
            ), name


@pytest.mark.parametrize(
    ("aggregate", "over"), [("avg", "all"), ("sum", "near"), ("last", "all")]
)
def test_rejects_unsupported_running_aggregates(aggregate, over):
    with pytest.raises(ValueError):
        RunningAggregate(aggregate, "value", over)


def test_number_rows_returns_consecutive_numbers_in_sort_order(spark, any_slicing):
    rows = generate_ticks(2)
    actual = number_rows(
        create_df(spark, rows, SCHEMA), ["ts", "seq"], "n", first=2**40
    ).collect()
    assert list(map(tuple, actual)) == [
        (*row, n) for n, row in enumerate(sorted(rows), 2**40)
    ]


def test_number_rows_shuffles_once_without_range_partitioning(spark, any_slicing):
    numbered_df = number_rows(
        create_df(spark, generate_ticks(2), SCHEMA), ["ts", "seq"], "n"
    )
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
    assert plan.count("Exchange") - plan.count("Exchange RoundRobin") == 1


def test_asof_join(spark, any_slicing):
    rows = [
        *generate_ticks(3),
        (None, 1_000, "EURO", 0.0),
        (START - timedelta(1), 1_001, "EURO", 0.0),
    ]
    states = generate_ticks(4, count=12)
    value_columns = {"state_seq": "seq", "state_value": "value"}
    duplicated_states_df = create_df(spark, states * 3, SCHEMA)
    actual = asof_join(
        create_df(spark, rows, SCHEMA), duplicated_states_df, ["symbol"], value_columns
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        candidates = [
            state
            for state in states
            if row.ts and row.symbol and state[2] == row.symbol and state[0] <= row.ts
        ]
        _, seq, _, value = max(candidates, default=[None] * 4)
        assert (row.state_seq, row.state_value) == (seq, value)


def test_trailing_aggregates(spark, any_slicing):
    rows = generate_ticks(5)
    columns = {
        "total": ("sum", "value"),
        "low": ("min", "value"),
        "high": ("max", "value"),
    }
    actual = with_trailing_aggregates(
        create_df(spark, rows, SCHEMA), ["symbol"], HOUR, columns
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        window_start = row.ts - timedelta(hours=1)
        series = [other for other in rows if other[2] == row.symbol]
        values = get_non_null_values(
            other for other in series if window_start < other[0] <= row.ts
        )
        expected = (
            (sum(values), min(values), max(values)) if values else (None, None, None)
        )
        assert (row.total, row.low, row.high) == expected


def test_trailing_sum_preserves_precision_after_large_value_leaves_window(spark):
    rows = [
        (START + timedelta(minutes=minutes), minutes, "EURO", value)
        for minutes, value in [(10, 1e30), (20, 1.0), (75, 2.0)]
    ]
    result_df = with_trailing_aggregates(
        create_df(spark, rows, SCHEMA), ["symbol"], HOUR, {"total": ("sum", "value")}
    )
    assert result_df.filter("seq = 75").first().total == 3.0


@pytest.mark.parametrize("weight", [0.001, 0.1, 1.0])
def test_ema_carries_state_across_slices_and_arrow_batches(spark, any_slicing, weight):
    rows = generate_ticks(6, values=(0.001, 1.0, 2.5, 1e9))
    ema_by_symbol, expected = {}, {}
    for _, seq, symbol, value in sorted(rows):
        expected[seq] = ema_by_symbol[symbol] = weight * value + (
            1 - weight
        ) * ema_by_symbol.get(symbol, value)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        ticks_df = create_df(spark, rows, SCHEMA)
        actual = with_ema(
            ticks_df, ["symbol"], ["ts", "seq"], "value", weight, "level"
        ).collect()
    assert len(actual) == len(rows)
    assert {row.seq: row.level for row in actual} == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("venues", [1, 5, 3 * MAX_COLUMN_VENUES])
def test_consolidated_quotes(spark, any_slicing, venues):
    rng = Random(venues)
    quotes = [
        (ts, seq, symbol or "", rng.randrange(venues) - 2, bid, bid + rng.randrange(3))
        for ts, seq, symbol, bid in generate_ticks(
            7, values=[float(bid) for bid in range(40, 60)]
        )
    ]
    books, expected = {}, {}
    for ts, seq, symbol, venue, bid, ask in sorted(quotes):
        book = books.setdefault((symbol, ts.date()), {})
        book[venue] = (bid, ask)
        bid_venue = min(book, key=lambda venue_id: (-book[venue_id][0], venue_id))
        ask_venue = min(book, key=lambda venue_id: (book[venue_id][1], venue_id))
        expected[seq] = (
            seq,
            symbol,
            ts,
            book[bid_venue][0],
            bid_venue,
            book[ask_venue][1],
            ask_venue,
            len(book),
        )

    schema = "ts TIMESTAMP_NTZ, seq BIGINT, symbol STRING, venue_id BIGINT, bid DOUBLE, ask DOUBLE"
    actual = consolidate_quotes(
        create_df(spark, quotes + quotes[:50], schema)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.values())


def test_range_join_handles_varying_range_lengths(spark, any_slicing):
    rows = generate_ticks(8, count=100)
    midpoint = START + timedelta(hours=2)
    half_widths = [
        timedelta(microseconds=1),
        *map(timedelta, (0, 0.1, 200, 50_000, 700_000)),
    ]
    bounds = [
        (midpoint - half_width, midpoint + half_width) for half_width in half_widths
    ] + [(midpoint, START)]
    ranges = [
        (f"{symbol} {start} {end}", symbol, start, end)
        for symbol in ("EURO", "GBP", None)
        for start, end in bounds
    ]
    schema = (
        "name STRING, symbol STRING, range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ"
    )
    joined_df = join_time_ranges(
        create_df(spark, rows, SCHEMA), create_df(spark, ranges, schema), "symbol"
    )

    assert sorted((row.name, row.seq) for row in joined_df.collect()) == sorted(
        (name, seq)
        for name, range_symbol, start, end in ranges
        for ts, seq, symbol, _ in rows
        if start <= ts < end and range_symbol in (None, symbol)
    )


def test_last_per_key_returns_entire_latest_row(spark):
    rows = generate_ticks(9)
    actual = last_per_key(
        create_df(spark, rows, SCHEMA), ["symbol"], ["ts", "seq"]
    ).collect()
    assert {row.symbol: tuple(row) for row in actual} == {
        row[2]: row for row in sorted(rows)
    }


def test_find_gaps_reports_only_gaps_exceeding_threshold(spark):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    timestamps = {
        "a": [START, START + hour, START + 2 * hour + microsecond],
        "b": [START],
    }
    rows = [(ts, 0, symbol, None) for symbol in timestamps for ts in timestamps[symbol]]

    actual = find_gaps(create_df(spark, rows, SCHEMA), ["symbol"], "ts", HOUR).collect()
    assert sorted(map(tuple, actual)) == [
        ("a", START + hour, START + 2 * hour + microsecond, HOUR + 1),
        ("b", START, None, 2 * HOUR + 1),
    ]


def test_fill_grid_interpolates_and_forward_fills_long_gap(spark):
    hours = 10_000
    rows = [
        (START, 0, "a", 0.0),
        (START + timedelta(hours=hours), 1, "a", float(hours)),
    ]

    actual = sorted(
        fill_grid(
            create_df(spark, rows, SCHEMA), ["symbol"], "ts", "value", HOUR
        ).collect()
    )
    grid = [START + timedelta(hours=hour) for hour in range(hours + 1)]
    assert [row.step_start for row in actual] == grid
    assert [row.interpolated for row in actual] == pytest.approx(list(range(hours + 1)))
    assert [row.carried for row in actual] == [0.0] * hours + [hours]
    assert sum(row.row_count for row in actual) == 2
