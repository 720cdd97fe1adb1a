"""Tests for table reads: filtering, ordering, partition pruning and predicate pushdown."""

import pytest

from tests.support import (
    DECEMBER,
    FEBRUARY,
    HISTORICAL_TRADES,
    JANUARY,
    NOVEMBER,
    at,
    column,
    create_df,
    partitions_read,
    get_scanned_segments,
)
from tickshelf.functions.periods import between
from tickshelf.jobs.market_data import exceeds_trade_thresholds
from tickshelf.plans.workspace import Workspace
from tickshelf.tables import Layout, TableError, create_empty_table, create_table
from tickshelf.tables.sql import query_table


@pytest.fixture(scope="module")
def table(spark):
    name = Workspace.open(spark).name("trades")
    return create_table(
        name,
        create_df(spark, reversed(HISTORICAL_TRADES)),
        Layout(index_column="symbol"),
    )


@pytest.mark.parametrize(
    ("reading", "expected"),
    [("period_start", [2, 6, 10]), ("period_end", [2, 6, 10, 11])],
)
def test_filters_trades_by_time_range_and_thresholds(table, reading, expected):
    period = between("2022-12", "2023-02", reading)
    result_df = table.read(period, symbols=["EURO"]).filter(
        exceeds_trade_thresholds(49.99, 15.0)
    )

    assert sorted(column(result_df)) == expected
    assert partitions_read(result_df) == {DECEMBER, JANUARY, FEBRUARY}


def test_hour_filter_prunes_partitions_and_is_pushed_down_to_parquet(table, capsys):
    hour_df = table.read("2023-02-13T15")

    assert sorted(column(hour_df)) == [12, 13, 14]
    assert partitions_read(hour_df) == {FEBRUARY}
    hour_df.explain("formatted")
    assert "GreaterThanOrEqual(minute_key," in capsys.readouterr().out


@pytest.mark.parametrize(
    ("rest", "days"),
    [
        ("WHERE ts BETWEEN '2022-12' AND '2023-01-01'", 2),
        ("WHERE ts < '2022-12-01' OR '2023-02-01 23:59:59.999999' < ts", 2),
        ("WHERE ts <= '2022-12-01' OR ts >= '2023-02-01 23:59:59.999999'", 4),
        ("WHERE NOT (ts > '2023-01-02' OR symbol = 'OTHER') -- {a comment}", 4),
        ("WHERE ts IN ('2023-01-10 12:00', '2023-01-11', NULL);", 2),
        (f"WHERE symbol IN ('USD', 'euro', {', '.join(map(repr, 'abcdefghijk'))})", 2),
        ("WHERE symbol <> 'EURO' AND ts < '2023-01-12'", 2),
        ("WHERE NOT symbol <=> 'EURO'", 4),
        ("WHERE symbol = 'USD' AND ts > '2023-02' OR symbol > 'Z'", 1),
        ("WHERE symbol IS NULL", 10),
        ("WHERE symbol COLLATE UTF8_LCASE = 'usd'", 10),
        ("WHERE ts < '2022-12' OR price < 1", 10),
        (
            "WHERE ts < '2022-12' AND seq < (SELECT max(seq) FROM trades WHERE symbol = 'USD')",
            2,
        ),
        ("WHERE ts < '2022-12' AND (SELECT count(*) FROM trades) = 15", 10),
        (
            "a WHERE symbol = 'USD' AND EXISTS (SELECT 1 FROM trades b WHERE b.ts > a.ts)",
            10,
        ),
        (
            "WHERE symbol = 'USD' UNION ALL SELECT seq FROM trades WHERE ts > '2023-02-02'",
            2,
        ),
        ("WHERE false", 0),
    ],
)
def test_sql_predicates_prune_daily_segments(spark, table, rest, days):
    query = f"SELECT seq FROM trades {rest}"
    reference_session = spark.newSession()
    create_df(reference_session, HISTORICAL_TRADES).createTempView("trades")

    result_df = query_table(table, query)
    assert sorted(column(result_df)) == sorted(column(reference_session.sql(query)))
    assert len(get_scanned_segments(result_df)) == days


def test_sql_preserves_names_and_order_and_pushes_down_filters(table, capsys):
    query = """WITH late AS (SELECT * FROM trades WHERE ts > '2023-02-13 15:00')
               SELECT * FROM late ORDER BY seq DESC"""
    result_df = query_table(table, query)
    assert (result_df.columns, column(result_df)) == (table.schema.names, [15, 14, 13])
    result_df.explain("formatted")
    assert "GreaterThanOrEqual(minute_key," in capsys.readouterr().out


def test_inverted_time_range_returns_no_rows(table):
    assert table.read(between("2023-02", "2022-12")).isEmpty()


@pytest.mark.parametrize(
    ("symbols", "rows", "partitions"),
    [
        (["USD", "UNLISTED"], [5], {JANUARY}),
        ("USD", [5], {JANUARY}),
        (["UNLISTED"], [], set()),
        ([], [], set()),
    ],
)
def test_symbol_index_prunes_partitions(table, symbols, rows, partitions):
    result_df = table.read(symbols=symbols)
    assert column(result_df) == rows
    assert partitions_read(result_df) == partitions


def test_scans_order_by_timestamp_then_sequence(table):
    assert column(table.oldest_first()) == list(range(1, 16))
    assert column(table.newest_first()) == list(range(15, 0, -1))


@pytest.mark.parametrize(
    ("count", "partitions"),
    [
        (0, set()),
        (6, {FEBRUARY}),
        (10, {FEBRUARY, JANUARY}),
        (100, {FEBRUARY, JANUARY, DECEMBER, NOVEMBER}),
    ],
)
def test_newest_first_with_limit_scans_only_latest_partitions(table, count, partitions):
    latest_df = table.newest_first(count)
    assert column(latest_df) == list(range(15, 0, -1))[:count]
    assert partitions_read(latest_df) == partitions


def test_partition_sizes_and_latest_timestamp(table):
    assert column(table.partition_sizes().orderBy("partition_start"), "row_count") == [
        1,
        1,
        7,
        6,
    ]
    assert table.last_time() == at("2023-02-13 16:00")


def test_reads_from_empty_unindexed_table(spark, workspace):
    empty_table = create_empty_table(
        spark, workspace.name("empty"), create_df(spark, []).schema
    )

    assert empty_table.newest_first(5).isEmpty()
    assert empty_table.quarantine.read().isEmpty()
    assert empty_table.last_time() is None
    with pytest.raises(TableError, match="no symbol index"):
        empty_table.read(symbols=["EURO"])
