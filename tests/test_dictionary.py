"""Tests for symbol dictionary encoding."""

import pytest

from tests.awkward_data import EDGE_CASE_SYMBOLS
from tests.support import (
    HISTORICAL_TRADES,
    LATE_TRADES,
    collect_sorted_by_seq,
    create_df,
)
from tickshelf.tables import SymbolDictionary


def test_ids_are_stable_and_assigned_in_first_seen_order(spark, workspace):
    table_name = workspace.name("symbols")
    SymbolDictionary(spark, table_name).extend(
        create_df(spark, reversed(HISTORICAL_TRADES)), "history"
    )
    dictionary = SymbolDictionary(spark, table_name)
    for _ in range(2):
        dictionary.extend(
            create_df(spark, [*LATE_TRADES, (0, "OTHER", 1.0, 1.0, None)]), "feed"
        )

    assert sorted(
        map(tuple, dictionary.entries().collect()), key=lambda entry: entry[1]
    ) == [
        ("EURO", 0, 1, "history"),
        ("USD", 1, 5, "history"),
        ("euro", 2, 7, "history"),
        ("OTHER", 3, 12, "history"),
        ("GBP", 4, 18, "feed"),
    ]
    assert dictionary.ids_of(["GBP", "EURO", "UNLISTED"]) == [0, 4]


def test_encode_decode_round_trip(spark, workspace, any_slicing):
    symbols = [*EDGE_CASE_SYMBOLS, *["EURO"] * 100, *map(str, range(100))]
    df = create_df(spark, enumerate(symbols), "seq BIGINT, ticker STRING")
    dictionary = SymbolDictionary(spark, workspace.name("symbols"))
    dictionary.extend(df, "test", column="ticker")

    encoded_df = dictionary.encode(df, "ticker")
    assert encoded_df.columns == ["seq", "symbol_id"]
    assert {row.symbol_id for row in encoded_df.collect()} == {
        None,
        *range(len(set(symbols)) - 1),
    }
    decoded_df = dictionary.decode(encoded_df, "ticker").drop("symbol_id")
    assert collect_sorted_by_seq(decoded_df) == list(enumerate(symbols))


def test_encode_raises_on_unknown_symbol(spark, workspace):
    dictionary = SymbolDictionary(spark, workspace.name("symbols"))
    dictionary.extend(create_df(spark, HISTORICAL_TRADES), "history")
    with pytest.raises(Exception, match="no id for GBP"):
        dictionary.encode(create_df(spark, LATE_TRADES)).collect()
