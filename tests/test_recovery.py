"""Crash recovery tests: an interrupted write exposes no partial data, and a retry completes it."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_table, run_sql
from tests.support import (
    FEBRUARY,
    HISTORICAL_TRADES,
    JANUARY,
    LATE_TRADES,
    assert_index_matches_table,
    at,
    collect_sorted_by_seq,
    column,
    files_on_disk,
    create_df,
    is_in_time_order,
)
from tickshelf.jobs import equivalent_sql
from tickshelf.jobs.broker.closing import restate_closed_days
from tickshelf.jobs.storage.retention import roll_up
from tickshelf.tables import (
    Layout,
    SymbolDictionary,
    TableError,
    append,
    compact,
    compact_index,
    create_table,
    drop_before,
    insert,
    merge,
    recover,
    table_exists,
    update,
)
from tickshelf.tables.catalog import CatalogTable
from tickshelf.tables.commits import commit
from tickshelf.tables.side_tables import DeduplicatedTable
from tickshelf.tables.state import Changes

INDEXED_LAYOUT = Layout(index_column="symbol")

# Creates two partitions and forces a rewrite of one day in each of two existing partitions.
BATCH = [*LATE_TRADES, (19, "GBP", 1.0, 1.0, at("2023-02-13"))]


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_after(
    statement: str, occurrence: int = 1, of: str = "trades"
) -> Iterator[None]:
    """Simulate a crash right after the given catalog statement runs on the table ``of``."""
    original = getattr(CatalogTable, statement)
    calls = []

    def run_then_crash(storage, *args, **kwargs):
        original(storage, *args, **kwargs)
        if storage.name.endswith(f".{of}"):
            calls.append(statement)
            if len(calls) == occurrence:
                raise Stopped

    with patch.object(CatalogTable, statement, run_then_crash), pytest.raises(Stopped):
        yield


@contextmanager
def stopped_before_partitions_are_registered() -> Iterator[None]:
    """Simulate a crash after the first insert writes its files, before the catalog is updated."""

    def write_files_only(storage, df, overwrite=False):
        schema = storage.spark.table(storage.name).schema
        typed_df = df.select(*(df[field.name].cast(field.dataType) for field in schema))
        outer_cols = [storage.grouping.column] if storage.grouping else []
        typed_df.write.parquet(
            storage.location(), "append", [*outer_cols, storage.partition_column]
        )
        raise Stopped

    with patch.object(CatalogTable, "insert", write_files_only), pytest.raises(Stopped):
        yield


@pytest.fixture
def table(spark, workspace):
    return create_table(
        workspace.name("trades"), create_df(spark, HISTORICAL_TRADES), INDEXED_LAYOUT
    )


def assert_table_state(table, expected_rows):
    """Assert the table has the expected rows, a consistent index and no orphaned files."""
    assert collect_sorted_by_seq(table.read()) == expected_rows
    assert table.spark.read.parquet(table.storage.location()).count() == len(
        expected_rows
    )
    assert sorted(files_on_disk(table.storage)) == table.snapshot().partitions
    assert is_in_time_order(table)
    assert_index_matches_table(table)


@pytest.mark.parametrize(
    ("stop", "visible"),
    [
        (("set_property", 1), HISTORICAL_TRADES),
        (("insert", 1), HISTORICAL_TRADES),
        (("set_property", 2), None),
        (("drop_partitions", 1), None),
        (("rename_partition", 1), None),
        (("rename_partition", 2), HISTORICAL_TRADES + BATCH),
        (("drop_partitions", 1, "trades__index"), HISTORICAL_TRADES + BATCH),
        (("insert", 1, "trades__index"), HISTORICAL_TRADES + BATCH),
    ],
)
def test_interrupted_merge_is_atomic_and_completes_on_retry(
    spark, table, stop, visible
):
    with stopped_after(*stop):
        merge(table, create_df(spark, BATCH))

    if visible is None:
        with pytest.raises(TableError, match="being exchanged"):
            table.read()
    else:
        assert collect_sorted_by_seq(table.read()) == visible
        filtered_df = table.read(symbols=["USD", "GBP"])
        assert collect_sorted_by_seq(filtered_df) == [
            row for row in visible if row[1] in ("USD", "GBP")
        ]
        assert_index_matches_table(table)

    merge(table, create_df(spark, BATCH))
    assert_table_state(table, HISTORICAL_TRADES + BATCH)


@pytest.mark.parametrize("stop", [("set_property", 2), ("insert", 1, "trades__index")])
def test_lookup_includes_appended_rows_when_index_is_stale(spark, table, stop):
    stale_snapshot = table.snapshot()
    with stopped_after(*stop):
        append(table, create_df(spark, BATCH))
    assert sorted(column(table.read(symbols=["GBP"]))) == [18, 19]
    assert_index_matches_table(table)

    recover(table)
    assert_index_matches_table(table)
    with pytest.raises(TableError, match="during the read"):
        table.index.entries(stale_snapshot)


def test_orphaned_files_are_discarded_on_retry(spark, table):
    with stopped_before_partitions_are_registered():
        merge(table, create_df(spark, BATCH))

    merge(table, create_df(spark, BATCH))
    assert_table_state(table, HISTORICAL_TRADES + BATCH)


def test_uncommitted_append_is_discarded_after_interrupted_rollback(spark, table):
    with stopped_after("insert"):
        append(table, create_df(spark, BATCH))
    with stopped_after("insert"):
        recover(table)

    new_trade = (20, "USD", 1.0, 1.0, at("2023-03-05"))
    append(table, create_df(spark, [new_trade]))
    assert_table_state(table, [*HISTORICAL_TRADES, new_trade])


@pytest.mark.parametrize("statement", ["insert", "rename_partition"])
def test_interrupted_update_is_applied_exactly_once(table, statement):
    def double_amounts():
        update(table, "true", {"amount": "amount * 2"}, label="split")

    with stopped_after(statement):
        double_amounts()
    double_amounts()
    assert_table_state(
        table, [(*row[:3], 2 * row[3], row[4]) for row in HISTORICAL_TRADES]
    )


def test_interrupted_compaction_preserves_all_rows(spark, table):
    append(table, create_df(spark, BATCH))
    with stopped_after("drop_partitions"):
        compact(table)

    assert compact(table) == []
    assert_table_state(table, HISTORICAL_TRADES + BATCH)


def test_interrupted_drop_hides_partitions_immediately(table):
    with stopped_after("set_property"):
        drop_before(table, "2023")
    assert collect_sorted_by_seq(table.read()) == HISTORICAL_TRADES[2:]

    assert recover(table).partitions == [JANUARY, FEBRUARY]
    assert_table_state(table, HISTORICAL_TRADES[2:])


def test_interrupted_table_creation_restarts_from_scratch(spark, workspace):
    name = workspace.name("trades")
    with stopped_after("insert", of="trades__index"):
        create_table(
            name,
            create_df(spark, [*LATE_TRADES, (99, None, None, None, None)]),
            INDEXED_LAYOUT,
        )
    assert not table_exists(spark, name)

    table = create_table(
        name, create_df(spark, HISTORICAL_TRADES), INDEXED_LAYOUT, if_absent=True
    )
    assert_table_state(table, HISTORICAL_TRADES)
    assert table.quarantine.read().isEmpty()


def test_commit_on_stale_state_is_rejected(table):
    stale_state = recover(table).state
    drop_before(table, "2023")
    with pytest.raises(TableError, match="Another writer"):
        commit(table, stale_state, Changes(dropped=[JANUARY]))


def test_commit_rolled_back_by_concurrent_writer_is_not_published(spark, table):
    original_insert = CatalogTable.insert

    def insert_with_concurrent_recovery(storage, *args, **kwargs):
        original_insert(storage, *args, **kwargs)
        recover(table)

    with (
        patch.object(CatalogTable, "insert", insert_with_concurrent_recovery),
        pytest.raises(TableError, match="Another writer"),
    ):
        update(table, "true", {"price": "0"})
    assert_table_state(table, HISTORICAL_TRADES)


def test_merge_tolerates_cache_eviction(spark, table):
    original_insert = CatalogTable.insert

    def clear_cache_then_insert(storage, *args, **kwargs):
        spark.catalog.clearCache()
        original_insert(storage, *args, **kwargs)

    with patch.object(CatalogTable, "insert", clear_cache_then_insert):
        merge(table, create_df(spark, HISTORICAL_TRADES + BATCH))
    assert_table_state(table, HISTORICAL_TRADES + BATCH)


def test_interrupted_rollup_counts_each_trade_exactly_once(spark, workspace, table):
    name = workspace.name("summaries")
    with stopped_after("set_property", 4, of="summaries"):
        roll_up(table, name, "2023-02")
    assert collect_sorted_by_seq(table.read()) == HISTORICAL_TRADES

    merge(table, create_df(spark, LATE_TRADES[:1]))
    roll_up(table, name, "2023-02")
    merge(table, create_df(spark, [(20, "USD", 1.0, 1.0, at("2023-01-10 18:00"))]))
    summaries_df = roll_up(table, name, "2023-02").read()

    assert collect_sorted_by_seq(table.read()) == HISTORICAL_TRADES[9:]
    assert sum(column(summaries_df, "trade_count")) == 9 + 2
    assert sum(column(summaries_df.filter("symbol = 'USD'"), "volume")) == 18.0


def test_interrupted_dictionary_extension_leaves_no_id_gaps(spark, workspace):
    dictionary = SymbolDictionary(spark, workspace.name("symbols"))
    with stopped_before_partitions_are_registered():
        dictionary.extend(create_df(spark, HISTORICAL_TRADES), "history")
    assert dictionary.entries().isEmpty()

    dictionary.extend(create_df(spark, LATE_TRADES), "feed")
    ids_df = dictionary.entries().select("symbol", "symbol_id")
    assert dict(ids_df.collect()) == {"USD": 0, "GBP": 1}


@pytest.mark.parametrize(
    "stop",
    [("insert", 1, "trades__quarantine"), ("insert", 1), ("rename_partition", 1)],
)
def test_interrupted_insert_without_sequence_column_is_idempotent(
    spark, workspace, stop
):
    def create_df_without_seq(rows):
        return create_df(spark, rows).drop("seq")

    layout = Layout(sequence_column=None, index_column="symbol")
    table = create_table(
        workspace.name("trades"), create_df_without_seq(HISTORICAL_TRADES), layout
    )
    batch_df = create_df_without_seq([*BATCH, (99, "EURO", 1.0, 1.0, None)] * 2)
    with stopped_after(*stop):
        insert(table, batch_df, 1)
    for _ in range(2):
        insert(table, batch_df, 1)

    expected = [row[1:] for row in HISTORICAL_TRADES + BATCH * 2]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        expected, key=str
    )
    assert table.quarantine.read().count() == 2
    assert_index_matches_table(table)


def test_interrupted_side_table_compaction_does_not_lose_or_duplicate_rows(
    spark, workspace
):
    side_table = DeduplicatedTable(
        spark, workspace.name("aside"), create_df(spark, []).schema, "seq"
    )
    side_table.add(create_df(spark, HISTORICAL_TRADES))
    side_table.add(create_df(spark, LATE_TRADES))
    with stopped_before_partitions_are_registered():
        side_table.compact(keep=col("seq") > 9)
    assert collect_sorted_by_seq(side_table.read()) == HISTORICAL_TRADES + LATE_TRADES

    with stopped_after("insert", of="aside"):
        side_table.compact(keep=col("seq") > 2)
    assert (
        collect_sorted_by_seq(side_table.read()) == HISTORICAL_TRADES[2:] + LATE_TRADES
    )
    side_table.compact()
    assert (
        collect_sorted_by_seq(side_table.read()) == HISTORICAL_TRADES[2:] + LATE_TRADES
    )
    assert side_table.storage.files().count() == 1


def test_side_table_auto_compacts_small_appends_into_one_file(spark, workspace):
    side_table = DeduplicatedTable(
        spark, workspace.name("aside"), spark.range(0).schema, "id"
    )
    for row_id in range(15):
        side_table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert sorted(row.id for row in side_table.read().collect()) == list(range(15))
    assert side_table.storage.files().count() == 1


def test_interrupted_index_compaction_keeps_index_consistent(spark, table):
    merge(
        table, create_df(spark, [new_trade := (16, "GBP", 1.0, 1.0, at("2023-02-20"))])
    )
    with stopped_after("insert", of="trades__index"):
        compact_index(table)
    assert_index_matches_table(table)

    compact_index(table)
    assert_table_state(table, [*HISTORICAL_TRADES, new_trade])
    assert table.index.storage.files().count() == 4


def test_restatement_matches_sql_after_crash_at_each_stage(
    spark, workspace, awkward_dir
):
    def run():
        return restate_closed_days(spark, awkward_dir, database=workspace.database)

    stages = [
        "daily_books",
        "booked_trades__index",
        "booked_trades__corrections",
        "daily_books",
    ]
    for table_name in stages:
        with stopped_after("insert", of=table_name):
            run()
    assert_same_table(
        run().toArrow(), run_sql(awkward_dir, equivalent_sql(restate_closed_days))
    )
