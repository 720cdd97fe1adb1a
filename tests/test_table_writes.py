"""Tests for append, merge, update and retention, including which files each write rewrites."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest.mock import patch

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import (
    DECEMBER,
    FEBRUARY,
    HISTORICAL_TRADES,
    JANUARY,
    LATE_TRADES,
    MARCH,
    NOVEMBER,
    OCTOBER,
    assert_index_matches_table,
    at,
    collect_sorted_by_seq,
    column,
    files_on_disk,
    create_df,
    is_in_time_order,
    get_changed_segments,
    settings,
)
from tickshelf.plans.settings import MAX_FILE_ROWS
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.synthetic import random_trades
from tickshelf.tables import (
    Layout,
    TableError,
    TimeSeriesTable,
    append,
    append_newer,
    apply_corrections,
    compact,
    create_empty_table,
    create_table,
    drop_before,
    drop_periods,
    expire,
    insert,
    merge,
    unmatched_corrections,
    update,
    upsert,
)
from tickshelf.tables.catalog import CatalogTable
from tickshelf.tables.corrections import _target_range_filter
from tickshelf.tables.symbol_index import SymbolIndex

NULL_TIMESTAMP_TRADE = (99, "EURO", 1.0, 1.0, None)


@pytest.fixture
def table(spark, workspace):
    layout = Layout(index_column="symbol")
    return create_table(
        workspace.name("trades"), create_df(spark, HISTORICAL_TRADES), layout
    )


def get_changed_partitions(before, storage):
    """Return the keys of the partitions whose files differ from ``before``."""
    after = files_on_disk(storage)
    return {key for key in before | after if before.get(key) != after.get(key)}


def has_removed_files(before, storage):
    after = files_on_disk(storage)
    return any(files - after.get(key, set()) for key, files in before.items())


def test_merge_rewrites_only_affected_partitions(spark, table):
    files = files_on_disk(table.storage)
    index_files = files_on_disk(table.index.storage)
    merge(table, create_df(spark, [*LATE_TRADES, *LATE_TRADES, NULL_TIMESTAMP_TRADE]))

    assert column(table.oldest_first()) == [17, *range(1, 7), 16, *range(7, 16), 18]
    assert get_changed_partitions(files, table.storage) == {OCTOBER, JANUARY, MARCH}
    assert get_changed_partitions(index_files, table.index.storage) == {
        OCTOBER,
        JANUARY,
        MARCH,
    }
    assert is_in_time_order(table)
    assert_index_matches_table(table)

    files = files_on_disk(table.storage)
    assert (
        merge(
            table,
            create_df(spark, [*HISTORICAL_TRADES, *LATE_TRADES, NULL_TIMESTAMP_TRADE]),
        ).changes.keys
        == []
    )
    assert files_on_disk(table.storage) == files
    assert column(table.quarantine.read()) == [99]


def test_late_or_updated_row_rewrites_only_its_daily_segment(spark, table):
    files = files_on_disk(table.storage, level=1)
    merge(table, create_df(spark, [(16, "GBP", 1.0, 1.0, at("2023-01-10 11:59:59"))]))
    update(table, "seq = 12", {"symbol": "'GBP'"})

    assert get_changed_segments(files, table.storage) == {2023011000, 2023021300}
    assert is_in_time_order(table)
    assert_index_matches_table(table)


def test_merge_rewrites_only_affected_hourly_segment(spark, workspace):
    table = create_table(
        workspace.name("busy"),
        create_df(spark, HISTORICAL_TRADES),
        Layout(segment_unit="hour"),
    )
    files = files_on_disk(table.storage, level=1)
    merge(table, create_df(spark, [(16, "GBP", 1.0, 1.0, at("2023-02-13 15:10"))]))

    assert get_changed_segments(files, table.storage) == {2023021315}
    assert table.snapshot().partitions == [NOVEMBER, DECEMBER, JANUARY, FEBRUARY]


@pytest.mark.parametrize("write", ["upsert", "merge", "drop"])
def test_stale_read_after_rewrite_fails_instead_of_losing_rows(spark, workspace, write):
    table = create_table(
        workspace.name("board"),
        create_df(spark, [*HISTORICAL_TRADES[4:6], HISTORICAL_TRADES[-1]]),
    )
    stale_df = table.read()
    unaffected_df = table.read("2023-02")
    snapshot = table.snapshot()
    writes = {
        "upsert": lambda: upsert(table, create_df(spark, LATE_TRADES[:1]), ["symbol"]),
        "merge": lambda: merge(table, create_df(spark, LATE_TRADES[:1])),
        "drop": lambda: drop_before(table, "2023-02"),
    }
    writes[write]()

    assert collect_sorted_by_seq(unaffected_df) == HISTORICAL_TRADES[-1:]
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": True}):
        with pytest.raises(Exception, match="FILE_NOT_EXIST"):
            stale_df.collect()
    with pytest.raises(TableError, match="during the read"):
        snapshot.rows.collect()


def test_rows_without_sequence_numbers_preserve_commit_order(spark, workspace):
    def create_df_without_seq(rows):
        return create_df(spark, rows).drop("seq")

    layout = Layout(sequence_column=None)
    table = create_table(
        workspace.name("plain"), create_df_without_seq(HISTORICAL_TRADES[4:5]), layout
    )
    for batch_id, symbol in enumerate(["Z", "A", "Z"]):
        insert(
            table,
            create_df_without_seq(
                [(0, symbol, 1.0, 1.0, HISTORICAL_TRADES[4][-1])] * 2
            ),
            batch_id,
        )

    assert table.oldest_first().columns == ["symbol", "price", "amount", "ts"]
    assert column(table.oldest_first(), "symbol") == ["USD", *"ZZAAZZ"]
    assert column(table.newest_first(3), "symbol") == [*"ZZA"]
    assert is_in_time_order(table)
    with pytest.raises(ValueError, match="no arrival numbers"):
        merge(table, create_df_without_seq(LATE_TRADES))


def test_quarantine_keeps_distinct_rows_with_same_sequence_number(spark, workspace):
    table = create_table(
        workspace.name("trades"),
        create_df(spark, [*HISTORICAL_TRADES, NULL_TIMESTAMP_TRADE]),
    )
    late_trade = (*NULL_TIMESTAMP_TRADE[:-1], at("2022-01-01"))
    for _ in range(2):
        append_newer(table, create_df(spark, [late_trade, NULL_TIMESTAMP_TRADE]))
    assert sorted(column(table.quarantine.read(), "ts"), key=str) == [
        late_trade[-1],
        None,
    ]


def test_side_table_compacts_automatically(spark, table):
    for seq in range(100, 118):
        append(table, create_df(spark, [(seq, *NULL_TIMESTAMP_TRADE[1:])]))
    assert sorted(column(table.quarantine.read())) == list(range(100, 118))
    assert table.quarantine.storage.files().count() == 2 + 2

    table.quarantine.compact(keep=lit(False))
    assert (
        table.quarantine.read().isEmpty() and table.quarantine.storage.files().isEmpty()
    )


def test_merge_appends_in_order_rows_without_rewriting(spark, table):
    files = files_on_disk(table.storage)
    result = merge(table, create_df(spark, [(16, "USD", 1.0, 1.0, at("2023-02-14"))]))

    assert (result.changes.appended, result.changes.replaced) == ([2023021400], [])
    assert not has_removed_files(files, table.storage)
    assert is_in_time_order(table)


def test_merge_deduplicates_on_sequence_number_and_timestamp(spark, table):
    duplicate_row = (5, "changed", 0.0, 0.0, HISTORICAL_TRADES[4][-1])
    same_seq_row = (5, "USD", 0.0, 0.0, at("2023-01-20"))
    merge(table, create_df(spark, [duplicate_row, same_seq_row]))

    assert collect_sorted_by_seq(table.oldest_first().filter("seq = 5")) == [
        HISTORICAL_TRADES[4],
        same_seq_row,
    ]


@hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.permutations(HISTORICAL_TRADES + LATE_TRADES),
    st.integers(1, 17),
    st.sampled_from([append, merge]),
)
def test_result_is_independent_of_batch_split_and_order(
    spark, rows, split_index, first_write
):
    first_df = create_df(spark, rows[:split_index])
    second_df = create_df(spark, rows[split_index - 1 :])
    table = create_empty_table(
        spark, Workspace.open(spark).name("trades"), first_df.schema
    )
    first_write(table, first_df)
    merge(table, second_df)

    assert collect_sorted_by_seq(table.read()) == HISTORICAL_TRADES + LATE_TRADES
    assert is_in_time_order(table)


def test_append_keeps_existing_files_and_compaction_restores_order(spark, table):
    files = files_on_disk(table.storage)
    late_trades = [*LATE_TRADES, (19, "USD", 1.0, 1.0, at("2023-01-10 11:00"))]
    append(table, create_df(spark, late_trades))
    assert not has_removed_files(files, table.storage)
    assert not is_in_time_order(table)
    assert column(table.read(symbols=["GBP"])) == [18]

    assert compact(table) == [OCTOBER, JANUARY, MARCH]
    assert get_changed_partitions(files, table.storage) == {OCTOBER, JANUARY, MARCH}
    assert is_in_time_order(table)
    assert collect_sorted_by_seq(table.read()) == HISTORICAL_TRADES + late_trades
    assert compact(table) == []


@pytest.mark.parametrize("size", [600, 60_000])
def test_append_writes_in_parallel_regardless_of_batch_size(spark, workspace, size):
    batch_df = random_trades(spark, size, spacing=timedelta(seconds=1)).repartition(3)
    table = create_empty_table(spark, workspace.name("trades"), batch_df.schema)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        append(table, batch_df.union(batch_df))

    assert [row[1:] for row in table.partition_sizes().collect()] == [(size, 8)]
    assert is_in_time_order(table)


def test_existing_read_is_isolated_from_later_appends(spark, table):
    snapshot_df = table.read()
    append(table, create_df(spark, LATE_TRADES))

    assert collect_sorted_by_seq(snapshot_df) == HISTORICAL_TRADES
    assert sorted(column(table.read(with_origin=True).filter("commit_no = 1"))) == [
        16,
        17,
        18,
    ]


def test_concurrent_reader_sees_only_complete_commits(spark, table):
    reader = TimeSeriesTable.open(spark.newSession(), table.name)
    timestamps = [at(f"2023-0{month}-05") for month in range(1, 6)]

    def append_batches():
        for seq in range(100, 104):
            append(
                table,
                create_df(spark, [(seq, "USD", 1.0, 1.0, ts) for ts in timestamps]),
            )

    counts = []
    with ThreadPoolExecutor() as pool:
        writer = pool.submit(append_batches)
        while not writer.done():
            counts.append(reader.read(symbols=["USD"]).count())
        writer.result()

    assert counts == sorted(counts)
    assert 1 < len(set(counts)) and set(counts) <= {1, 6, 11, 16, 21}
    assert_index_matches_table(reader)


def test_append_newer_quarantines_rows_without_newer_timestamp(spark, table):
    boundary_trade = (19, "USD", 1.0, 1.0, HISTORICAL_TRADES[-1][-1])
    feed_df = create_df(
        spark, [*LATE_TRADES, *LATE_TRADES, boundary_trade, NULL_TIMESTAMP_TRADE]
    )
    files = files_on_disk(table.storage)
    append_newer(table, feed_df)

    assert get_changed_partitions(files, table.storage) == {MARCH}
    assert collect_sorted_by_seq(
        table.quarantine.read().select("seq", "quarantine_reason")
    ) == [
        *((seq, "not_newer_than_table") for seq in (16, 17, 19)),
        (99, "missing_time"),
    ]
    append_newer(table, feed_df)
    assert collect_sorted_by_seq(table.read()) == [*HISTORICAL_TRADES, LATE_TRADES[-1]]


@pytest.mark.parametrize("write", [append, append_newer, merge])
def test_writes_reject_schema_mismatches_and_null_sequence_numbers(
    spark, workspace, write
):
    df = create_df(spark, LATE_TRADES)
    table = create_empty_table(spark, workspace.name("trades"), df.schema)
    invalid_dfs = [
        df.drop("price"),
        df.withColumn("extra", lit(1)),
        df.withColumn("price", col("price").cast("string")),
    ]
    for invalid_df in invalid_dfs:
        with pytest.raises(ValueError, match="do not fit"):
            write(table, invalid_df)
    with pytest.raises(ValueError, match="without 'seq'"):
        write(table, df.withColumn("seq", lit(None).cast("long")))

    write(table, df.select(*reversed(df.columns)))
    assert collect_sorted_by_seq(table.read()) == LATE_TRADES


def test_update_reads_original_values_and_is_idempotent_per_label(table):
    files = files_on_disk(table.storage)
    assignments = {"price": "amount", "amount": col("price"), "symbol": "'SWAPPED'"}

    assert (
        update(table, "seq IN (2, 5)", assignments, period="2023-01", label="swap") == 1
    )
    assert (
        update(table, "seq IN (2, 5)", assignments, period="2023-01", label="swap") == 0
    )
    swapped = (5, "SWAPPED", 16.0, 49.995, HISTORICAL_TRADES[4][-1])
    assert collect_sorted_by_seq(table.read()) == [
        *HISTORICAL_TRADES[:4],
        swapped,
        *HISTORICAL_TRADES[5:],
    ]
    assert get_changed_partitions(files, table.storage) == {JANUARY}
    assert is_in_time_order(table)
    assert_index_matches_table(table)


def test_update_rewrites_files_independently_without_shuffle(spark, workspace):
    with settings(spark, {MAX_FILE_ROWS.key: 25}):
        table = create_table(workspace.name("trades"), random_trades(spark, 1_000))
    original_insert, plans = CatalogTable.insert, []

    def insert_and_capture_plan(storage, df):
        plans.append(
            (df.rdd.getNumPartitions(), df._jdf.queryExecution().simpleString())
        )
        original_insert(storage, df)

    with patch.object(CatalogTable, "insert", insert_and_capture_plan):
        assert update(table, "seq % 2 = 0", {"price": "-1"}) == 500
    assert [(num_tasks, "Exchange" in plan) for num_tasks, plan in plans] == [
        (40, False)
    ]
    assert table.read().filter("price = -1").count() == 500
    assert is_in_time_order(table)


def test_update_rejects_protected_and_unknown_columns(table):
    for column_name in ("ts", "seq", "TS", "part_key", "colour"):
        with pytest.raises(ValueError, match=column_name):
            update(table, "true", {column_name: "NULL"})


def test_applies_latest_correction_per_column(spark, table, any_slicing):
    rows = [(1, 5, 1.0, 2.0), (2, 5, math.inf, None), (3, 12, 0.2, None)]
    rows += [(4, 77, 1.0, 1.0), (5, None, 1.0, 1.0)]
    corrections_df = create_df(
        spark, rows * 2, "id BIGINT, target BIGINT, p DOUBLE, a DOUBLE"
    )
    new_values = {"price": "p", "amount": "a"}
    column_args = {
        "id_column": "id",
        "target_column": "target",
        "new_values": new_values,
    }
    files = files_on_disk(table.storage)

    assert apply_corrections(table, corrections_df, **column_args) == 1
    assert apply_corrections(table, corrections_df, **column_args) == 0
    assert apply_corrections(table, corrections_df.filter("id = 1"), **column_args) == 0
    corrected = (5, "USD", math.inf, 2.0, HISTORICAL_TRADES[4][-1])
    assert collect_sorted_by_seq(table.read()) == [
        *HISTORICAL_TRADES[:4],
        corrected,
        *HISTORICAL_TRADES[5:],
    ]
    assert get_changed_partitions(files, table.storage) == {JANUARY}

    drop_before(table, "2023-02")
    apply_corrections(table, corrections_df, **column_args)
    assert sorted(column(unmatched_corrections(table), "id")) == [4, 5]


def apply_column_corrections(table, column_name, rows):
    """Apply ``(id, target, value)`` correction rows to a single column."""
    schema = f"id BIGINT, target BIGINT, value {table.schema[column_name].dataType.simpleString()}"
    column_args = {
        "id_column": "id",
        "target_column": "target",
        "new_values": {column_name: "value"},
    }
    return apply_corrections(
        table, create_df(table.spark, rows, schema), recount=False, **column_args
    )


def test_rewrites_reuse_index_counts_when_symbols_are_unchanged(spark, workspace):
    df = create_df(spark, [*HISTORICAL_TRADES, HISTORICAL_TRADES[7]])
    table = create_table(workspace.name("trades"), df, Layout(index_column="symbol"))
    append(table, create_df(spark, LATE_TRADES[:1]))
    with patch.object(
        SymbolIndex, "_count", side_effect=AssertionError("counted again")
    ):
        assert apply_column_corrections(table, "price", [(1, 8, 1.0)]) == 2
        assert compact(table) == [JANUARY]

    january_df = table.index.counts(table.snapshot(), [JANUARY]).orderBy(
        "segment_key", "symbol"
    )
    assert january_df.select(
        "segment_key", "symbol", "row_count", "commit_no"
    ).collect() == [
        (2023010100, "EURO", 1, 0),
        (2023010200, "EURO", 1, 0),
        (2023011000, "EURO", 1, 3),
        (2023011000, "USD", 2, 3),
        (2023011100, "euro", 1, 0),
        (2023011200, None, 2, 2),
        (2023011300, "EURO", 1, 0),
    ]
    assert_index_matches_table(table)


def test_symbol_correction_updates_index(table):
    assert apply_column_corrections(table, "symbol", [(1, 8, "GBP")]) == 1
    assert column(table.read(symbols="GBP")) == [8]
    assert_index_matches_table(table)


def test_outlier_target_does_not_widen_range_filter(spark, table):
    targets_df = create_df(spark, [(-500,), (14,), (15,), (None,)], "seq BIGINT")
    filtered_df = table.read().filter(_target_range_filter(targets_df, "seq", -500, 15))

    assert sorted(column(filtered_df)) == [14, 15]


@pytest.mark.parametrize(
    ("targets", "matched"),
    [([], []), ([None], []), ([-(2**63), 1, 1, 15, None, 2**63 - 1], [1, 15])],
)
def test_corrections_handle_missing_duplicate_and_extreme_targets(
    table, targets, matched
):
    rows = [
        (correction_id, target, -1.0) for correction_id, target in enumerate(targets)
    ]

    assert apply_column_corrections(table, "price", rows) == len(matched)
    assert sorted(column(table.read().filter("price = -1"))) == matched


@pytest.mark.parametrize("loads", [(0, 1), (1, 0, 1)])
def test_upsert_on_timestamp_key_keeps_entire_row_with_highest_seq(
    spark, workspace, loads
):
    noon = at("2023-01-10 12:00")
    night = at("2023-02-10 23:00")
    batches = [
        [
            (1, "A", 1.0, 1.0, noon),
            (4, "A", None, None, night),
            (5, None, 1.0, 1.0, noon),
        ],
        [(2, "A", 2.0, None, noon), (3, "A", 3.0, 3.0, night), NULL_TIMESTAMP_TRADE],
    ]
    table = create_empty_table(
        spark, workspace.name("current"), create_df(spark, []).schema
    )
    for batch_index in loads:
        upsert(table, create_df(spark, batches[batch_index]), ["symbol", "ts"])

    assert collect_sorted_by_seq(table.read()) == [batches[1][0], batches[0][1]]
    reasons_df = table.quarantine.read().select("seq", "quarantine_reason")
    assert collect_sorted_by_seq(reasons_df) == [
        (5, "missing_key"),
        (99, "missing_time"),
    ]


def test_upsert_moves_key_across_partitions_and_removes_empty_partition(
    spark, workspace
):
    layout = Layout(index_column="symbol")
    table = create_table(
        workspace.name("board"),
        create_df(spark, [HISTORICAL_TRADES[0], HISTORICAL_TRADES[4]]),
        layout,
    )

    assert (
        upsert(
            table, create_df(spark, [HISTORICAL_TRADES[9], LATE_TRADES[1]]), ["symbol"]
        )
        == 1
    )
    assert collect_sorted_by_seq(table.read()) == [
        HISTORICAL_TRADES[4],
        HISTORICAL_TRADES[9],
    ]
    assert set(files_on_disk(table.storage)) == {JANUARY, FEBRUARY}
    assert_index_matches_table(table)


def test_drop_before_removes_only_whole_partitions(table):
    files = files_on_disk(table.storage)

    assert drop_before(table, at("2022-12-31 23:59:59.999999")) == [NOVEMBER]
    assert drop_before(table, "2023-01") == [DECEMBER]
    assert files_on_disk(table.storage) == {
        key: files[key] for key in (JANUARY, FEBRUARY)
    }
    assert_index_matches_table(table)


def test_expire_measures_retention_from_latest_timestamp(table):
    retention = at("2023-02-13 16:00") - at("2023-02-01")

    assert expire(table, timedelta.max) == []
    assert expire(table, retention + timedelta(microseconds=1)) == [NOVEMBER, DECEMBER]
    assert expire(table, retention) == [JANUARY]
    assert expire(table, timedelta(0)) == []


def test_drop_periods_removes_only_fully_covered_partitions(table):
    with pytest.raises(ValueError, match="not a period"):
        drop_periods(table, ["2022", "2023-13"])
    assert drop_periods(table, ["2021", "2022", "2022-12", "2023-01-01"]) == [
        NOVEMBER,
        DECEMBER,
    ]
    assert drop_periods(table, ["2022", "2023-01-31"]) == []
