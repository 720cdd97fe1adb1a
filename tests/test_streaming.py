"""Tests for streaming ingestion: commits, restarts, late-arriving data and concurrent reads."""

from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FEBRUARY,
    HISTORICAL_TRADES,
    JANUARY,
    LATE_TRADES,
    MARCH,
    TRADE_SCHEMA,
    at,
    collect_sorted_by_seq,
    column,
    files_on_disk,
    create_df,
    is_in_time_order,
    get_changed_segments,
    settings,
)
from tickshelf.jobs.streams.series_ingest import stream_ingest_quotes
from tickshelf.jobs.streams.trade_ingest import stream_merge_late_trades
from tickshelf.operators.bars import price_bars
from tickshelf.plans.settings import MAX_BATCH_BYTES
from tickshelf.sources.datasets import FEED_SCHEMAS, stream_dataset
from tickshelf.streaming.inbox import Inbox
from tickshelf.streaming.runner import (
    drain,
    with_incremental_commits,
    ingesting,
    with_cached_batch,
    start_ingest,
    wait_until_committed,
)
from tickshelf.streaming.sinks import SymbolEncodingSink, RetentionSink, SummarySink
from tickshelf.tables import (
    Layout,
    SymbolDictionary,
    TimeSeriesTable,
    append,
    create_empty_table,
    merge,
)
from tickshelf.tables.side_tables import DeduplicatedTable


@pytest.fixture
def inbox(spark, workspace):
    return Inbox(spark, workspace.name("inbox"), TRADE_SCHEMA)


@pytest.fixture
def table(spark, workspace, inbox):
    return create_empty_table(spark, workspace.name("trades"), inbox.schema)


@pytest.fixture
def progress(workspace):
    return workspace.folder("progress")


def test_incremental_commits_split_batch_in_arrival_order(spark):
    chunks = []
    with_incremental_commits(
        lambda chunk_df: chunks.append(collect_sorted_by_seq(chunk_df)), 3
    )(create_df(spark, reversed(HISTORICAL_TRADES)))

    assert len(chunks) == 3
    assert [row for chunk in chunks for row in chunk] == HISTORICAL_TRADES


def test_multi_commit_merge_reads_feed_once(spark, workspace, tmp_path):
    def create_feed_df(rows):
        padded_rows = [(*row, None, None, None, None, None, 1) for row in rows]
        return create_df(spark, padded_rows, FEED_SCHEMAS["trade_feed"]).coalesce(1)

    def start_and_capture_query(*args):
        queries.append(start_ingest(*args))
        return queries[-1]

    queries = []
    late_rows = [*LATE_TRADES, (19, None, None, None, at("2023-01-10 11:00"))]
    feed_rows = [*late_rows, HISTORICAL_TRADES[4], (99, "EURO", 1.0, 1.0, None)]
    create_feed_df(HISTORICAL_TRADES).drop("batch_no").write.parquet(
        f"{tmp_path}/trades.parquet"
    )
    create_feed_df(feed_rows * 2).write.parquet(f"{tmp_path}/trade_feed.parquet")
    with patch("tickshelf.streaming.runner.start_ingest", start_and_capture_query):
        stored_df = stream_merge_late_trades(
            spark, str(tmp_path), database=workspace.database
        )

    assert sum(batch.numInputRows for batch in queries[0].recentProgress) == 2 * len(
        feed_rows
    )
    assert (
        collect_sorted_by_seq(stored_df.drop("partition_start"))
        == HISTORICAL_TRADES + late_rows
    )
    table = TimeSeriesTable.open(spark, workspace.name("trades"))
    assert table.snapshot().state.commit > 1
    assert column(table.quarantine.read()) == [99]
    assert is_in_time_order(table)


def test_cached_batch_is_unpersisted_when_commit_fails(spark):
    batch_df = create_df(spark, HISTORICAL_TRADES)
    with pytest.raises(ZeroDivisionError):
        with_cached_batch(lambda df: df.count() / 0)(batch_df)

    assert not batch_df.storageLevel.useDisk


@pytest.mark.parametrize("shape", ["one file", "many files", "partitioned"])
def test_dataset_is_streamed_exactly_once_for_any_file_layout(
    spark, workspace, tmp_path, shape
):
    quotes = [
        (seq, "EURO", seq % 3 or None, 1.0, 2.0, at("2023-01-01")) for seq in range(12)
    ]
    quotes_df = create_df(spark, quotes, FEED_SCHEMAS["quotes"])
    path = f"{tmp_path}/quotes.parquet"
    if shape == "one file":
        pq.write_table(quotes_df.toArrow(), path)
    else:
        quotes_df.repartition(2).write.parquet(
            path, partitionBy=["venue_id"] * (shape == "partitioned")
        )

    stored_df = stream_ingest_quotes(spark, str(tmp_path), database=workspace.database)
    assert collect_sorted_by_seq(stored_df.drop("partition_start")) == quotes
    assert (
        TimeSeriesTable.open(spark, workspace.name("quotes")).snapshot().state.commit
        == 3
    )
    assert [entry.name for entry in spark.catalog.listTables(workspace.database)] == [
        "quotes"
    ]

    batches = []
    stream_df = stream_dataset(spark, str(tmp_path), "quotes")
    drain(stream_df, batches.append, workspace.folder("quotes_progress"))
    assert batches == []
    with settings(spark, {MAX_BATCH_BYTES.key: 1}):
        stream_df = stream_dataset(spark, str(tmp_path), "quotes")
    drain(
        stream_df,
        lambda batch_df: batches.append(collect_sorted_by_seq(batch_df)),
        workspace.folder("file_by_file"),
    )
    assert len(batches) == len(spark.read.parquet(path).inputFiles())
    assert sorted(row for batch in batches for row in batch) == quotes


def test_directory_is_streamed_in_place_and_resumes_from_checkpoint(
    spark, workspace, tmp_path
):
    def append_and_ingest(seqs):
        quotes = [(seq, "EURO", 1, 1.0, 2.0, at("2023-01-01")) for seq in seqs]
        writer = create_df(spark, quotes, FEED_SCHEMAS["quotes"]).coalesce(1).write
        writer.option("maxRecordsPerFile", 1).parquet(
            f"{tmp_path}/quotes.parquet", "append"
        )
        return stream_ingest_quotes(
            spark, str(tmp_path), database=workspace.database, commits=2
        )

    assert sorted(column(append_and_ingest([1, 2, 3, 2]))) == [1, 2, 3]
    table = TimeSeriesTable.open(spark, workspace.name("quotes"))
    previous_commit = table.snapshot().state.commit

    assert sorted(column(append_and_ingest([4]))) == [1, 2, 3, 4]
    assert table.snapshot().state.commit == previous_commit + 1
    assert [entry.name for entry in spark.catalog.listTables(workspace.database)] == [
        "quotes"
    ]


def test_restart_replays_only_uncheckpointed_batch(spark, inbox, table, progress):
    batch_min_seqs = []

    def merge_and_crash_once(batch_df):
        merge(table, batch_df)
        batch_min_seqs.append(min(column(batch_df)))
        if len(batch_min_seqs) == 2:
            raise InterruptedError("stopped")

    inbox.deliver(create_df(spark, HISTORICAL_TRADES[:8]).coalesce(1))
    inbox.deliver(create_df(spark, HISTORICAL_TRADES[8:]).coalesce(1))
    with pytest.raises(StreamingQueryException, match="stopped"):
        drain(inbox.stream(files_per_commit=1), merge_and_crash_once, progress)
    inbox.deliver(create_df(spark, LATE_TRADES).coalesce(1))
    drain(inbox.stream(files_per_commit=1), merge_and_crash_once, progress)

    assert batch_min_seqs == [1, 9, 9, 16]
    assert collect_sorted_by_seq(table.read()) == HISTORICAL_TRADES + LATE_TRADES


def test_active_stream_commits_are_visible_to_other_sessions(
    spark, inbox, table, progress
):
    reader = TimeSeriesTable.open(spark.newSession(), table.name)
    assert reader.read().isEmpty()

    with ingesting(inbox.stream(), partial(merge, table), progress) as query:
        for batch_index, (rows, expected) in enumerate(
            [
                (HISTORICAL_TRADES, HISTORICAL_TRADES),
                (LATE_TRADES, HISTORICAL_TRADES + LATE_TRADES),
            ]
        ):
            inbox.deliver(create_df(spark, rows).repartition(3))
            wait_until_committed(query)
            assert collect_sorted_by_seq(reader.read()) == expected
            assert reader.snapshot().state.commit == batch_index + 1
    assert not query.isActive


@pytest.mark.parametrize("seconds", [0, 1.999, 10.001])
def test_rejects_out_of_range_commit_lag(inbox, table, progress, seconds):
    with pytest.raises(ValueError, match="from 2 to 10 seconds"):
        start_ingest(
            inbox.stream(), partial(append, table), progress, timedelta(seconds=seconds)
        )


def test_late_rows_do_not_recreate_expired_partitions(spark, table):
    sink = RetentionSink(table, keep=timedelta(days=40))
    for rows in (
        HISTORICAL_TRADES[:3],
        [],
        HISTORICAL_TRADES[3:],
        [*LATE_TRADES, *HISTORICAL_TRADES, (99, "A", 1.0, 1.0, None)],
    ):
        sink(create_df(spark, rows))

    assert collect_sorted_by_seq(table.read()) == [
        *HISTORICAL_TRADES[2:],
        LATE_TRADES[0],
        LATE_TRADES[2],
    ]
    assert set(files_on_disk(table.storage)) == {JANUARY, FEBRUARY, MARCH}


def test_symbol_ids_are_stable_across_restarts(spark, workspace):
    for rows in (LATE_TRADES, HISTORICAL_TRADES + LATE_TRADES):
        batch_df = create_df(spark, rows).select("seq", "symbol")
        dictionary = SymbolDictionary(spark, workspace.name("symbols"))
        encoded_table = DeduplicatedTable(
            spark, workspace.name("encoded"), dictionary.encode(batch_df).schema, "seq"
        )
        SymbolEncodingSink(dictionary, encoded_table, "feed")(batch_df)

    assert dictionary.ids_of(["USD", "GBP"]) == [0, 1]
    decoded_df = dictionary.decode(encoded_table.read()).select("seq", "symbol")
    assert collect_sorted_by_seq(decoded_df) == [
        row[:2] for row in HISTORICAL_TRADES + LATE_TRADES
    ]


def test_summary_table_matches_detail_table_after_each_commit(
    spark, workspace, table, any_slicing
):
    compute_hourly_bars = partial(price_bars, unit="hour")
    schema = compute_hourly_bars(table.read()).schema
    layout = Layout("bar_start", "last_seq")
    bars_table = create_empty_table(spark, workspace.name("bars"), schema, layout)
    sink = SummarySink(table, bars_table, ["symbol"], "hour", compute_hourly_bars)
    late_rows = [
        (20, "OTHER", 9.0, 1.0, at("2023-02-13 15:10")),
        (21, None, 1.0, 1.0, HISTORICAL_TRADES[7][-1]),
    ]

    def ingest_and_get_changed_days(rows):
        files_before = files_on_disk(bars_table.storage, level=1)
        sink(create_df(spark, rows))
        actual, expected = (
            summary_df.drop("vwap").orderBy("last_seq").collect()
            for summary_df in (bars_table.read(), compute_hourly_bars(table.read()))
        )
        assert actual == expected
        return get_changed_segments(files_before, bars_table.storage)

    assert len(ingest_and_get_changed_days(HISTORICAL_TRADES)) == 10
    assert ingest_and_get_changed_days(HISTORICAL_TRADES + late_rows) == {
        2023011200,
        2023021300,
    }
    assert ingest_and_get_changed_days(late_rows) == set()
    # Simulate a crash between the sink's detail write and its summary write.
    append(table, create_df(spark, LATE_TRADES[:1]))
    assert ingest_and_get_changed_days(late_rows) == {2023011000}
    assert bars_table.read("2023-02-13T15").first().trade_count == 4


def test_summary_period_must_fit_within_partition(table):
    with pytest.raises(ValueError, match="fit into a partition"):
        SummarySink(table, table, ["symbol"], "week", partial(price_bars, unit="week"))
