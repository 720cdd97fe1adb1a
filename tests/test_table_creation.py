"""Tests for table creation: on-disk layout, quarantine and idempotent reruns."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error, timestamp_micros, when

from tests.support import (
    HISTORICAL_TRADES,
    LATE_TRADES,
    assert_index_matches_table,
    at,
    collect_sorted_by_seq,
    column,
    count_spark_jobs,
    files_on_disk,
    create_df,
    is_in_time_order,
    partitions_read,
    settings,
)
from tickshelf.functions.times import epoch_micros, time_literal
from tickshelf.tables import (
    Layout,
    TableError,
    TimeSeriesTable,
    add_index,
    append,
    copy_table,
    create_table,
    table_exists,
)
from tickshelf.tables.sql import create_table_as, query_table


@pytest.mark.parametrize(
    ("unit", "partitions"),
    [("hour", 11), ("day", 10), ("week", 6), ("month", 4), ("year", 2)],
)
def test_rows_are_partitioned_and_sorted_by_time(spark, workspace, unit, partitions):
    name = workspace.name("trades")
    create_table(
        name,
        create_df(spark, reversed(HISTORICAL_TRADES)).repartition(3),
        Layout(unit=unit),
    )

    table = TimeSeriesTable.open(spark.newSession(), name)
    assert table.layout == Layout(unit=unit)
    assert len(files_on_disk(table.storage)) == partitions
    assert is_in_time_order(table)
    assert collect_sorted_by_seq(table.read()) == HISTORICAL_TRADES


def test_every_input_row_is_stored_or_quarantined(spark, workspace):
    null_ts_row = (99, "", math.inf, None, None)
    rows = [*HISTORICAL_TRADES, HISTORICAL_TRADES[-1], null_ts_row, null_ts_row]
    table = create_table(workspace.name("trades"), create_df(spark, rows))

    assert collect_sorted_by_seq(table.read()) == [
        *HISTORICAL_TRADES,
        HISTORICAL_TRADES[-1],
    ]
    assert (
        collect_sorted_by_seq(table.quarantine.read())
        == [(*null_ts_row, "missing_time")] * 2
    )


def test_time_column_supports_custom_name_and_time_zone(spark, workspace):
    events_df = create_df(spark, HISTORICAL_TRADES).select(
        col("seq").cast("int").alias("id"),
        timestamp_micros(epoch_micros("ts")).alias("when"),
    )
    table = create_table(
        workspace.name("events"), events_df, Layout("when", "id", "day")
    )
    assert column(table.oldest_first("2023-02-13T15"), "id") == [12, 13, 14]


def test_skewed_timestamp_is_written_by_multiple_tasks(spark, workspace):
    skewed_df = (
        spark.range(8_000).toDF("seq").withColumn("ts", time_literal(at("2023-01-01")))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table = create_table(workspace.name("burst"), skewed_df)

    assert table.partition_sizes().first().file_count == 8
    assert is_in_time_order(table)


@pytest.mark.parametrize(
    ("layout", "message"),
    [
        (Layout(time_column="time"), "no column 'time'"),
        (Layout(time_column="price"), "must be a timestamp"),
        (Layout(sequence_column="symbol"), "must be a whole number"),
        (Layout(index_column="price"), "must be text"),
    ],
)
def test_rejects_layout_incompatible_with_schema(spark, workspace, layout, message):
    with pytest.raises(ValueError, match=message):
        create_table(
            workspace.name("trades"),
            create_df(spark, HISTORICAL_TRADES),
            layout,
            if_absent=True,
        )
    assert spark.catalog.listTables(workspace.database) == []


def test_rejects_invalid_units_and_reserved_columns(spark, workspace):
    with pytest.raises(ValueError, match="partition unit"):
        Layout(unit="quarter")
    with pytest.raises(ValueError, match="cannot be cut"):
        Layout(unit="month", segment_unit="week")
    with pytest.raises(ValueError, match="reserved"):
        create_table(
            workspace.name("t"),
            create_df(spark, HISTORICAL_TRADES).withColumn("part_key", lit(1)),
        )


def test_create_does_not_overwrite_existing_table(spark, workspace):
    name = workspace.name("trades")
    files_before = files_on_disk(
        create_table(name, create_df(spark, HISTORICAL_TRADES)).storage
    )

    with pytest.raises(TableError, match="exists already"):
        create_table(name, create_df(spark, LATE_TRADES))
    existing_table = create_table(name, create_df(spark, LATE_TRADES), if_absent=True)
    assert files_on_disk(existing_table.storage) == files_before


def test_failed_create_exposes_no_table_and_can_be_retried(spark, workspace):
    name = workspace.name("trades")
    failing_price = when(col("seq") == 9, raise_error("unreadable")).otherwise(
        col("price")
    )
    failing_df = (
        create_df(spark, HISTORICAL_TRADES)
        .repartition(2)
        .withColumn("price", failing_price)
    )

    with pytest.raises(Exception, match="unreadable"):
        create_table(name, failing_df, if_absent=True)
    assert not table_exists(spark, name)
    with pytest.raises(TableError, match="no time-series table"):
        TimeSeriesTable.open(spark, name)
    assert (
        collect_sorted_by_seq(
            create_table(
                name, create_df(spark, HISTORICAL_TRADES), if_absent=True
            ).read()
        )
        == HISTORICAL_TRADES
    )


@pytest.mark.parametrize("taken", ["trades", "trades__quarantine", "trades__index"])
def test_create_does_not_overwrite_non_tickshelf_tables(spark, workspace, taken):
    spark.range(3).write.saveAsTable(workspace.name(taken))

    with pytest.raises(TableError, match="was not created as"):
        create_table(
            workspace.name("trades"),
            create_df(spark, HISTORICAL_TRADES),
            Layout(index_column="symbol"),
        )
    assert spark.table(workspace.name(taken)).count() == 3


def test_copy_uses_new_partition_unit_without_modifying_source(spark, workspace):
    monthly_table = create_table(
        workspace.name("monthly"), create_df(spark, HISTORICAL_TRADES)
    )
    files_before = files_on_disk(monthly_table.storage)

    weekly_table = TimeSeriesTable.open(
        spark, copy_table(monthly_table, workspace.name("weekly"), "week").name
    )
    assert weekly_table.layout.unit == "week"
    assert collect_sorted_by_seq(weekly_table.read()) == HISTORICAL_TRADES
    assert is_in_time_order(weekly_table)
    assert files_on_disk(monthly_table.storage) == files_before


def test_copy_of_sorted_table_avoids_sampling_and_shuffle(spark, workspace):
    monthly_table = create_table(
        workspace.name("monthly"), create_df(spark, HISTORICAL_TRADES)
    )

    assert (
        count_spark_jobs(
            spark, lambda: copy_table(monthly_table, workspace.name("copy"), "year")
        )
        == 1
    )


@pytest.mark.parametrize(
    ("segment_unit", "unit"), [("day", "week"), ("hour", "year"), ("month", "hour")]
)
def test_copy_sorts_appended_rows_and_preserves_duplicates_and_nulls(
    spark, workspace, segment_unit, unit
):
    initial_rows = [*HISTORICAL_TRADES, *HISTORICAL_TRADES[5:]]
    late_rows = [
        (30 - hour, None, None, 1.0, at(f"2023-01-10 {hour:02}:00"))
        for hour in (3, 13, 14)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        input_df = create_df(spark, [*initial_rows, (99, "EURO", 1.0, 1.0, None)])
        source_table = create_table(
            workspace.name("source"), input_df, Layout(segment_unit=segment_unit)
        )
    append(source_table, create_df(spark, late_rows))

    copied_table = copy_table(source_table, workspace.name("copy"), unit)
    assert Counter(collect_sorted_by_seq(copied_table.read())) == Counter(
        initial_rows + late_rows
    )
    assert is_in_time_order(copied_table)


def test_copy_handles_empty_table(spark, workspace):
    empty_table = create_table(workspace.name("empty"), create_df(spark, []))

    assert (
        collect_sorted_by_seq(
            copy_table(empty_table, workspace.name("copy"), "week").read()
        )
        == []
    )


def test_sql_creates_and_queries_time_series_table(spark, workspace):
    table = create_table_as(
        spark,
        workspace.name("trades"),
        "SELECT * FROM {received} WHERE seq > :skipped",
        Layout(index_column="symbol"),
        {"skipped": 1},
        received=create_df(
            spark, [(99, "EURO", 1.0, 1.0, None), *reversed(HISTORICAL_TRADES)]
        ),
    )
    assert collect_sorted_by_seq(table.read()) == HISTORICAL_TRADES[1:]
    assert is_in_time_order(table)
    assert column(table.quarantine.read()) == [99]
    assert column(table.read(symbols=["USD"])) == [5]

    query = (
        "SELECT seq FROM trades WHERE symbol = :symbol AND ts >= '2023-02' ORDER BY seq"
    )
    result_df = query_table(table, query, {"symbol": "EURO"})
    assert column(result_df) == [10, 11]
    assert len(partitions_read(result_df)) == 1
    assert column(query_table(table, query, {"symbol": "' OR '' = '"})) == []


def test_add_index_to_existing_table(spark, workspace):
    unindexed_table = create_table(
        workspace.name("trades"), create_df(spark, HISTORICAL_TRADES)
    )
    indexed_table = add_index(unindexed_table, "symbol")

    with pytest.raises(TableError, match="open it again"):
        append(unindexed_table, create_df(spark, LATE_TRADES))
    append(indexed_table, create_df(spark, LATE_TRADES))
    assert_index_matches_table(TimeSeriesTable.open(spark, unindexed_table.name))
