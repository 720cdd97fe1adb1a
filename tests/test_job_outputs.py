"""Tests for job side effects: side tables, exports, partition pruning and option validation."""

import logging
from unittest.mock import patch

import pytest

from tests.comparison import run_sql
from tests.support import (
    DECEMBER,
    FEBRUARY,
    JANUARY,
    column,
    is_in_time_order,
    partitions_read,
)
from tickshelf.jobs import all_jobs
from tickshelf.jobs.storage import reports
from tickshelf.tables import TimeSeriesTable, unmatched_corrections
from tickshelf.tables.side_tables import AppendOnlyTable


@pytest.fixture
def run(spark, awkward_dir, workspace):
    def run_job(name, **options):
        return all_jobs()[name](
            spark, awkward_dir, database=workspace.database, **options
        )

    return run_job


@pytest.fixture
def ids(awkward_dir):
    return lambda query: sorted(run_sql(awkward_dir, query)[0].to_pylist())


def test_report_and_nightly_maintenance_share_one_table(spark, workspace, run, ids):
    with patch.object(
        reports, "checkpoint", wraps=reports.checkpoint
    ) as checkpoint_spy:
        report_df = run("trades_store_filter_report")
    exported_df = spark.table(workspace.name("trades_report"))
    assert partitions_read(*checkpoint_spy.call_args.args) == {
        DECEMBER,
        JANUARY,
        FEBRUARY,
    }
    assert (
        column(exported_df, "line")
        == column(report_df.orderBy("ts", "seq"), "line")
        != []
    )

    run("nightly_table_upkeep")
    table = TimeSeriesTable.open(spark, workspace.name("trades"))
    received_sql = "(FROM trades UNION BY NAME FROM trade_feed)"
    assert is_in_time_order(table)
    assert sorted(column(table.quarantine.read())) == ids(
        f"SELECT DISTINCT seq FROM {received_sql} WHERE ts IS NULL"
    )
    assert sorted(column(unmatched_corrections(table), "correction_id")) == ids(
        f"""SELECT DISTINCT correction_id
            FROM trade_corrections ANTI JOIN {received_sql} ON trade_seq = seq AND ts IS NOT NULL"""
    )


def get_rewritten_segments(caplog, suffix):
    commits = [x.args for x in caplog.records if x.msg.startswith("Published")]
    return [
        key
        for _, name, changes in commits
        if name.endswith(suffix)
        for key in changes.replaced
    ]


def test_nightly_run_rewrites_days_at_most_once_and_skips_expired_days(run, caplog):
    with caplog.at_level(logging.INFO, logger="tickshelf"):
        run("nightly_table_upkeep")
    rewritten_days = get_rewritten_segments(caplog, ".trades")
    assert len(rewritten_days) == len(set(rewritten_days)) > 0
    assert min(rewritten_days) >= DECEMBER


def test_invalid_ranges_are_reported(spark, workspace, run):
    valid_scan_ids = set(column(run("saved_range_scans"), "scan_id"))
    rejected = spark.table(workspace.name("rejected_scans")).collect()

    assert {scan.reason for scan in rejected} == {"malformed", "one_ended"}
    assert all(
        (scan.reason == "one_ended") == (None in tuple(scan)) for scan in rejected
    )
    assert valid_scan_ids.isdisjoint(scan.scan_id for scan in rejected)


def test_rejected_messages_keep_their_payload(spark, awkward_dir, workspace, run):
    invalid_df = (
        run("normalize_venue_feeds").filter("status <> 'ok'").select("msg_id", "status")
    )
    messages_df = spark.read.parquet(f"{awkward_dir}/venue_messages.parquet").distinct()

    rejected_df = AppendOnlyTable.open(
        spark, workspace.name("rejected_messages")
    ).read()
    assert sorted(rejected_df.collect()) == sorted(
        messages_df.join(invalid_df, "msg_id").collect()
    )
    assert is_in_time_order(
        TimeSeriesTable.open(spark, workspace.name("market_trades"))
    )


def test_restart_simulation_interrupts_first_run(run, caplog):
    with caplog.at_level(logging.INFO, logger="tickshelf"):
        run("stream_restart_after_stop")

    events = [line.split(" of ")[0] for line in caplog.messages if "commit" in line]
    assert events == [
        "Published commit 1",
        "Published commit 2",
        "Stopped before the last commit was recorded",
        "Published commit 3",
    ]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("hour_scan", {"period": "2023-02-13 15"}),
        ("time_range_scan", {"end": "2023-02-30"}),
        ("time_range_scan", {"readings": ["middle"]}),
        ("load_trades_table", {"unit": "quarter"}),
        ("nightly_table_upkeep", {"keep_from": "December"}),
        ("stream_merge_late_trades", {"commit_lag_seconds": 11}),
    ],
)
def test_invalid_options_are_rejected_before_any_write(
    spark, workspace, run, name, options
):
    with pytest.raises(ValueError):
        run(name, **options)
    assert spark.catalog.listTables(workspace.database) == []
