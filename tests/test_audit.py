"""Tests that the audit detects integrity violations from writes that bypass the library."""

from pyspark.sql.functions import lit

from tests.support import FEBRUARY, HISTORICAL_TRADES, LATE_TRADES, at, create_df
from tickshelf.jobs.storage.changes import audit_trade_table
from tickshelf.tables import Layout, append, audit, compact, create_table
from tickshelf.tables.create import prepare_initial_load

KEYS = ["part_key", "segment_key"]
VIOLATION_COLUMNS = [
    "overlapping_files",
    "misplaced_rows",
    "repeated_rows",
    "index_errors",
]


def get_violation_counts(report_df):
    """Return nonzero violation counts keyed by month and violation type."""
    return {
        (row.partition_start.month, violation_type): row[violation_type]
        for row in report_df.collect()
        for violation_type in VIOLATION_COLUMNS
        if row[violation_type]
    }


def test_reports_overlapping_files_until_compaction(spark, workspace):
    table = create_table(workspace.name("trades"), create_df(spark, HISTORICAL_TRADES))
    append(
        table,
        create_df(spark, [*LATE_TRADES, (19, "USD", 1.0, 1.0, at("2023-02-13 15:10"))]),
    )
    assert get_violation_counts(audit(table)) == {(2, "overlapping_files"): 1}

    compact(table)
    assert get_violation_counts(audit(table)) == {}


def test_detects_violations_from_direct_storage_writes(spark, workspace):
    layout = Layout(index_column="symbol")
    table = create_table(
        workspace.name("trades"), create_df(spark, HISTORICAL_TRADES), layout
    )
    misplaced_df = prepare_initial_load(
        create_df(spark, [(20, None, 1.0, 1.0, at("2023-05-01"))]), layout
    )
    table.storage.insert(misplaced_df.withColumns(dict.fromkeys(KEYS, lit(FEBRUARY))))
    table.storage.insert(
        prepare_initial_load(create_df(spark, HISTORICAL_TRADES[:1]), layout)
    )

    assert get_violation_counts(audit(table)) == {
        (2, "misplaced_rows"): 1,
        (11, "repeated_rows"): 1,
        (11, "index_errors"): 1,
    }


def test_merged_trade_table_has_no_violations(spark, awkward_dir):
    report_df = audit_trade_table(spark, awkward_dir)
    assert report_df.count() > 5
    assert get_violation_counts(report_df) == {}
