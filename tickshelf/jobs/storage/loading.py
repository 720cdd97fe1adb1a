"""Table creation from source datasets, synthetic data and existing tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tickshelf.jobs.market_data import (
    MONTHLY_LAYOUT,
    MONTHLY_INDEXED_LAYOUT,
    get_or_create_trade_table,
)
from tickshelf.operators.bars import first_in_time, last_in_time
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.sources.synthetic import random_trades
from tickshelf.tables import (
    Layout,
    TimeSeriesTable,
    copy_table,
    create_table,
    table_exists,
)
from tickshelf.tables.layout import COMMIT


def load_trades_table(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    unit: str = "month",
) -> DataFrame:
    """Load the trades into a time-series table, and read it back by name.

    Trades with a null timestamp are quarantined; all other rows are loaded unchanged.
    """
    table_name = get_or_create_trade_table(
        Workspace.open(spark, database), data_dir, Layout(unit=unit)
    ).name
    return TimeSeriesTable.open(spark, table_name).read(with_origin=True).drop(COMMIT)


def load_hourly_sensor_table(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Load deduplicated sensor readings into a table with hourly partitions, and read it back.

    The table is partitioned on ``measured_at``; ``received_at`` is a regular column.
    """
    layout = Layout(time_column="measured_at", unit="hour")
    readings = read_dataset(spark, data_dir, "sensor_readings")
    readings = readings.dropDuplicates(["seq", "measured_at"])
    table_name = Workspace.open(spark, database).name("sensor_readings")
    return (
        create_table(table_name, readings, layout, if_absent=True)
        .read(with_origin=True)
        .drop(COMMIT)
    )


def generate_trade_table(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    row_count: int | None = None,
    symbols: tuple[str, ...] = ("EURO", "USD", "OTHER"),
    start: str = "2023-01-01",
    spacing_seconds: float = 6.0,
    seed: int = 42,
) -> DataFrame:
    """Create a test table of evenly spaced random trades, by default as many as in ``trades``."""
    if row_count is None:
        row_count = read_dataset(spark, data_dir, "trades").count()
    spacing = timedelta(seconds=spacing_seconds)
    trades = random_trades(
        spark, row_count, symbols=symbols, start=start, spacing=spacing, seed=seed
    )
    table_name = Workspace.open(spark, database).name("generated_trades")
    return create_table(
        table_name, trades, MONTHLY_INDEXED_LAYOUT, if_absent=True, presorted=True
    ).read()


def create_table_if_absent(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Run a series of idempotent table creations and report the outcome of each attempt.

    The second attempt targets the same table as the first, so it is a no-op.
    """
    workspace = Workspace.open(spark, database)
    attempts = [
        ("trades", "trades"),
        ("trades", "trade_feed"),
        ("fed_trades", "trade_feed"),
    ]
    reports = []
    for attempt_number, (table_name, source) in enumerate(attempts, start=1):
        qualified_name = workspace.name(table_name)
        outcome = "exists" if table_exists(spark, qualified_name) else "created"
        table = create_table(
            qualified_name,
            read_dataset(spark, data_dir, source),
            MONTHLY_LAYOUT,
            if_absent=True,
        )
        report = table.read().agg(
            lit(attempt_number).alias("attempt"),
            lit(outcome).alias("outcome"),
            count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        reports.append(checkpoint(report))
    return reduce(DataFrame.unionByName, reports)


def change_partition_unit(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    units: tuple[str, ...] = ("week", "year"),
) -> DataFrame:
    """Copy the monthly trade table into other partition units, and describe the new partitions."""
    workspace = Workspace.open(spark, database)
    source_table = get_or_create_trade_table(workspace, data_dir)
    summaries = []
    for unit in units:
        target_table = copy_table(
            source_table, workspace.name(f"trades_by_{unit}"), unit, if_absent=True
        )
        summaries.append(
            target_table.read(with_origin=True)
            .groupBy("partition_start")
            .agg(
                count("*").alias("row_count"),
                first_in_time("seq").alias("first_seq"),
                last_in_time("seq").alias("last_seq"),
            )
            .select(lit(target_table.layout.unit).alias("unit"), "*")
        )
    return reduce(DataFrame.unionByName, summaries)
