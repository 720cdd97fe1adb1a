"""Test helpers for building small DataFrames and inspecting table files."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import chain
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickshelf.tables import TimeSeriesTable
from tickshelf.tables.catalog import CatalogTable

at = datetime.fromisoformat

TRADE_SCHEMA = (
    "seq BIGINT, symbol STRING, price DOUBLE, amount DOUBLE, ts TIMESTAMP_NTZ"
)

# Trades at and around month, week and hour boundaries and filter thresholds.
HISTORICAL_TRADES = [
    (1, "EURO", 49.995, 16.0, at("2022-11-30 23:59:59.999999")),
    (2, "EURO", 49.995, 16.0, at("2022-12-01 00:00:00")),
    (3, "EURO", 49.99, 16.0, at("2023-01-01 00:00:00")),
    (4, "EURO", 49.995, 15.0, at("2023-01-02 00:00:00")),
    (5, "USD", 49.995, 16.0, at("2023-01-10 12:00:00")),
    (6, "EURO", 49.996, 17.0, at("2023-01-10 12:00:00")),
    (7, "euro", 49.995, 16.0, at("2023-01-11 00:00:00")),
    (8, None, 49.995, 16.0, at("2023-01-12 00:00:00")),
    (9, "EURO", None, 16.0, at("2023-01-13 00:00:00")),
    (10, "EURO", 49.995, 16.0, at("2023-02-01 00:00:00")),
    (11, "EURO", 49.995, 16.0, at("2023-02-01 00:00:00.000001")),
    (12, "OTHER", 0.2, 1.0, at("2023-02-13 15:00:00")),
    (13, "OTHER", 0.1, 1.0, at("2023-02-13 15:30:00")),
    (14, "OTHER", 0.2, 1.0, at("2023-02-13 15:59:59.999999")),
    (15, "OTHER", 0.2, 1.0, at("2023-02-13 16:00:00")),
]

# Covers a timestamp tie with existing rows, a row older than every partition,
# and a new month with a new symbol.
LATE_TRADES = [
    (16, "USD", 10.0, 1.0, at("2023-01-10 12:00:00")),
    (17, "USD", 11.0, 1.0, at("2022-10-05 00:00:00")),
    (18, "GBP", 12.0, 1.0, at("2023-03-01 00:00:00")),
]

OCTOBER = 2022100100
NOVEMBER = 2022110100
DECEMBER = 2022120100
JANUARY = 2023010100
FEBRUARY = 2023020100
MARCH = 2023030100


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TRADE_SCHEMA
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def column(df: DataFrame, name: str = "seq") -> list:
    """Collect a column's values in DataFrame row order."""
    return [row[name] for row in df.collect()]


def collect_sorted_by_seq(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by sequence number."""
    return [tuple(row) for row in sorted(df.collect(), key=lambda row: row.seq)]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count its Spark jobs. Each sample, shuffle and write triggers one job."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run(name)`` to a thread pool for each selected test in the module.

    Concurrency helps because jobs on small datasets spend most of their time waiting.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run, name) for name in names}
        pool.shutdown(cancel_futures=True)


def get_table_dir(storage: CatalogTable) -> Path:
    """Return the local directory of a catalog table."""
    return Path(urlparse(storage.location()).path)


def files_on_disk(storage: CatalogTable, level: int = 0) -> dict[int, set[Path]]:
    """List data files by partition (level 0) or segment (level 1), including uncataloged ones."""
    files, root = {}, get_table_dir(storage)
    for file in root.glob("*=*/**/*.parquet"):
        files.setdefault(
            int(file.relative_to(root).parts[level].split("=")[1]), set()
        ).add(file)
    return files


def get_changed_segments(
    before: dict[int, set[Path]], storage: CatalogTable
) -> set[int]:
    """Return the keys of segments whose files changed since a ``files_on_disk`` snapshot."""
    after = files_on_disk(storage, level=1)
    return {key for key in before | after if before.get(key) != after.get(key)}


def partitions_read(df: DataFrame) -> set[int]:
    """Return the keys of the partitions scanned by a query."""
    return {int(Path(file).parts[-3].split("=")[1]) for file in df.inputFiles()}


def get_scanned_segments(df: DataFrame) -> set[int]:
    """Return the keys of the segments scanned by a query."""
    return {int(Path(file).parts[-2].split("=")[1]) for file in df.inputFiles()}


def write_datasets(
    folder: Path, like: str, **datasets: Iterable[Mapping[str, object]]
) -> str:
    """Write Parquet datasets using the schemas in directory ``like``. Missing fields are null."""
    for name, records in datasets.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def is_in_time_order(table: TimeSeriesTable) -> bool:
    """Return whether every file is sorted and no two files have overlapping sort key ranges."""
    files = chain.from_iterable(files_on_disk(table.storage).values())
    rows_per_file = (
        pq.ParquetFile(file).read(table.layout.order).to_pylist() for file in files
    )
    keys_per_file = sorted(
        [tuple(map(row.get, table.layout.order)) for row in rows]
        for rows in rows_per_file
    )
    sort_keys = list(chain.from_iterable(keys_per_file))
    return sort_keys == sorted(sort_keys)


def assert_index_matches_table(table: TimeSeriesTable) -> None:
    """Assert that the stored index matches counts recomputed from the table."""
    df = table.read(with_origin=True).dropna(subset=table.index.column)
    expected_df = df.groupBy(table.index.column, "partition_start").count()
    assert sorted(table.index_entries().collect()) == sorted(expected_df.collect())
