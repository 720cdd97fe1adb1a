"""Shared fixtures for the Spark session, datasets and settings."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_datasets
from tests.support import settings
from tickshelf.plans.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from tickshelf.plans.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone with DST. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample datasets at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample datasets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    """Small datasets with ties, duplicates, nulls, non-finite numbers and boundary timestamps."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(output_dir, like=data_root / "sf0.001")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    """Empty versions of all datasets."""
    output_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_datasets(output_dir, like=data_root / "sf0.001", empty=True)
    return str(output_dir)


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    """A workspace backed by a new, empty database."""
    return Workspace.open(spark)


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default settings, then with series slicing forced and broadcasts disabled."""
    large_data_conf = {MIN_SLICE_ROWS.key: 3, MAX_BROADCAST_BYTES.key: 0}
    with settings(spark, large_data_conf if request.param == "sliced" else {}):
        yield
