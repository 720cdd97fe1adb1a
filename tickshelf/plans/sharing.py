"""Checkpointing, caching and concurrency helpers that tolerate executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MIN_TASK_ROWS = 25_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster can reach, from ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a new temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tickshelf-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    with counted_cache(rows) as (cached_df, _):
        yield cached_df


@contextmanager
def counted_cache(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Like ``cached``, but also yield the row count."""
    rows.persist()
    try:
        count = rows.count()
        # Spark does not automatically coalesce small shuffle partitions of a cached DataFrame.
        yield rows.coalesce(1 + count // _MIN_TASK_ROWS), count
    finally:
        rows.unpersist()


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run an independent Spark action concurrently with a ``with`` block, and wait for both.

    This lets a small side output use executors that the main write leaves idle, instead of adding
    latency to every commit. An exception from either one is propagated.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()
