"""Running streaming queries that write micro-batches to a sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Commits one micro-batch. Must be idempotent, as the last batch may be replayed after a restart.
Sink = Callable[[DataFrame], object]

# Bounds on how long incoming rows may be buffered before a commit.
MIN_COMMIT_LAG = timedelta(seconds=2)
MAX_COMMIT_LAG = timedelta(seconds=10)


def start_ingest(
    stream: DataFrame,
    sink: Sink,
    progress_folder: str,
    commit_lag: timedelta | None = None,
) -> StreamingQuery:
    """Start streaming into the sink, resuming from any checkpoint in ``progress_folder``.

    Args:
        progress_folder: The checkpoint location. Must be on shared storage.
        commit_lag: The trigger interval. Buffering lets most slightly late rows be sorted within
            their batch instead of forcing a rewrite. It is not a watermark: later rows are still
            ingested. If omitted, each batch starts as soon as the previous one commits.
    """
    writer = _build_stream_writer(stream, sink, progress_folder)
    if commit_lag is not None:
        validate_commit_lag(commit_lag)
        milliseconds = commit_lag // timedelta(milliseconds=1)
        writer = writer.trigger(processingTime=f"{milliseconds} milliseconds")
    return writer.start()


@contextmanager
def ingesting(
    stream: DataFrame,
    sink: Sink,
    progress_folder: str,
    commit_lag: timedelta | None = None,
) -> Iterator[StreamingQuery]:
    """Run a ``start_ingest`` query for the duration of a ``with`` block."""
    query = start_ingest(stream, sink, progress_folder, commit_lag)
    try:
        yield query
    finally:
        query.stop()
    if (error := query.exception()) is not None:
        raise error


def wait_until_committed(query: StreamingQuery) -> None:
    """Block until a running query has committed all data delivered before this call."""
    # The first call can return early if a poll of the source began before the delivery.
    query.processAllAvailable()
    query.processAllAvailable()


def drain(stream: DataFrame, sink: Sink, progress_folder: str) -> None:
    """Commit all available data, then stop. Raises if any commit fails.

    Once this returns, all rows are visible to every reader.
    """
    _build_stream_writer(stream, sink, progress_folder).trigger(
        availableNow=True
    ).start().awaitTermination()


def with_incremental_commits(
    sink: Sink, num_commits: int, sequence_column: str = "seq"
) -> Sink:
    """Wrap a sink to commit each batch in about ``num_commits`` even chunks, in sequence order.

    A stream cannot split a file across batches, so this makes a large file visible to readers
    incrementally. No data is copied: each chunk is a sequence range filter on the batch's files.
    """
    if num_commits < 1:
        raise ValueError("A batch needs at least one commit")
    seq = col(sequence_column)
    quantiles = [i / num_commits for i in range(num_commits)]

    def commit_in_chunks(batch_df: DataFrame) -> None:
        lower_bounds = batch_df.agg(
            percentile_approx(seq, quantiles, 100 * num_commits)
        ).first()[0]
        for lower, upper in pairwise(
            [None, *sorted({*(lower_bounds or [])})[1:], None]
        ):
            lower_filter = lit(True) if lower is None else seq >= lower
            upper_filter = lit(True) if upper is None else seq.isNull() | (seq < upper)
            sink(batch_df.filter(lower_filter & upper_filter))

    return commit_in_chunks


def with_cached_batch(sink: Sink) -> Sink:
    """Wrap a sink to cache each batch, so that its source files are read only once.

    Spark applies neither predicate pushdown nor column pruning to a micro-batch, so every pass
    would otherwise rescan it in full. The batch is persisted to executor disk until it is
    committed, which leaves memory free for sorting. Lost partitions are reread from the source.
    """

    def commit_cached(batch_df: DataFrame) -> None:
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            sink(batch_df)
        finally:
            batch_df.unpersist()

    return commit_cached


def validate_commit_lag(commit_lag: timedelta) -> None:
    """Raise ``ValueError`` if the commit lag is out of bounds."""
    if not MIN_COMMIT_LAG <= commit_lag <= MAX_COMMIT_LAG:
        raise ValueError(
            f"The commit lag must be from {MIN_COMMIT_LAG.seconds} to {MAX_COMMIT_LAG.seconds} "
            f"seconds, not {commit_lag.total_seconds():g}"
        )


def _build_stream_writer(
    stream: DataFrame, sink: Sink, progress_folder: str
) -> DataStreamWriter:
    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        sink(batch_df)

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", progress_folder
    )
