"""Aggregates over a trailing time window that ends at each row.

Spark's range frame recomputes the window for every row, which is quadratic on bursty data. This
module buckets time into blocks of the window length, so each window is a prefix (head) of its own
block plus a suffix (tail) of the previous one. Both are running aggregates, so the cost is linear.
Nothing is subtracted, so a large value that has left the window causes no loss of precision.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tickshelf.functions.columns import ColumnLike, as_column
from tickshelf.functions.numbers import floor_div
from tickshelf.functions.times import epoch_micros
from tickshelf.operators.running import RunningAggregate, with_running_aggregates
from tickshelf.plans.slices import Slices, dense_sample

# Each row emits an enter event and, one window length later, a leave event. Leaves sort first on
# ties. Rows with the same timestamp enter together and read their aggregates on entry. If there are
# too many for one task, they enter in sequence order and read them in a separate _ASKS event.
_LEAVES, _ENTERS, _ASKS = 0, 1, 2

_COMBINE = {
    "sum": lambda head, tail: coalesce(head + tail, head, tail),
    "min": least,
    "max": greatest,
}


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    length_micros: int,
    columns: Mapping[str, tuple[str, ColumnLike]],
    *,
    time_column: str = "ts",
    sequence_column: str = "seq",
) -> DataFrame:
    """Add aggregates over the rows of the same series in ``(time - length, time]``.

    Rows with equal timestamps are included in each other's windows. Timestamps must not be null.

    Args:
        columns: Maps each output column to ``sum``, ``min`` or ``max`` and the value to aggregate.
    """
    if length_micros <= 0:
        raise ValueError("A trailing window needs a length above zero")
    event = col("_event")
    last_event = col("_last_event")
    event_time = epoch_micros(time_column) + when(
        event == _LEAVES, length_micros
    ).otherwise(0)
    partition_by = ["_block", *keys]
    order_by = ["_at", "_event", "_turn"]

    def explode_events(source_df: DataFrame, is_skewed: Column) -> DataFrame:
        return (
            source_df.withColumn(
                "_last_event", when(is_skewed, _ASKS).otherwise(_ENTERS)
            )
            .withColumn("_turn", when(is_skewed, col(sequence_column)).otherwise(0))
            .withColumn("_event", explode(sequence(lit(_LEAVES), last_event)))
            .withColumn("_at", event_time)
            .withColumn("_block", floor_div("_at", length_micros))
        )

    with dense_sample(df.select(*keys, time_column, sequence_column)) as (
        sample_df,
        size,
    ):
        skewed = Slices.from_sample(
            sample_df, size, [*keys, time_column], [sequence_column]
        ).is_cut
        slices = Slices.from_sample(
            explode_events(sample_df, skewed),
            (_ASKS + 1) * size,
            partition_by,
            order_by,
        )

    running_aggs: dict[str, RunningAggregate] = {}
    results: list[Column] = []
    for name, (aggregate, value) in columns.items():
        head, tail = f"_head_{name}", f"_tail_{name}"
        running_aggs[head] = RunningAggregate(
            aggregate, when(event == _ENTERS, as_column(value)), "so_far"
        )
        running_aggs[tail] = RunningAggregate(
            aggregate, when(event == _LEAVES, as_column(value)), "after"
        )
        results.append(_COMBINE[aggregate](col(head), col(tail)).alias(name))

    aggregated_df = with_running_aggregates(
        explode_events(df, skewed), partition_by, order_by, running_aggs, slices=slices
    )
    return aggregated_df.filter(event == last_event).select(*df.columns, *results)
