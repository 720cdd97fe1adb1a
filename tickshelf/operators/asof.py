"""As-of join: match each row to the latest row of another series at or before its timestamp."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tickshelf.functions.columns import ColumnLike, as_column
from tickshelf.operators.running import RunningAggregate, with_running_aggregates


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnLike],
    *,
    time_column: str = "ts",
    sequence_column: str = "seq",
) -> DataFrame:
    """Add ``values`` from the latest right row at or before each left row's timestamp.

    Rows are matched on ``keys`` with no lookback limit, and timestamp ties go to the highest
    sequence number. Values are null for unmatched rows, including those with a null key or
    timestamp. Both sides are unioned into one timeline to avoid generating candidate pairs.

    Args:
        right_df: Has the same key, time and sequence columns as ``left_df``. May have duplicates.
        values: Mapping of output column names to expressions over ``right_df``.
    """
    state = struct(*(as_column(value).alias(name) for name, value in values.items()))
    states_df = right_df.dropna(subset=[*keys, time_column]).select(
        *keys,
        time_column,
        sequence_column,
        state.alias("_state"),
        lit(0).alias("_side"),
    )
    probe_df = left_df.withColumn("_side", lit(1))
    timeline_df = with_running_aggregates(
        probe_df.unionByName(states_df.distinct(), allowMissingColumns=True),
        keys,
        [time_column, "_side", sequence_column],
        {"_state": RunningAggregate("last", "_state")},
        sized_like=probe_df.unionByName(states_df, allowMissingColumns=True),
    )
    return timeline_df.filter(col("_side") == 1).select(*left_df.columns, "_state.*")
