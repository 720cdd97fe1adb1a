"""Time-series gap detection and gap filling on a regular grid.

Both operators first aggregate each series to one row per time step. Window partition size is
therefore bounded by the number of steps, regardless of the event rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tickshelf.functions.numbers import floor_div
from tickshelf.functions.times import epoch_micros, from_epoch_micros, micros_between

# Fill gaps in chunks of at most this many steps to avoid building one huge array for a long gap.
_STEPS_PER_RUN = 4_096


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_column: str, threshold_micros: int
) -> DataFrame:
    """Return ``last_seen``, ``resumed_at`` and ``silent_micros`` for each gap above the threshold.

    A trailing gap has a null ``resumed_at`` and is measured up to the latest timestamp across
    all series. Timestamps must be non-null.
    """
    # A gap longer than one step must cross a step boundary, so each step's min and max suffice.
    step = floor_div(epoch_micros(time_column), threshold_micros).alias("_step")
    steps_df = df.groupBy(*keys, step).agg(
        F.min(time_column).alias("_first"), F.max(time_column).alias("last_seen")
    )
    resumed_at = lead("_first").over(Window.partitionBy(*keys).orderBy("_step"))
    max_time = df.agg(F.max(time_column)).scalar()
    return (
        steps_df.select(*keys, "last_seen", resumed_at.alias("resumed_at"))
        .withColumn(
            "silent_micros",
            micros_between("last_seen", coalesce("resumed_at", max_time)),
        )
        .filter(col("silent_micros") > threshold_micros)
    )


def fill_grid(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    step_micros: int,
) -> DataFrame:
    """Resample each series to one row per step, from its first observation to its last.

    Each row has ``step_start``, ``row_count`` and the ``mean`` value. For empty steps,
    ``carried`` forward-fills the previous mean and ``interpolated`` interpolates it linearly.
    """
    step = floor_div(epoch_micros(time_column), step_micros).alias("_known")
    observed_df = df.groupBy(*keys, step).agg(
        count("*").alias("_rows"), avg(value_column).alias("_mean")
    )
    window = Window.partitionBy(*keys).orderBy("_known")
    intervals_df = observed_df.withColumns(
        {
            "_length": coalesce(lead("_known").over(window) - col("_known"), lit(1)),
            "_next_mean": lead("_mean").over(window),
        }
    )

    length, chunk_start, offset, mean = map(
        col, ("_length", "_run", "_offset", "_mean")
    )
    chunk_starts = sequence(lit(0), length - 1, lit(_STEPS_PER_RUN))
    offsets = sequence(chunk_start, least(chunk_start + _STEPS_PER_RUN, length) - 1)
    interpolated = mean + (col("_next_mean") - mean) * (offset / length)
    return (
        intervals_df.withColumn("_run", explode(chunk_starts))
        .withColumn("_offset", explode(offsets))
        .select(
            *keys,
            from_epoch_micros((col("_known") + offset) * step_micros).alias(
                "step_start"
            ),
            when(offset == 0, col("_rows")).otherwise(0).alias("row_count"),
            when(offset == 0, mean).alias("mean"),
            mean.alias("carried"),
            when(offset == 0, mean).otherwise(interpolated).alias("interpolated"),
        )
    )
