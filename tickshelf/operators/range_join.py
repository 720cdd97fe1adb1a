"""Point-in-interval range join, implemented as an equi-join on time bins.

Each range is exploded into the bins it overlaps, and each row probes only the bin containing its
timestamp. Longer ranges use wider bins, so no range expands to more than a few hundred bins, even
if it spans thousands of years.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickshelf.functions.numbers import floor_div
from tickshelf.functions.times import DAY, epoch_micros
from tickshelf.plans.lookups import lookup_join

_BINS_PER_RANGE = 256
_BIN_WIDTHS = [DAY * _BINS_PER_RANGE**level for level in range(4)]


def join_time_ranges(
    df: DataFrame,
    ranges_df: DataFrame,
    join_key: str,
    *,
    time_column: str = "ts",
    condition: Column | None = None,
) -> DataFrame:
    """Inner-join each row to the ranges that contain its timestamp and match its key.

    Args:
        ranges_df: Has ``range_start`` (inclusive), ``range_end`` (exclusive) and the
            ``join_key`` column, where null is a wildcard. Its non-key columns are added to
            the matching rows.
        join_key: Name of the equality join column on both sides.
        condition: Additional join predicate over the columns of both sides.
    """
    first, last = col("_first"), col("_last")
    candidate_widths = [
        when(last - first < coarse, fine) for fine, coarse in pairwise(_BIN_WIDTHS)
    ]
    valid_ranges_df = (
        ranges_df.withColumn(
            "_wanted", col(join_key).cast(df.schema[join_key].dataType)
        )
        .drop(join_key)
        .withColumn("_first", epoch_micros("range_start"))
        .withColumn("_last", epoch_micros("range_end") - 1)
        .filter(first <= last)
        .withColumn("_range_width", coalesce(*candidate_widths, lit(_BIN_WIDTHS[-1])))
    )
    range_width = col("_range_width")
    range_key = col("_wanted")
    bin_ids = sequence(floor_div(first, range_width), floor_div(last, range_width))
    bins_df = valid_ranges_df.withColumn("_cell", explode(bin_ids)).withColumn(
        "_cell", xxhash64(range_width, "_cell", range_key)
    )

    # Each row probes once per (bin width, wildcard) combination in use; there are at most eight.
    grids = valid_ranges_df.select(
        range_width, range_key.isNull()
    ).distinct().collect() or [(DAY, True)]
    probe_structs = [
        struct(lit(grid_width).alias("_width"), lit(is_wildcard).alias("_any_key"))
        for grid_width, is_wildcard in sorted(grids)
    ]
    micros = epoch_micros(time_column)
    width = col("_width")
    any_key = col("_any_key")
    probe_key = when(~any_key, col(join_key))
    probe_df = df.select("*", inline(array(*probe_structs))).withColumn(
        "_cell", xxhash64(width, floor_div(micros, width), probe_key)
    )

    # Joining on the bin hash is fast but allows false positives, which this predicate removes.
    key_matches = when(any_key, range_key.isNull()).otherwise(
        col(join_key) == range_key
    )
    join_condition = micros.between(first, last) & (width == range_width) & key_matches
    if condition is not None:
        join_condition &= condition
    range_columns = [name for name in ranges_df.columns if name != join_key]
    joined_df = lookup_join(
        probe_df, bins_df, ["_cell"], "inner", condition=join_condition
    )
    return joined_df.select(*df.columns, *range_columns)
