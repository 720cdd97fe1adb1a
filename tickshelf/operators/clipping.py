"""Sigma clipping: estimate each series' baseline by iteratively removing outliers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, greatest, lit, log2, sqrt, when

from tickshelf.plans.lookups import fits_broadcast, lookup_join
from tickshelf.plans.sharing import checkpoint


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    *,
    deviations: float = 3.0,
    slack: float = 1e-6,
) -> DataFrame:
    """Sigma-clip each series of finite values until convergence, with no iteration limit.

    Each iteration removes values whose distance from the current mean exceeds ``deviations``
    population standard deviations plus the absolute tolerance ``slack``. Returns one row per
    series with ``kept_count``, ``removed_count``, ``passes`` (iterations that removed values),
    and the ``mean`` and ``deviation`` of the remaining values.

    Each series is pre-aggregated into value counts, which stay distributed. The remaining values
    always form an interval, so only its lower and upper bounds are tracked.
    """
    if deviations < 1 or slack <= 0:
        raise ValueError(
            "Clipping needs at least one deviation and some slack to keep any value"
        )
    value_counts_df = checkpoint(
        df.groupBy(*keys, col(value_column).alias("_value")).agg(
            F.count("*").alias("_count")
        )
    )
    value, count = col("_value"), col("_count")
    initial_bounds_df = checkpoint(
        value_counts_df.groupBy(*keys).agg(
            F.sum(count).alias("_total"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
    )
    can_broadcast = fits_broadcast(initial_bounds_df)

    def join_values(series_df: DataFrame) -> DataFrame:
        in_bounds = value.between(col("_low"), col("_high"))
        return lookup_join(
            value_counts_df,
            series_df,
            keys,
            "inner",
            condition=in_bounds,
            broadcast=can_broadcast,
        )

    scaled_df = join_values(initial_bounds_df.withColumn("_scale", _scale()))
    active_df = scaled_df.groupBy(*keys, "_total", "_scale").agg(
        *_remaining_stats(lit(True))
    )
    distance = F.abs(value / col("_scale") - col("mean") / col("_scale"))
    is_outlier = distance > deviations * col("_spread") + slack / col("_scale")
    converged_dfs: list[DataFrame] = []
    while True:
        bounds_df = active_df.select(
            *(*keys, "_total", "_low", "_high"),
            col("_next_mean").alias("mean"),
            _scale().alias("_scale"),
        )
        stddev = sqrt(F.sum(distance * distance * count) / F.sum(count)).alias(
            "_spread"
        )
        stats_df = checkpoint(
            join_values(join_values(bounds_df).groupBy(*bounds_df.columns).agg(stddev))
            .groupBy(*keys, "_total", "mean", "_spread", "_scale")
            .agg(
                F.sum(count).alias("kept_count"),
                bool_or(is_outlier).alias("_clipped"),
                *_remaining_stats(~is_outlier),
            )
        )
        converged_dfs.append(
            stats_df.filter(~col("_clipped")).select(
                *keys,
                "kept_count",
                (col("_total") - col("kept_count")).alias("removed_count"),
                lit(len(converged_dfs)).alias("passes"),
                "mean",
                (col("_spread") * col("_scale")).alias("deviation"),
            )
        )
        active_df = stats_df.filter("_clipped")
        if active_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)


def _scale() -> Column:
    """Return a power of two near a series' largest magnitude, so sums and squares don't overflow."""
    max_magnitude = greatest(F.abs("_low"), F.abs("_high"), lit(1.0))
    return F.pow(lit(2.0), floor(log2(max_magnitude)) - 1)


def _remaining_stats(is_inlier: Column) -> list[Column]:
    value = when(is_inlier, col("_value"))
    count = when(is_inlier, col("_count"))
    low, high = F.min(value), F.max(value)
    mean = F.sum(value / col("_scale") * count) / F.sum(count) * col("_scale")
    mean = when(low == high, low).otherwise(mean)
    return [low.alias("_low"), high.alias("_high"), mean.alias("_next_mean")]
