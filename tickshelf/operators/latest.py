"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``, preserving its null values.

    Uses an aggregation rather than a window, so each task keeps only one candidate per key
    before the shuffle, regardless of skew.
    """
    sort_columns = [name for name in order_by if name not in keys]
    value_columns = [name for name in df.columns if name not in (*keys, *sort_columns)]
    last_row = max_by(
        struct(*sort_columns, *value_columns), struct(*sort_columns)
    ).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*df.columns)
