"""Global consecutive row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import get, lit, row_number

from tickshelf.plans.slices import SLICE, Slices


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    *,
    first: int = 1,
    ties: Sequence[str] = ()
) -> DataFrame:
    """Sort the rows by ``order_by`` and add consecutive row numbers.

    Rows are range-partitioned into slices. Each slice is numbered in its own task, offset by the
    row count of all preceding slices. Numbering and output ordering share one shuffle and sort.

    Args:
        order_by: Timestamp or integer columns to sort by.
        output_column: Name of the row number column.
        first: Number assigned to the first row.
        ties: Columns of any type that break ties in ``order_by``.
    """
    slices = Slices.plan(df, [], order_by)
    sliced_df = slices.assign(df)
    slice_offset = lit(0)
    if slices.cuts:
        row_counts = dict(sliced_df.groupBy(SLICE).count().collect())
        offsets = accumulate(
            (row_counts.get(slice_id, 0) for slice_id in range(len(slices.cuts))),
            initial=0,
        )
        slice_offset = get(lit(np.fromiter(offsets, np.int64)), SLICE)

    local_row_number = row_number().over(
        Window.partitionBy(SLICE).orderBy(*order_by, *ties)
    )
    # Partition n holds slice n, so sorting within partitions gives a global order and avoids the
    # extra scan Spark would need to sample range boundaries.
    return (
        sliced_df.repartitionById(len(slices.cuts) + 1, SLICE)
        .withColumn(
            output_column, local_row_number.cast("long") + slice_offset + (first - 1)
        )
        .sortWithinPartitions(SLICE, *order_by, *ties)
        .drop(SLICE)
    )
