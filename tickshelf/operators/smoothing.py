"""Exponential smoothing, computed in parallel even within a single series.

Each step is an affine update, ``level = multiplier * previous_level + offset``, and so is any
composition of steps. Each slice of a large series is first reduced to one multiplier and offset.
A prefix scan over those gives each slice's initial level, so slices can be smoothed independently.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, lit, max_by, row_number, when
from pyspark.sql.types import DoubleType, StructField, StructType

from tickshelf.plans.slices import SLICE, Slices


def with_ema(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    weight: float,
    output_column: str,
) -> DataFrame:
    """Add each series' exponential moving average: ``weight * value + (1 - weight) * previous``.

    The average is initialized to the series' first value. All values must be finite.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"The weight must be above 0 and at most 1, not {weight}")
    slices = Slices.plan(df, keys, order_by)
    sliced_df = slices.assign(df).withColumn("_is_row", lit(True))
    if slices.cuts:
        seeds_df = _initial_slice_levels(df, slices, value_column, weight).withColumn(
            "_is_row", lit(False)
        )
        sliced_df = sliced_df.unionByName(seeds_df, allowMissingColumns=True)

    is_first_row = (
        row_number().over(
            Window.partitionBy(*keys, SLICE).orderBy("_is_row", *order_by)
        )
        == 1
    )
    steps_df = sliced_df.withColumn("_starts", is_first_row).withColumns(
        {
            "_keep": when(col("_starts"), 0.0).otherwise(1.0 - weight),
            "_add": when(col("_starts"), 1.0).otherwise(weight) * col(value_column),
        }
    )
    smoothed_df = _apply_recurrence(
        steps_df.sortWithinPartitions(*keys, SLICE, "_is_row", *order_by)
    )
    return smoothed_df.filter("_is_row").select(
        *df.columns, col("_level").alias(output_column)
    )


def _initial_slice_levels(
    df: DataFrame, slices: Slices, value_column: str, weight: float
) -> DataFrame:
    """Return each slice's initial level (the previous slice's final EMA) in ``value_column``."""
    keys, decay = slices.keys, lit(1.0 - weight)
    desc_window = Window.partitionBy(*keys, SLICE).orderBy(*map(desc, slices.order))
    coefficients_df = (
        slices.assign(df.filter(slices.is_cut))
        .withColumn("_age", row_number().over(desc_window) - 1)
        .groupBy(*keys, SLICE)
        .agg(
            F.pow(decay, count("*")).alias("_keep"),
            F.sum(F.pow(decay, "_age") * weight * col(value_column)).alias("_add"),
            max_by(value_column, "_age").alias("_first"),
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    linked_slices_df = coefficients_df.withColumns(
        {
            "_starts": row_number().over(slice_window) == 1,
            "_next": lead(SLICE).over(slice_window),
        }
    )
    # The first slice has no predecessor, so use the series' first value as its previous level.
    is_first_slice = col("_starts")
    multiplier = col("_keep")
    offset = col("_add")
    steps_df = linked_slices_df.withColumns(
        {
            "_keep": when(is_first_slice, 0.0).otherwise(multiplier),
            "_add": when(is_first_slice, offset + multiplier * col("_first")).otherwise(
                offset
            ),
        }
    )
    return (
        _apply_recurrence(steps_df.sortWithinPartitions(*keys, SLICE))
        .filter(col("_next").isNotNull())
        .select(*keys, col("_next").alias(SLICE), col("_level").alias(value_column))
    )


def _apply_recurrence(steps_df: DataFrame) -> DataFrame:
    """Add ``_level = _keep * previous_level + _add`` in row order within each Spark partition."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_level = 0.0
        for batch in batches:
            multipliers = np.array(batch["_keep"])
            offsets = np.array(batch["_add"])
            # Prefix scan: each pass doubles the number of steps composed into each row.
            stride = 1
            while stride < len(batch):
                offsets[stride:] += multipliers[stride:] * offsets[:-stride]
                multipliers[stride:] *= multipliers[:-stride]
                stride *= 2
            levels = multipliers * previous_level + offsets
            previous_level = levels[-1] if len(batch) else previous_level
            yield batch.append_column("_level", pa.array(levels))

    schema = StructType([*steps_df.schema, StructField("_level", DoubleType())])
    return steps_df.mapInArrow(scan_batches, schema)
