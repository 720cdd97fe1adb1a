"""Tiled computation of the correlation matrix for many series.

A self-join on day would shuffle one row per series pair and day. Instead, each series is packed
into one row, series with similar date ranges are grouped into blocks of bounded size, and one task
computes the matrix tile for a pair of blocks. Block pairs with insufficient date overlap are
pruned, and tasks emit only final matrix entries.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    log2,
    sequence,
    size,
    struct,
)

from tickshelf.functions.numbers import floor_div
from tickshelf.operators.numbering import number_rows
from tickshelf.plans.sharing import checkpoint

_ENTRY_SCHEMA = "name_a STRING, name_b STRING, common_steps BIGINT, correlation DOUBLE"


def correlation_matrix(
    df: DataFrame,
    name_column: str,
    step_column: str,
    value_column: str,
    min_common: int,
    block_size: int = 128,
) -> DataFrame:
    """Compute the Pearson correlation of series pairs that share at least ``min_common`` steps.

    Each output row has ``name_a`` and ``name_b`` in byte order, the number of ``common_steps``,
    and the ``correlation`` over those steps, which is null if either series is constant on them.

    Args:
        df: One row per series and step, so series length is bounded by the number of time steps.
        name_column: String column that identifies the series.
        step_column: Integer time step column, such as the day.
        value_column: Column of finite numbers.
    """
    if min_common < 1:
        raise ValueError("A correlation needs at least one common step")
    series_df = checkpoint(
        df.groupBy(col(name_column).alias("name"))
        .agg(collect_list(struct(step_column, value_column)).alias("_points"))
        .where(size("_points") >= min_common)
        .select(
            "name",
            col("_points")[step_column].alias("at"),
            col("_points")[value_column].alias("level"),
        )
    )

    def to_dense_matrix(tile_pdf: pd.DataFrame) -> np.ndarray:
        """Pivot the tile into a matrix with one row per series and NaN for missing steps."""
        steps, col_idx = np.unique(
            np.concatenate(tile_pdf["at"].tolist()), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(tile_pdf)), tile_pdf["at"].map(len))
        matrix = np.full((len(tile_pdf), len(steps)), np.nan)
        matrix[row_idx, col_idx] = np.concatenate(tile_pdf["level"].tolist())
        return matrix

    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        """Normalize each row to zero mean and unit L2 norm. Constant rows become all NaN."""
        demeaned = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        has_variance = np.nanmin(matrix, axis=1) < np.nanmax(matrix, axis=1)
        return (
            demeaned
            / np.where(has_variance, np.linalg.norm(demeaned, axis=1), np.nan)[:, None]
        )

    def correlate_tile(key: tuple[int, int], tile_pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        names = tile_pdf["name"].to_numpy()
        block_ids = tile_pdf["block"].to_numpy()
        matrix = to_dense_matrix(tile_pdf)
        present = ~np.isnan(matrix)
        left_rows = np.flatnonzero(block_ids == low)
        right_rows = np.flatnonzero(block_ids == high)
        counts = (present[left_rows].astype(float) @ present[right_rows].T).astype(
            np.int64
        )
        pair_mask = (
            np.triu(counts >= min_common, 1) if low == high else counts >= min_common
        )
        coefficients = np.zeros(counts.shape)
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            left_row = left_rows[i]
            paired_rows = right_rows[pair_mask[i]]
            overlap_mask = present[paired_rows] & present[left_row]
            left_values = normalize_rows(
                np.where(overlap_mask, matrix[left_row], np.nan)
            )
            right_values = normalize_rows(
                np.where(overlap_mask, matrix[paired_rows], np.nan)
            )
            coefficients[i, pair_mask[i]] = np.clip(
                (left_values * right_values).sum(axis=1), -1.0, 1.0
            )
        row_idx, col_idx = np.nonzero(pair_mask)
        return pd.DataFrame(
            {
                "name_a": names[left_rows[row_idx]],
                "name_b": names[right_rows[col_idx]],
                "common_steps": counts[pair_mask],
                "correlation": coefficients[pair_mask],
            }
        )

    tiles = _replicate_to_tiles(series_df, min_common, block_size).groupBy(
        "low", "high"
    )
    ordered_names = {
        "name_a": least("name_a", "name_b"),
        "name_b": greatest("name_a", "name_b"),
    }
    return tiles.applyInPandas(correlate_tile, _ENTRY_SCHEMA).withColumns(ordered_names)


def _replicate_to_tiles(
    series_df: DataFrame, min_common: int, block_size: int
) -> DataFrame:
    """Assign each series a ``block`` and replicate it to that block's ``(low, high)`` tiles."""
    # Group series by length so that long ones don't widen the date range of a block of short ones.
    date_ranges_df = series_df.withColumns(
        {"first": array_min("at"), "last": array_max("at")}
    ).withColumn("length_class", floor(log2(col("last") - col("first") + 1)))
    numbered_df = number_rows(
        date_ranges_df, ["length_class", "first"], "block", first=0, ties=["name"]
    )
    assigned_df = checkpoint(
        numbered_df.withColumn("block", floor_div("block", block_size))
    )
    blocks_df = assigned_df.groupBy("block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    # Two blocks overlap enough only if one starts within the other with min_common steps remaining.
    candidate_starts = explode(sequence("first", col("last") - (min_common - 1))).alias(
        "first"
    )
    block_pairs_df = (
        blocks_df.select(col("block").alias("earlier"), candidate_starts)
        .join(blocks_df, "first")
        .select(
            least("earlier", "block").alias("low"),
            greatest("earlier", "block").alias("high"),
        )
        .distinct()
    )
    tile_blocks_df = block_pairs_df.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    return assigned_df.select("name", "at", "level", "block").join(
        tile_blocks_df, "block"
    )
