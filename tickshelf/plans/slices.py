"""Range partitioning of large series into slices to mitigate data skew.

A window partitioned by symbol sends every trade of the busiest symbol to a single task, and also
partitioning by day does not help when most trades fall in one hour. This module samples the data
to find skewed series and picks split points in their sort order that give evenly sized slices.

Split points are fixed before execution, so slice assignment depends only on a row's values and is
deterministic across task retries. A poor sample can make slices uneven, but cannot affect results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from tickshelf.functions.times import epoch_micros
from tickshelf.plans.settings import MIN_SLICE_ROWS, SHUFFLE_PARTITIONS
from tickshelf.plans.sharing import counted_cache

SLICE = "_slice"

_UNSPLIT = -1
# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 8
# A series that would produce fewer slices than this is not worth splitting.
_MIN_SLICES = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class Slices:
    """Split points for series identified by ``keys`` and sorted by ``order``.

    Each entry of ``cuts`` is the hash of a series' keys followed by its sort values. There are at
    most about 16,000 entries, regardless of data size.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...]

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Slices:
        """Compute split points in one pass. ``order`` columns must be timestamps or integers."""
        with dense_sample(df.select(*dict.fromkeys([*keys, *order]))) as (
            sample_df,
            sample_size,
        ):
            return cls.from_sample(sample_df, sample_size, keys, order)

    @classmethod
    def from_sample(
        cls,
        sample_df: DataFrame,
        sample_size: int,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> Slices:
        """Compute split points from a ``dense_sample`` of at most ``sample_size`` rows.

        The sample is downsampled to a bounded size before it is collected to the driver.
        """
        spark = sample_df.sparkSession
        unsplit = cls(tuple(keys), tuple(order), ())
        max_slices = min(_SLICES_PER_TASK * SHUFFLE_PARTITIONS.get(spark), _MAX_SLICES)
        step = min(_SAMPLES_PER_SLICE, MIN_SLICE_ROWS.get(spark))
        fraction = min(1.0, step * max_slices / max(1, sample_size))
        sample = (
            sample_df.select(*unsplit._coordinates(sample_df).values())
            .sample(fraction, seed=1)
            .collect()
        )

        points_by_series = defaultdict(list)
        for point in sample:
            points_by_series[point[0]].append(tuple(point))
        splits = {
            split
            for points in points_by_series.values()
            for split in _even_split_points(points, step)
        }
        return cls(unsplit.keys, unsplit.order, tuple(sorted(splits)))

    @cached_property
    def is_cut(self) -> Column:
        """Whether a row belongs to a series that has more than one slice."""
        return self._series_hash.isin(sorted({split[0] for split in self.cuts}))

    @cached_property
    def first(self) -> Column:
        """The first slice ID of a row's series, if the series is split. Expensive per row."""
        return size(
            F.filter(self._cut_arrays[0], lambda key_hash: key_hash < self._series_hash)
        )

    @cached_property
    def last(self) -> Column:
        """The last slice ID of a row's series, if the series is split. Expensive per row."""
        return size(
            F.filter(
                self._cut_arrays[0], lambda key_hash: key_hash <= self._series_hash
            )
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in each series' sort order."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(_UNSPLIT))
        coordinates = self._coordinates(df)
        df = df.withColumns({**coordinates, SLICE: when(self.is_cut, 0)})
        for step in self._search_steps:
            df = df.withColumn(SLICE, step)
        return df.withColumn(SLICE, coalesce(SLICE, lit(_UNSPLIT))).drop(*coordinates)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its series, adding the ``SLICE`` column."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(_UNSPLIT))
        slice_ids = when(self.is_cut, sequence(self.first, self.last)).otherwise(
            lit([_UNSPLIT])
        )
        return df.withColumn(SLICE, explode(slice_ids))

    @cached_property
    def _series_hash(self) -> Column:
        return xxhash64(*self.keys) if self.keys else lit(0).cast("long")

    @cached_property
    def _cut_arrays(self) -> list[Column]:
        """The split points as one array literal per coordinate."""
        return [lit(np.array(values, dtype=np.int64)) for values in zip(*self.cuts)]

    @cached_property
    def _search_steps(self) -> list[Column]:
        """Binary search steps that count the split points at or before a row.

        Each step is a separate projection, which keeps the search inside generated code.
        """
        steps = []
        for bit in reversed(range(len(self.cuts).bit_length())):
            probe = col(SLICE) + (2**bit - 1)
            at_or_after = lit(True)
            for axis, values in reversed(list(enumerate(self._cut_arrays))):
                split_value = get(values, probe)
                row_value = col(f"_axis{axis}")
                at_or_after = (split_value < row_value) | (
                    (split_value == row_value) & at_or_after
                )
            steps.append(col(SLICE) + when(at_or_after, 2**bit).otherwise(0))
        return steps

    def _coordinates(self, df: DataFrame) -> dict[str, Column]:
        """Return the integer sort key used to compare rows with split points. Nulls sort first."""
        values = [self._series_hash]
        for name in self.order:
            data_type = df.schema[name].dataType
            if isinstance(data_type, (TimestampNTZType, TimestampType)):
                value = epoch_micros(name)
            elif isinstance(data_type, IntegralType):
                value = col(name)
            else:
                raise TypeError(
                    f"Cannot slice by {name!r} of type {data_type.simpleString()}"
                )
            values.append(coalesce(value, lit(_MIN_LONG)))
        return {f"_axis{axis}": value for axis, value in enumerate(values)}


def dense_sample(df: DataFrame) -> AbstractContextManager[tuple[DataFrame, int]]:
    """Cache a sample dense enough for the minimum slice size, and yield it with its row count."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / MIN_SLICE_ROWS.get(df.sparkSession))
    return counted_cache(df.sample(fraction, seed=0))


def _even_split_points(
    points: list[tuple[int, ...]], step: int
) -> list[tuple[int, ...]]:
    """Return points that split a series' sample into even slices of at least ``step`` points."""
    points = sorted(points)
    num_slices = len(points) // step
    if num_slices < _MIN_SLICES:
        return []
    return [points[i * len(points) // num_slices] for i in range(1, num_slices)]
