"""Running aggregates, computed in parallel even within a single series.

Large series are range-partitioned into slices. Each slice is pre-aggregated, then given up to two
boundary rows: one summarizing all preceding slices and one summarizing all following slices. A
window over the slice and its boundary rows gives the same result as a window over the full series.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from tickshelf.functions.columns import ColumnLike, as_column
from tickshelf.plans.slices import SLICE, Slices

_AGGREGATES = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "last": lambda value: last(value, ignorenulls=True),
}
_SPANS = ("so_far", "before", "after", "all")

# Row marker: -1 for the summary of preceding slices, 0 for data rows, 1 for following slices.
_EDGE = "_edge"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame within each row's series. Nulls are ignored.

    Attributes:
        aggregate: ``sum``, ``min``, ``max``, or ``last`` for the most recent value.
        value: Column or expression to aggregate.
        over: Window frame: ``so_far`` (up to and including the current row and its ties),
            ``before`` or ``after`` (both excluding the current row), or ``all``.
    """

    aggregate: str
    value: ColumnLike
    over: str = "so_far"

    def __post_init__(self) -> None:
        if self.aggregate not in _AGGREGATES or self.over not in _SPANS:
            raise ValueError(
                f"Use an aggregate of {list(_AGGREGATES)} over one of {_SPANS}"
            )
        if self.aggregate == "last" and self.over in ("after", "all"):
            raise ValueError("The most recent value can only be taken looking back")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    sized_like: DataFrame | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Add running aggregate columns, shuffling the input rows once.

    Args:
        keys: Columns that identify a series; empty for a single series.
        order_by: Timestamp or integer columns that order each series. Rows that tie on all of
            them go to the same task, in unspecified order.
        aggregates: Mapping of output column names to aggregates.
        sized_like: A cheaper DataFrame with the same key and order columns, used to plan the
            slices, such as the input before deduplication.
        slices: Precomputed slice plan, if available.
    """
    slices = slices or Slices.plan(
        df if sized_like is None else sized_like, keys, order_by
    )
    values_df = df.withColumns(
        {name: as_column(spec.value) for name, spec in aggregates.items()}
    )
    sliced_df = slices.assign(values_df).withColumn(_EDGE, lit(0))
    if slices.cuts:
        sliced_df = sliced_df.unionByName(
            _edge_rows(values_df, slices, aggregates), allowMissingColumns=True
        )

    windows = _window_specs([*keys, SLICE], [_EDGE, *order_by])
    agg_exprs = {
        name: _AGGREGATES[spec.aggregate](name).over(windows[spec.over])
        for name, spec in aggregates.items()
    }
    return sliced_df.withColumns(agg_exprs).filter(col(_EDGE) == 0).drop(SLICE, _EDGE)


def _edge_rows(
    values_df: DataFrame, slices: Slices, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Build boundary rows for split series, aggregating earlier and, if needed, later slices."""
    windows = _window_specs(slices.keys, [SLICE])

    def build_boundary(edge: int, frame: str) -> Column:
        agg_exprs = (
            _AGGREGATES[spec.aggregate](name).over(windows[frame]).alias(name)
            for name, spec in aggregates.items()
        )
        return struct(lit(edge).alias(_EDGE), *agg_exprs)

    boundaries = [build_boundary(-1, "before")]
    if any(spec.over in ("after", "all") for spec in aggregates.values()):
        boundaries.append(build_boundary(1, "after"))
    boundaries_df = _slice_totals(values_df, slices, aggregates).withColumn(
        "_sides", array(*boundaries)
    )
    return boundaries_df.select(*slices.keys, SLICE, inline("_sides"))


def _slice_totals(
    values_df: DataFrame, slices: Slices, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return per-slice partial aggregates for every split series with any non-null value."""

    def aggregate_slice(name: str, spec: RunningAggregate) -> Column:
        if spec.aggregate == "last":
            return max_by(name, when(col(name).isNotNull(), col("_place")))
        return _AGGREGATES[spec.aggregate](name)

    has_value = reduce(or_, (col(name).isNotNull() for name in aggregates))
    totals_df = (
        slices.assign(values_df.filter(slices.is_cut & has_value))
        .withColumn("_place", struct(*slices.order))
        .groupBy(*slices.keys, col(SLICE).alias("_own"))
        .agg(
            *(
                aggregate_slice(name, spec).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )

    # Each populated slice emits null rows for empty slices after it; the first covers leading ones.
    slice_window = Window.partitionBy(*slices.keys).orderBy("_own")
    start = when(row_number().over(slice_window) == 1, slices.first).otherwise(
        col("_own")
    )
    end = coalesce(lead("_own").over(slice_window) - 1, slices.last)
    is_source_slice = col(SLICE) == col("_own")
    return (
        totals_df.withColumn("_covered", sequence(start, end))
        .withColumn(SLICE, explode("_covered"))
        .select(
            *slices.keys,
            SLICE,
            *(when(is_source_slice, col(name)).alias(name) for name in aggregates),
        )
    )


def _window_specs(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> dict[str, WindowSpec]:
    """Return the window spec for each supported frame.

    ``after`` uses a preceding frame in descending order, because Spark recomputes an
    unbounded-following frame for every row.
    """
    asc_window = Window.partitionBy(*partition_by).orderBy(*order_by)
    desc_window = Window.partitionBy(*partition_by).orderBy(*map(desc, order_by))
    return {
        "so_far": asc_window.rangeBetween(Window.unboundedPreceding, Window.currentRow),
        "before": asc_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": desc_window.rowsBetween(Window.unboundedPreceding, -1),
        "all": asc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
