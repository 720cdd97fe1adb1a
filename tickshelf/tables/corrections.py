"""Merge keyed corrections into a table.

Every correction is also logged in a side table. The log tracks unmatched corrections and
prevents a replayed older correction from overwriting a newer one.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    when,
    width_bucket,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from tickshelf.plans.lookups import fits_broadcast, lookup_join
from tickshelf.plans.sharing import cached
from tickshelf.tables.commits import update_segments, recover
from tickshelf.tables.layout import SEGMENT_KEY
from tickshelf.tables.side_tables import AppendOnlyTable, DeduplicatedTable
from tickshelf.tables.table import TimeSeriesTable

_MATCHED = "matched_a_row"
# Enough ranges to skip most of a long history, but few enough to evaluate for every row.
_TARGET_RANGES = 32


def apply_corrections(
    table: TimeSeriesTable,
    corrections: DataFrame,
    *,
    id_column: str,
    target_column: str,
    new_values: Mapping[str, str],
    keep_from: datetime | None = None,
    recount: bool = True,
) -> int:
    """Apply the latest corrections and return the number of rows changed.

    Each column takes its latest non-null correction, independently of the others. Only segments
    in which a value actually changes are rewritten.

    Args:
        id_column: The column holding each correction's own sequence number.
        target_column: The column holding the sequence number of the stored row to correct.
        new_values: Maps each stored column to the ``corrections`` column with its new value.
        keep_from: Retention cutoff. Partitions ending at or before it are about to be dropped, so
            corrections to their rows are logged as matched but not applied.
        recount: Recompute index counts by rereading the rewritten segments. If False, existing
            counts are reused unless the indexed column itself is corrected.
    """
    table.check_numbered()
    table.check_assignable(new_values)
    snapshot = recover(table)
    seq = table.layout.sequence_column
    log_table = corrections_log(table, corrections.schema, id_column)
    min_target, max_target, *id_range = corrections.agg(
        F.min(target_column), F.max(target_column), F.min(id_column), F.max(id_column)
    ).first()

    logged_df = log_table.read().filter(
        col(target_column).between(min_target, max_target)
    )
    latest_df = _latest_values(
        corrections, logged_df, id_column, target_column, new_values
    )
    corrected = {name: coalesce(f"_new_{name}", name) for name in new_values}
    differs = reduce(
        or_, (~value.eqNullSafe(col(name)) for name, value in corrected.items())
    )

    with cached(latest_df.withColumnRenamed(target_column, seq)) as updates:
        candidates = snapshot.rows.filter(
            _target_range_filter(updates, seq, min_target, max_target)
        )
        if can_broadcast := fits_broadcast(updates):
            updates = broadcast(updates)
        joined = candidates.join(updates, seq).select(
            seq, SEGMENT_KEY, differs.alias("_differs")
        )
        with cached(joined) as matches:
            counts = dict(
                matches.filter("_differs").groupBy(SEGMENT_KEY).count().collect()
            )
            targets = matches.select(
                col(seq).alias(target_column), lit(True).alias(_MATCHED)
            )
            outcomes = lookup_join(
                corrections, targets, [target_column], broadcast=can_broadcast
            )
            log_table.add(outcomes.fillna({_MATCHED: False}), tuple(id_range))

        def apply_updates(df: DataFrame) -> DataFrame:
            return (
                df.join(updates, seq, "left").withColumns(corrected).select(*df.columns)
            )

        if keep_from is not None:
            counts = {
                key: n
                for key, n in counts.items()
                if key >= table.layout.key_of(keep_from)
            }
        keeps_counts = not recount and table.layout.index_column not in new_values
        update_segments(
            table,
            snapshot,
            counts,
            apply_updates,
            shuffles=not can_broadcast,
            keeps_counts=keeps_counts,
        )
    return sum(counts.values())


def corrections_log(
    table: TimeSeriesTable, schema: StructType, id_column: str
) -> DeduplicatedTable:
    """Return the deduplicated log of matched and unmatched corrections with the given schema."""
    log_schema = StructType([*schema, StructField(_MATCHED, BooleanType())])
    return DeduplicatedTable(table.spark, _log_table_name(table), log_schema, id_column)


def unmatched_corrections(table: TimeSeriesTable) -> DataFrame:
    """Return corrections that matched no row when first received. The log must already exist."""
    logged_df = AppendOnlyTable.open(table.spark, _log_table_name(table)).read()
    return logged_df.filter(~col(_MATCHED)).drop(_MATCHED)


def _log_table_name(table: TimeSeriesTable) -> str:
    return f"{table.name}__corrections"


def _target_range_filter(
    updates: DataFrame, seq: str, min_seq: int | None, max_seq: int | None
) -> Column:
    """Build a filter of sequence number ranges covering all targets, for row group pruning.

    With a single range, one old or mistyped target would force a scan of the entire history.
    """
    bucket = width_bucket(seq, lit(min_seq), lit(max_seq), _TARGET_RANGES)
    ranges = (
        updates.filter(col(seq).isNotNull()).groupBy(bucket).agg(F.min(seq), F.max(seq))
    )
    predicates = (col(seq).between(low, high) for _, low, high in ranges.collect())
    return reduce(or_, predicates, lit(False))


def _latest_values(
    corrections: DataFrame,
    logged_df: DataFrame,
    id_column: str,
    target_column: str,
    new_values: Mapping[str, str],
) -> DataFrame:
    """Return one row per target in ``corrections``, with each column's latest non-null value."""
    latest_exprs = [
        max_by(source, when(col(source).isNotNull(), col(id_column))).alias(
            f"_new_{name}"
        )
        for name, source in new_values.items()
    ]
    return (
        corrections.unionByName(logged_df, allowMissingColumns=True)
        .groupBy(target_column)
        .agg(bool_or(col(_MATCHED).isNull()).alias("_in_batch"), *latest_exprs)
        .filter("_in_batch")
        .drop("_in_batch")
    )
