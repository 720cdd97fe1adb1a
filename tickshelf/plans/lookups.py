"""Skew-aware joins against a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tickshelf.plans.settings import MAX_BROADCAST_BYTES
from tickshelf.plans.slices import SLICE, Slices

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, including variable-length data, is within the broadcast size limit."""
    row_bytes = _BYTES_PER_ROW + _variable_length_bytes(struct("*"), df.schema)
    total_bytes = df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return total_bytes <= MAX_BROADCAST_BYTES.get(df.sparkSession)


def rows_fit_broadcast(spark: SparkSession, row_count: int, fields: int) -> bool:
    """Like ``fits_broadcast``, for a known number of rows with fixed-width fields."""
    row_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * fields
    return row_count * row_bytes <= MAX_BROADCAST_BYTES.get(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. Intended for join keys that are unique on both sides."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` without sending all rows of a hot key to one task.

    A small lookup table is broadcast, so ``df`` is not shuffled. Otherwise the rows of each hot
    key are salted across slices, and only that key's lookup rows are replicated to those slices.

    Args:
        on: Join keys present on both sides, compared with null-safe equality.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        condition: An additional join condition on the non-key columns of both sides.
        broadcast: The result of ``fits_broadcast``, if the caller has already computed it.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    if fits_broadcast(lookup_df) if broadcast is None else broadcast:
        return _join(df, F.broadcast(lookup_df), on, how, condition)

    # The input partition is part of the salt so that even identical rows are spread out.
    salted_df = df.withColumn("_salt", xxhash64(spark_partition_id(), *df.columns))
    slices = Slices.plan(salted_df, on, ["_salt"])
    sliced_df = slices.assign(salted_df).drop("_salt")
    replicated_df = slices.replicate(lookup_df).hint("merge")
    return _join(sliced_df, replicated_df, [*on, SLICE], how, condition).drop(SLICE)


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format, excluding its fixed-width field."""
    size = lit(0)
    if isinstance(data_type, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(data_type, StructType):
        field_sizes = (
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        size = sum(field_sizes, lit(_BYTES_PER_FIELD * (1 + len(data_type))))
    elif isinstance(data_type, ArrayType):
        fixed_bytes = (array_size(value) + 2).cast("long") * _BYTES_PER_FIELD
        size = aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _variable_length_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        size = _variable_length_bytes(map_keys(value), ArrayType(data_type.keyType))
        size += _variable_length_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return zeroifnull(size).cast("long")


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        conditions.append(condition)
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
