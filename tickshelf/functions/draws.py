"""Deterministic pseudorandom values.

The output of ``rand(seed)`` depends on partitioning. These functions hash the seed, a label and
the row number instead, so results are independent of cluster configuration and task retries,
and any SQL database with ``md5`` can reproduce them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, get, lit, md5, substring

from tickshelf.functions.columns import ColumnLike, as_column

# 52 bits, which a double represents exactly.
_HEX_DIGITS = 13


def random_double(row_number: ColumnLike, seed: int, label: str) -> Column:
    """Sample uniformly from [0, 1). Different labels produce independent samples."""
    digest = md5(concat(lit(f"{seed}:{label}:"), as_column(row_number).cast("string")))
    return (
        conv(substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long") / 16.0**_HEX_DIGITS
    )


def random_symbol(
    row_number: ColumnLike, seed: int, label: str, symbols: Sequence[str]
) -> Column:
    """Sample one value uniformly from ``symbols``."""
    if not symbols:
        raise ValueError("At least one symbol is needed to draw from")
    index = (random_double(row_number, seed, label) * len(symbols)).cast("int")
    return get(lit(list(symbols)), index)
