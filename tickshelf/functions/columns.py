"""Helpers for accepting either a column name or a Column expression."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column
