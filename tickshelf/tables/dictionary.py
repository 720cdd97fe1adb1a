"""Persistent dictionary encoding of symbols as dense integer IDs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StructType

from tickshelf.operators.numbering import number_rows
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.sharing import counted_cache
from tickshelf.tables.side_tables import AppendOnlyTable


class SymbolDictionary:
    """Maps symbols to stable, contiguous IDs, assigned from 0 in order of first arrival.

    Symbols are matched exactly, and null has no ID. Each extension is written atomically, so an
    interrupted write leaves no gaps in the IDs.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        schema = "symbol STRING, symbol_id INT, first_seq BIGINT, source STRING"
        self.ledger = AppendOnlyTable(spark, name, StructType.fromDDL(schema))

    def entries(self) -> DataFrame:
        """Return each ``symbol`` with its ``symbol_id``, ``first_seq`` and original ``source``."""
        return self.ledger.read()

    def extend(
        self,
        df: DataFrame,
        source: str,
        column: str = "symbol",
        sequence_column: str = "seq",
    ) -> None:
        """Assign IDs to the new symbols in ``df`` and record their ``source``."""
        existing_df = self.entries()
        symbols_df = (
            df.filter(col(column).isNotNull())
            .groupBy(col(column).alias("symbol"))
            .agg(F.min(sequence_column).alias("first_seq"))
        )
        with counted_cache(symbols_df.join(existing_df, "symbol", "left_anti")) as (
            new_df,
            count,
        ):
            if count == 0:
                return
            numbered_df = number_rows(
                new_df,
                ["first_seq"],
                "symbol_id",
                first=existing_df.count(),
                ties=["symbol"],
            )
            self.ledger.append(numbered_df.withColumn("source", lit(source)))

    def ids_of(self, symbols: Collection[str]) -> list[int]:
        """Return the symbols' IDs for filtering encoded rows, ignoring unknown symbols."""
        ids_df = (
            self.entries().filter(col("symbol").isin(list(symbols))).select("symbol_id")
        )
        return sorted(symbol_id for (symbol_id,) in ids_df.collect())

    def encode(self, df: DataFrame, column: str = "symbol") -> DataFrame:
        """Replace the string ``column`` with ``symbol_id``. An unknown symbol fails the job."""
        lookup_df = self.entries().select(col("symbol").alias(column), "symbol_id")
        is_unknown = col(column).isNotNull() & col("symbol_id").isNull()
        error = raise_error(concat(lit("The dictionary has no id for "), column))
        checked_id = when(is_unknown, error).otherwise(col("symbol_id"))
        return (
            lookup_join(df, lookup_df, [column])
            .withColumn("symbol_id", checked_id)
            .drop(column)
        )

    def decode(self, df: DataFrame, column: str = "symbol") -> DataFrame:
        """Add the string ``column`` by looking up each row's ``symbol_id``."""
        lookup_df = self.entries().select("symbol_id", col("symbol").alias(column))
        return lookup_join(df, lookup_df, ["symbol_id"])
