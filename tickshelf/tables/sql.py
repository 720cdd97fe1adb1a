"""Create and query time-series tables with Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tickshelf.tables.create import prepare_initial_load, creating
from tickshelf.tables.layout import (
    METADATA_COLUMNS,
    MINUTE_KEY,
    PARTITION_KEY,
    SEGMENT_KEY,
    Layout,
)
from tickshelf.tables.pruning import STRETCH, stretches_needed
from tickshelf.tables.table import TimeSeriesTable, table_exists

_FILL_TABLE = """
INSERT INTO IDENTIFIER(:table)
SELECT * FROM {first_load}
ORDER BY IDENTIFIER(:partition), IDENTIFIER(:segment), IDENTIFIER(:time), IDENTIFIER(:sequence)
"""


def create_table_as(
    spark: SparkSession,
    name: str,
    query: str,
    layout: Layout = Layout(),
    params: Mapping[str, Any] | None = None,
    *,
    if_absent: bool = False,
    **dataframes: DataFrame,
) -> TimeSeriesTable:
    """Store the result of a SQL query as a time-series table, as ``create_table`` would.

    ``CREATE TABLE`` and ``INSERT`` run as separate statements, because an interrupted
    ``CREATE TABLE AS`` leaves an orphaned directory with no catalog entry that blocks every rerun.

    Args:
        query: The SQL query. ``:name`` binds an entry of ``params``, and ``{name}`` references
            one of ``dataframes``.
        if_absent: Return the existing table with this name, if any, instead of raising.
    """
    if if_absent and table_exists(spark, name):
        return TimeSeriesTable.open(spark, name)
    df = spark.sql(query, dict(params or {}), **dataframes)
    identifiers = {
        "table": name,
        "partition": PARTITION_KEY,
        "segment": SEGMENT_KEY,
        **dict(zip(("time", "sequence"), layout.order)),
    }
    with creating(spark, name, df.schema, layout) as table:
        spark.sql(_FILL_TABLE, identifiers, first_load=prepare_initial_load(df, layout))
    return table


def query_table(
    table: TimeSeriesTable, query: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query in which the table's unqualified name resolves to its committed rows.

    Segments are pruned using the query's predicates that compare the time column or the indexed
    column with constants.

    Args:
        params: The values for the query's ``:name`` parameter markers.
    """
    spark = table.spark
    layout = table.layout
    snapshot = table.snapshot()
    body = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    statement = (
        f"WITH {table.name.rpartition('.')[2]} AS (SELECT * FROM {{rows}}) (\n{body}\n)"
    )

    def run_query(df: DataFrame) -> DataFrame:
        return spark.sql(statement, dict(params or {}), rows=df)

    predicate = stretches_needed(spark, table.schema, layout, run_query)
    if layout.index_column is None:
        segment_keys = explode(lit(np.array(snapshot.segments, np.int64))).alias(
            SEGMENT_KEY
        )
        segments_df = spark.range(1).select(segment_keys)
    else:
        segments_df = table.index.counts(snapshot)
    matched_df = segments_df.withColumns(
        dict(zip(STRETCH, layout.segment_minutes()))
    ).filter(predicate)
    df = snapshot.rows_in(
        key for (key,) in matched_df.select(SEGMENT_KEY).distinct().collect()
    )
    # Reapply the predicate with each minute key as a time range so Parquet can skip row groups.
    df = df.withColumns(dict.fromkeys(STRETCH, col(MINUTE_KEY))).filter(predicate)
    return run_query(df.drop(*STRETCH, *METADATA_COLUMNS))
