"""Run client-supplied SQL queries against the trade table."""

import logging
import time
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickshelf.jobs.market_data import MONTHLY_INDEXED_LAYOUT, get_or_create_trade_table
from tickshelf.plans.sharing import checkpoint
from tickshelf.plans.workspace import Workspace
from tickshelf.tables.sql import query_table

_SUMMARY_SQL = """
SELECT count(*) AS trade_count, count(DISTINCT symbol) AS symbol_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM trades
WHERE """

DEFAULT_STATEMENTS = {
    "range": _SUMMARY_SQL + "ts BETWEEN '2022-12-01' AND '2023-02-01'",
    "hour": _SUMMARY_SQL + "ts >= '2023-02-13 15:00' AND ts < '2023-02-13 16:00'",
    "symbol": _SUMMARY_SQL + "symbol = 'KIVORA'",
    "ends": _SUMMARY_SQL + "ts < '2022-12-01' OR ts >= '2023-03-01'",
    "mixed": _SUMMARY_SQL + "ts < '2022-12-01' OR side = 'cross'",
    "returning": _SUMMARY_SQL
    + """ts >= '2023-03-01' AND ts < '2023-04-01' AND account_id IN (
        SELECT account_id FROM trades WHERE ts >= '2022-11-01' AND ts < '2022-12-01')""",
}

log = logging.getLogger(__name__)


def serve_sql_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    statements: dict[str, str] | None = None,
) -> DataFrame:
    """Run SQL queries against ``trades``, pruning the days that each query's filters exclude.

    Each result row includes the query name as ``statement`` and the number of monthly partitions
    scanned as ``partitions_read``. Elapsed times are logged.

    Args:
        statements: Queries by name. The defaults summarize trades under six typical filters.
    """
    table = get_or_create_trade_table(
        Workspace.open(spark, database), data_dir, MONTHLY_INDEXED_LAYOUT
    )
    results = []
    for name, statement in (statements or DEFAULT_STATEMENTS).items():
        start_time = time.perf_counter()
        result_df = query_table(table, statement)
        partition_dirs = {
            PurePosixPath(file).parent.parent for file in result_df.inputFiles()
        }
        partitions_read = lit(len(partition_dirs)).cast("long").alias("partitions_read")
        results.append(
            checkpoint(result_df).select(
                lit(name).alias("statement"), "*", partitions_read
            )
        )
        log.info(
            "The statement %r took %.0f ms",
            name,
            1_000 * (time.perf_counter() - start_time),
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
