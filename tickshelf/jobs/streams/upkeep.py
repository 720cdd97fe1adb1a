"""Continuous ingestion with compaction and retention to limit side table growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import StructType

from tickshelf.functions.periods import parse_period
from tickshelf.jobs.market_data import MONTHLY_INDEXED_LAYOUT, get_or_create_trade_table
from tickshelf.jobs.storage.changes import correct_trades
from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import FEED_SCHEMAS, stream_dataset
from tickshelf.streaming.runner import drain, with_incremental_commits
from tickshelf.tables import (
    SymbolDictionary,
    TimeSeriesTable,
    compact_index,
    drop_before,
    merge,
    recover,
)
from tickshelf.tables.corrections import corrections_log


class TradeStore:
    """An indexed trade table with its quarantine, corrections log and symbol dictionary.

    Args:
        compact_every: Number of commits between side table compactions.
    """

    def __init__(self, table: TimeSeriesTable, compact_every: int) -> None:
        self.table = table
        self.dictionary = SymbolDictionary(table.spark, f"{table.name}__dictionary")
        schema = StructType.fromDDL(FEED_SCHEMAS["trade_corrections"])
        self.ledgers = {
            "quarantine": table.quarantine,
            "corrections": corrections_log(table, schema, "correction_id"),
            "dictionary": self.dictionary.ledger,
        }
        self._compact_every = compact_every
        self._commits = 0
        recover(table)
        missing_symbols = table.index_entries().join(
            self.dictionary.entries(), "symbol", "left_anti"
        )
        if not missing_symbols.isEmpty():
            self.dictionary.extend(table.read(), "trades")

    def take_trades(self, trades: DataFrame) -> None:
        """Merge trades and assign IDs to the symbols of the stored rows."""
        extent = merge(self.table, trades).offered
        self.dictionary.extend(extent.stored_rows(self.table.snapshot()), "trade_feed")
        self._count_commit()

    def take_corrections(self, corrections: DataFrame) -> None:
        """Log corrections and apply them."""
        correct_trades(self.table, corrections)
        self._count_commit()

    def expire(self, keep_from: str) -> None:
        """Drop old partitions, plus quarantine and correction entries older than all remaining trades."""
        drop_before(self.table, keep_from)
        first_seq = lit(self.table.read().agg(F.min("seq")).first()[0])
        self.ledgers["quarantine"].compact(keep=col("seq") >= first_seq)
        self.ledgers["corrections"].compact(keep=col("trade_seq") >= first_seq)
        self.compact()

    def compact(self) -> None:
        """Compact each side table that has multiple files."""
        for ledger in self.ledgers.values():
            ledger.compact()
        compact_index(self.table)

    def entry_counts(self) -> dict[str, int]:
        """Return the number of entries in each side table."""
        counts = {name: ledger.read().count() for name, ledger in self.ledgers.items()}
        return counts | {"index": self.table.index_entries().count()}

    def file_totals(self, side_table: str) -> tuple[int, int]:
        """Return a side table's data file count and total size in bytes."""
        storage = (self.ledgers | {"index": self.table.index})[side_table].storage
        if not storage.exists():
            return 0, 0
        return tuple(
            storage.files().agg(count("*"), zeroifnull(F.sum("length"))).first()
        )

    def _count_commit(self) -> None:
        self._commits += 1
        if self._commits % self._compact_every == 0:
            self.compact()


def stream_side_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    commits: int = 3,
    compact_every: int = 2,
    keep_from: str = "2023-03",
) -> DataFrame:
    """Ingest the feed and its corrections, compact side tables periodically, and expire old data.

    Returns each side table's row count just before and after expiration, and its final file count
    and size. Dictionary entries never expire, so symbol IDs are stable.
    """
    parse_period(keep_from)
    if compact_every < 1:
        raise ValueError("Compaction can follow every commit at the most")
    workspace = Workspace.open(spark, database)
    store = TradeStore(
        get_or_create_trade_table(workspace, data_dir, MONTHLY_INDEXED_LAYOUT),
        compact_every,
    )

    feed = stream_dataset(spark, data_dir, "trade_feed").drop("batch_no")
    drain(
        feed,
        with_incremental_commits(store.take_trades, commits),
        workspace.folder("upkeep_feed_progress"),
    )
    corrections = stream_dataset(spark, data_dir, "trade_corrections")
    sink = with_incremental_commits(store.take_corrections, commits, "correction_id")
    drain(corrections, sink, workspace.folder("upkeep_corrections_progress"))

    counts_before = store.entry_counts()
    store.expire(keep_from)
    counts_after = store.entry_counts()
    return spark.createDataFrame(
        [
            (name, counts_before[name], counts_after[name], *store.file_totals(name))
            for name in counts_before
        ],
        "side_table STRING, rows_before LONG, rows_after LONG, file_count LONG, byte_count LONG",
    )
