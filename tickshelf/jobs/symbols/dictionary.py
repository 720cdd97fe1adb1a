"""Dictionary encoding of symbols as integer IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickshelf.plans.workspace import Workspace
from tickshelf.sources.datasets import read_dataset
from tickshelf.tables import SymbolDictionary
from tickshelf.tables.side_tables import EntryLog


def symbol_dictionary(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Assign IDs to historical symbols in arrival order, then add new symbols from the feed."""
    dictionary = SymbolDictionary(
        spark, Workspace.open(spark, database).name("symbols")
    )
    for source in ("trades", "trade_feed"):
        dictionary.extend(read_dataset(spark, data_dir, source), source)
    return dictionary.entries()


def symbol_encode_decode(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    wanted: tuple[str, ...] = ("EURO", "USD", "UNLISTED"),
) -> DataFrame:
    """Store trades with encoded symbols, flag the ``wanted`` symbols by ID, and decode the result."""
    workspace = Workspace.open(spark, database)
    trades = read_dataset(spark, data_dir, "trades")
    dictionary = SymbolDictionary(spark, workspace.name("symbols"))
    dictionary.extend(trades, "trades")
    encoded_df = dictionary.encode(trades)
    encoded_log = EntryLog(spark, workspace.name("encoded_trades"), encoded_df.schema)
    encoded_log.put(0, encoded_df)

    is_selected = col("symbol_id").isin(dictionary.ids_of(wanted)).eqNullSafe(True)
    flagged_df = encoded_log.read().select(
        "seq", "symbol_id", is_selected.alias("selected")
    )
    return dictionary.decode(flagged_df).select(
        "seq", "symbol_id", "symbol", "selected"
    )
