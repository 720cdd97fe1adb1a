"""Time-partitioned tables: creation, reads, inserts, updates and retention."""

from tickshelf.tables.catalog import TableError
from tickshelf.tables.commits import recover
from tickshelf.tables.corrections import apply_corrections, unmatched_corrections
from tickshelf.tables.create import (
    add_index,
    copy_table,
    create_empty_table,
    create_table,
)
from tickshelf.tables.dictionary import SymbolDictionary
from tickshelf.tables.health import audit
from tickshelf.tables.inserts import (
    append,
    append_newer,
    compact,
    compact_index,
    insert,
    merge,
)
from tickshelf.tables.layout import Layout
from tickshelf.tables.retention import drop_before, drop_periods, expire
from tickshelf.tables.table import TimeSeriesTable, table_exists
from tickshelf.tables.updates import update, upsert

__all__ = [
    "Layout",
    "SymbolDictionary",
    "TableError",
    "TimeSeriesTable",
    "add_index",
    "append",
    "append_newer",
    "apply_corrections",
    "audit",
    "compact",
    "compact_index",
    "copy_table",
    "create_empty_table",
    "create_table",
    "drop_before",
    "drop_periods",
    "expire",
    "insert",
    "merge",
    "recover",
    "table_exists",
    "unmatched_corrections",
    "update",
    "upsert",
]
