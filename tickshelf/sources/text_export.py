"""Exporting rows as lines of text."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tickshelf.tables.catalog import CatalogTable
from tickshelf.tables.side_tables import save_report

log = logging.getLogger(__name__)


def export_lines(
    name: str, df: DataFrame, order_by: Sequence[str], line: Column
) -> CatalogTable:
    """Write one UTF-8 line per row, globally sorted by ``order_by`` across files in name order.

    Returns the text table ``name``, which owns the output directory. A rerun overwrites it through
    the catalog, so it can only delete a previous export, never data at a mistyped path.
    """
    table = save_report(name, df.orderBy(*order_by).select(line.alias("line")), "text")
    log.info("Exported %s to %s", name, table.location())
    return table
