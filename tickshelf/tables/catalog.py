"""Catalog operations used to create and modify every table in this library.

All tables are managed Spark tables, each tagged with the role it was created for. Storage is
only freed through Spark SQL statements on these tables: the library never deletes a path
directly, and it refuses to operate on a table that it did not create.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROLE_PROPERTY = "tickshelf.role"


class TableError(RuntimeError):
    """A table is missing, exists already, or is not in a state that allows the operation."""


@dataclass(frozen=True)
class OuterPartition:
    """An outer partition column whose value is derived from the inner partition column."""

    column: str
    of: Callable[[int], int]


@dataclass(frozen=True)
class CatalogTable:
    """A managed table, optionally partitioned by one integer column."""

    spark: SparkSession
    name: str
    role: str
    partition_column: str | None = None
    grouping: OuterPartition | None = None

    def exists(self) -> bool:
        """Return whether the table exists. Raise if it exists without the expected role."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        if self.properties().get(ROLE_PROPERTY) != self.role:
            raise TableError(
                f"{self.name} exists, but was not created as a {self.role} table"
            )
        return True

    def create(
        self,
        schema: StructType,
        properties: Mapping[str, str] | None = None,
        options: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Create an empty table that defaults to dynamic partition overwrite."""
        options = {"partitionOverwriteMode": "dynamic", **(options or {})}
        properties = {ROLE_PROPERTY: self.role, **(properties or {})}
        options_sql, option_params = _parameterize_pairs("option", options)
        properties_sql, property_params = _parameterize_pairs("property", properties)
        outer = f"{self.grouping.column}, " if self.grouping else ""
        inner = self.partition_column
        partition_clause = f"PARTITIONED BY ({outer}{inner})" if inner else ""
        self._run(
            f"CREATE TABLE IDENTIFIER(:table) ({schema.toNullable().toDDL()}) USING {file_format} "
            f"OPTIONS ({options_sql}) {partition_clause} TBLPROPERTIES ({properties_sql})",
            **option_params,
            **property_params,
        )

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists():
            self._run("DROP TABLE IDENTIFIER(:table)")

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_partitions(
        self,
        keys: Collection[int],
        outer_keys: Collection[int] = (),
        *,
        files_apart: bool = False,
    ) -> DataFrame:
        """Read the given partitions and entire outer partitions, pinned to their current files.

        The result never includes files added later, and it fails if a pinned file is missing.

        Args:
            files_apart: Disable file packing so that each task reads from at most one file.
        """
        partition_dirs = ["/".join(self._assignments(key)) for key in sorted(keys)]
        partition_dirs += [
            f"{self.grouping.column}={outer:d}" for outer in sorted(outer_keys)
        ]
        if not partition_dirs:
            return self.spark.table(self.name).filter("false")
        root, schema = self._root_and_schema
        escaped_root = re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", root)
        session = self._unpacking_session if files_apart else self.spark
        reader = session.read.schema(schema).options(
            basePath=root, ignoreMissingFiles=False
        )
        df = reader.parquet(
            *(f"{escaped_root}/{directory}" for directory in partition_dirs)
        )
        # The union binds the result to the caller's session, while the scan keeps its own config.
        return self.read_partitions([]).unionByName(df) if files_apart else df

    def files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of each Parquet file in the table's directory."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.load(self.location(), "binaryFile").select("path", "length")

    def insert(self, rows: DataFrame, overwrite: bool = False) -> None:
        """Insert rows, matching columns to the table schema by name."""
        columns = [f"`{name}`" for name in self.spark.table(self.name).columns]
        rows.select(*columns).write.insertInto(self.name, overwrite=overwrite)

    def location(self) -> str:
        """Return the table's root directory."""
        details = self._run("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)").collect()
        return next(
            row.data_type for row in reversed(details) if row.col_name == "Location"
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return dict(self._run("SHOW TBLPROPERTIES IDENTIFIER(:table)").collect())

    def set_property(self, key: str, value: str) -> None:
        """Set one property in a single catalog update."""
        statement = "ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES (:key = :value)"
        self._run(statement, key=key, value=value)

    def partitions(self) -> list[int]:
        """Return the partition keys in ascending order, without reading any files."""
        partition_rows = self._run("SHOW PARTITIONS IDENTIFIER(:table)").collect()
        return sorted(int(row.partition.rpartition("=")[2]) for row in partition_rows)

    def drop_partitions(self, keys: Collection[int]) -> None:
        """Drop the given partitions if they exist, freeing their storage."""
        if keys:
            specs = ", ".join(map(self._spec, keys))
            self._run(f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {specs}")

    def discard_partitions(self, keys: Collection[int]) -> None:
        """Drop partitions, even if an interrupted write never registered them in the catalog."""
        if keys:
            specs = " ".join(map(self._spec, keys))
            self._run(f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {specs}")
            self.drop_partitions(keys)

    def rename_partition(self, old: int, new: int) -> None:
        """Change a partition's key without rewriting its files."""
        self._run(
            f"ALTER TABLE IDENTIFIER(:table) {self._spec(old)} RENAME TO {self._spec(new)}"
        )

    @cached_property
    def _root_and_schema(self) -> tuple[str, StructType]:
        return self.location(), self.spark.table(self.name).schema

    @cached_property
    def _unpacking_session(self) -> SparkSession:
        session = self.spark.newSession()
        session.conf.set("spark.sql.files.openCostInBytes", 1 << 40)
        return session

    def _assignments(self, key: int) -> list[str]:
        outer = (
            [f"{self.grouping.column}={self.grouping.of(key):d}"]
            if self.grouping
            else []
        )
        return [*outer, f"{self.partition_column}={key:d}"]

    def _spec(self, key: int) -> str:
        return f"PARTITION ({', '.join(self._assignments(key))})"

    def _run(self, statement: str, **values: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self.name, **values})


def _parameterize_pairs(
    prefix: str, entries: Mapping[str, str]
) -> tuple[str, dict[str, str]]:
    """Return a SQL list of ``'key' = :marker`` pairs and the parameter values to bind."""
    markers = {key: f"{prefix}{index}" for index, key in enumerate(entries)}
    pairs = ", ".join(f"'{key}' = :{marker}" for key, marker in markers.items())
    return pairs, {marker: entries[key] for key, marker in markers.items()}
