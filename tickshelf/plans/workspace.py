"""The database in which a job stores its tables, streaming checkpoints and models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickshelf.plans.sharing import shared_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """A database in the session catalog."""

    spark: SparkSession
    database: str

    @classmethod
    def open(cls, spark: SparkSession, database: str | None = None) -> Workspace:
        """Open the named database to resume from earlier runs, creating it if needed.

        If no name is given, create an empty database in the cluster's shared directory, which
        isolates the run from all other runs.
        """
        if database is None:
            database = f"tickshelf_{uuid.uuid4().hex}"
            spark.sql(
                "CREATE DATABASE IDENTIFIER(:database) LOCATION :folder",
                {"database": database, "folder": f"{shared_folder(spark)}/{database}"},
            )
            log.info("Working in the new database %s", database)
        else:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
                {"database": database},
            )
        return cls(spark, database)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Workspace]:
        """Yield a new workspace, and drop its database and all contents on exit."""
        workspace = cls.open(spark)
        try:
            yield workspace
        finally:
            spark.sql(
                "DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": workspace.database}
            )

    def name(self, table: str) -> str:
        """Return the qualified name of a table in this database."""
        return f"{self.database}.{table}"

    def folder(self, subdir: str) -> str:
        """Return a directory path under the database location for non-table files."""
        return f"{self.spark.catalog.getDatabase(self.database).locationUri}/job-files/{subdir}"
