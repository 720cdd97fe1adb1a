"""Built-in jobs for broker market data and sensor telemetry.

A job is a function ``job(spark, data_dir, **options)`` that reads Parquet datasets from
``data_dir`` and returns its result as a DataFrame. Jobs that write tables accept a ``database``:
if it is set they resume from previous runs, and otherwise they create a new database.

Jobs that can be expressed in plain SQL have an equivalent DuckDB query, ``<job>.sql``, in the
same directory. The tests validate the job's output against that query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_local_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = function
    return jobs


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default options, if one exists."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
