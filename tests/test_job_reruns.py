"""Idempotency tests: rerunning a job on the tables from its first run returns the same rows."""

import inspect

import pytest

from tests.comparison import assert_same_table
from tests.support import side_by_side
from tickshelf.jobs import all_jobs
from tickshelf.plans.workspace import Workspace

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "database" in inspect.signature(job).parameters
}

# These jobs report the work done by the current run, and their second run is a no-op.
NO_OP_RESULTS = {
    "create_table_if_absent": ("outcome", "exists"),
    "expire_old_partitions": ("dropped", False),
    "compact_appended_partitions": ("compacted", False),
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    def run_twice(name):
        database = Workspace.open(spark).database
        return [
            JOBS[name](spark, awkward_dir, database=database).toArrow()
            for _ in range(2)
        ]

    with side_by_side(request, run_twice) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_is_idempotent(name, results):
    first, second = results[name].result()

    if name in NO_OP_RESULTS:
        column, value = NO_OP_RESULTS[name]
        assert (
            set(second[column].to_pylist()) == {value} != set(first[column].to_pylist())
        )
    elif name == "stream_side_table_upkeep":
        # The second run starts from the rows retained by the first and expires no more.
        assert_same_table(
            second, first.set_column(1, "rows_before", first["rows_after"])
        )
    else:
        assert_same_table(second, first)
