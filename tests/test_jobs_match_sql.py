"""Check that every job with an equivalent SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from tests.comparison import assert_same_table, run_sql
from tests.support import settings, side_by_side
from tickshelf.jobs import all_jobs, equivalent_sql
from tickshelf.plans.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS

JOBS = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, data_root, awkward_dir, empty_dir) -> Iterator[str]:
    """Yield each input directory, forcing slicing and non-broadcast joins for edge-case data."""
    if request.param == "awkward":
        with settings(spark, {MIN_SLICE_ROWS.key: 3, MAX_BROADCAST_BYTES.key: 0}):
            yield awkward_dir
    else:
        yield empty_dir if request.param == "empty" else str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    with side_by_side(
        request, lambda name: JOBS[name](spark, data_dir).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(name, data_dir, results):
    actual = results[name].result()
    expected = run_sql(data_dir, equivalent_sql(JOBS[name]))

    assert_same_table(actual, expected)
    if "scan_position" in actual.column_names:
        assert actual["scan_position"].to_pylist() == list(
            range(1, actual.num_rows + 1)
        )
