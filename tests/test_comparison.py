"""Tests that the table comparison helper used by the job tests detects real differences."""

import math

import pyarrow as pa
import pytest

from tests.comparison import assert_same_table


def test_ignores_row_order_and_float_rounding_errors():
    assert_same_table(
        pa.table({"key": [1, 2, 3], "value": [0.1 + 0.2, math.nan, None]}),
        pa.table({"key": [3, 2, 1], "value": [None, math.nan, 0.3]}),
    )


@pytest.mark.parametrize(
    ("found", "wanted"),
    [
        ([1.0, math.nan], [1.0, None]),
        ([1.0], [1.000001]),
        ([1, 1, 2], [1, 2, 2]),
        ([1, 1], [1]),
        (["a", ""], ["a", None]),
        ([1], [1.0]),
    ],
)
def test_detects_differences(found, wanted):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"value": found}), pa.table({"value": wanted}))
