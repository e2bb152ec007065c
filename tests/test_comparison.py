"""Check that ``assert_same_rows``, which most other tests rely on, detects row, type and value mismatches."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows

ROWS = {"key": [1, 1, 2], "values": [[0.5], [0.5], [1.0, None]]}


def test_ignores_row_order_and_differences_within_tolerance():
    equivalent_rows = {"key": [2, 1, 1], "values": [[1 + 1e-12, None], [0.5], [0.5]]}
    assert_same_rows(pa.table(equivalent_rows), pa.table(ROWS))


@pytest.mark.parametrize(
    "change",
    [
        {"key": [1, 2, 2]},
        {"key": pa.array([1, 1, 2], pa.int32())},
        {"values": [[0.5], [0.5], [1 + 1e-8, None]]},
        {"values": [[0.5], [0.5], [1.0, float("nan")]]},
        {"values": [[0.5], [0.5, 1.0], [None]]},
    ],
)
def test_detects_row_type_and_value_mismatches(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS | change), pa.table(ROWS))
