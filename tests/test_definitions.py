"""Tests that each job with a reference SQL definition matches that definition's output exactly."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tillwise.definitions import Definitions

DEFINITIONS = Definitions()


@pytest.mark.parametrize(
    "other",
    [
        {"k": [1, 2], "x": [0.5, 0.2501]},
        {"k": [1, 1], "x": [0.5, 0.25]},
        {"k": [1, 2], "x": [0.5, None]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    table = pa.table({"k": [1, 2], "x": [0.5, 0.25]})
    assert_same_rows(table, table.take([1, 0]))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
