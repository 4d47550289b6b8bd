"""The row comparison helper used by the other tests detects mismatches."""

import pytest

from tests.support import assert_rows_equal, make_df


@pytest.mark.parametrize(
    "other",
    [
        [],
        [(1, 2.0, "a")] * 2,
        [(2, 2.0, "a")],
        [(1, 2.000001, "a")],
        [(1, None, "a")],
        [(1, 2.0, "a ")],
    ],
)
def test_assert_rows_equal_raises_on_mismatch(spark, other):
    with pytest.raises(AssertionError):
        assert_rows_equal(
            make_df(spark, [(1, 2.0, "a")], "id bigint, amount double, code string"),
            other,
        )
