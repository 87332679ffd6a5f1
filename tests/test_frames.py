import pandas as pd
import pytest

from tests.frames import assert_same_rows


@pytest.mark.parametrize("column, changed", [("flag", True), ("n", 3)])
def test_a_flipped_flag_or_a_count_off_by_one_is_a_difference(column, changed):
    want = pd.DataFrame({"key": ["a", "b"], "flag": [True, False], "n": [1, 2]})
    got = want.copy()
    got.loc[1, column] = changed
    assert_same_rows(want, want)
    with pytest.raises(AssertionError):
        assert_same_rows(got, want)
