"""Tests for grouping by sorting bit-packed keys, using ``np.unique`` as the reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stageflow.llm.arrays import group_by_value, scatter_group_values

MAX_UINT64 = (1 << 64) - 1


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(MAX_UINT64 - 5, MAX_UINT64)
        | st.integers(0, MAX_UINT64)
    )
)
def test_grouping_matches_numpy_even_when_only_low_bits_differ(numbers):
    values = np.array(numbers, np.uint64)
    indices, offsets = group_by_value(values)
    ranks = scatter_group_values(np.arange(len(offsets) - 1), indices, offsets)
    assert ranks.tolist() == np.unique(values, return_inverse=True)[1].tolist()
    assert values.tolist() == numbers
