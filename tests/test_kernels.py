"""Property-based tests for the array helpers."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.kernels import arrays, vectors

settings.register_profile("patient", deadline=None, database=None)
settings.load_profile("patient")


def _key_weight_arrays(key_strategy):
    return st.lists(st.tuples(key_strategy, st.integers(-9, 9))).map(
        lambda pairs: np.array(pairs, np.int64).reshape(-1, 2).T
    )


def _expected_sums_by_key(keys, weights):
    return [(key, weights[keys == key].sum()) for key in sorted(set(keys))]


@given(_key_weight_arrays(st.integers(0, 9) | st.integers(2**62, 2**62 + 2)))
def test_sum_by_key(pairs):
    assert list(zip(*arrays.sum_by_key(*pairs))) == _expected_sums_by_key(*pairs)


@given(
    st.lists(st.sampled_from([0.0, 1.0, 2.0, np.inf]), min_size=1), st.integers(1, 6)
)
def test_n_smallest_per_row_matches_stable_sort_prefix(costs, count):
    _, indices = vectors.n_smallest_per_row(np.array([costs]), count)
    sorted_indices = [
        idx for idx in np.argsort(costs, kind="stable") if costs[idx] < np.inf
    ]
    assert list(indices) == sorted(sorted_indices[:count])


@given(st.lists(st.integers(1, 50), min_size=1), st.integers(1, 9))
def test_stable_divide_returns_same_double_for_equal_fractions(tenths, repeats):
    total = sum(t / 10 for t in tenths)
    repeated_total = np.cumsum([t / 10 for t in tenths[::-1] * repeats])[-1]
    assert arrays.stable_divide(total, len(tenths)) == arrays.stable_divide(
        repeated_total, len(tenths) * repeats
    )
