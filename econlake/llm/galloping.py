"""Sorted array intersection using galloping search: exponential, then binary search (Bentley and Yao, 1976)."""

from typing import NamedTuple

import numpy as np

# The query array is split into lanes of this many values. Each lane resumes its search from its previous result,
# and all lanes advance in lockstep so that each step is a single vectorized operation.
LANE_LENGTH = 64


class Intersection(NamedTuple):
    """The rank of each value in either array (the number of smaller values in the other array), and the
    indices of the common values in each array."""

    left_ranks: np.ndarray
    right_ranks: np.ndarray
    left_common: np.ndarray
    right_common: np.ndarray


def intersect_sorted(left: np.ndarray, right: np.ndarray) -> Intersection:
    """Intersect two strictly increasing integer arrays by searching the longer one for the values of the shorter."""
    if len(left) > len(right):
        right_ranks, left_ranks, right_common, left_common = intersect_sorted(
            right, left
        )
        return Intersection(left_ranks, right_ranks, left_common, right_common)
    ranks = galloping_search(left, right)
    is_common = right.take(ranks, mode="clip") == left
    # For each left value, the index of the first right value that is strictly greater.
    first_greater = ranks + is_common
    right_ranks = np.bincount(first_greater, minlength=len(right) + 1)[:-1].cumsum()
    return Intersection(ranks, right_ranks, np.flatnonzero(is_common), ranks[is_common])


def galloping_search(queries: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first value >= each query. Both arrays must be sorted in ascending order."""
    values_with_sentinel = np.append(values, np.iinfo(np.int64).max)
    ranks = np.empty(len(queries), np.int64)
    low = np.zeros(-(-len(queries) // LANE_LENGTH), np.int64)
    for offset in range(min(LANE_LENGTH, len(queries))):
        targets = queries[offset::LANE_LENGTH].copy()
        low = low[: len(targets)]
        high, stride = low.copy(), 1
        lanes = np.flatnonzero(values_with_sentinel[high] < targets)
        while len(lanes):
            low[lanes] = high[lanes] + 1
            high[lanes] = np.minimum(high[lanes] + stride, len(values))
            lanes = lanes[values_with_sentinel[high[lanes]] < targets[lanes]]
            stride = 2 * stride
        lanes = np.flatnonzero(low < high)
        while len(lanes):
            middle = (low[lanes] + high[lanes]) >> 1
            is_less = values_with_sentinel[middle] < targets[lanes]
            low[lanes[is_less]], high[lanes[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            lanes = lanes[low[lanes] < high[lanes]]
        ranks[offset::LANE_LENGTH] = low
    return ranks
