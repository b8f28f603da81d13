"""Partition filter for exact set-similarity joins (Deng, Li, Wen and Feng, 2015).

All sets in a size band hash their tokens into the same number of segments. Each segment of a set
gets a budget of 0, 1 or 2, such that the total exceeds the number of tokens by which a similar set
can differ. By the pigeonhole principle, some segment then differs by less than its budget: the two
subsets are equal or differ by a single token deletion. Any such allocation finds every similar
set, so each set uses the one that scans the shortest posting lists.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyspan.llm.ragged import (
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    positions_in_row,
    row_sums,
)
from tallyspan.llm.words import splitmix64

_MIN_BAND_GROWTH = Fraction(5, 4)
_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class Partitioned:
    """Sets partitioned into segments for their size band and, if it may match, the band below.

    Each such partitioning is a *view*. A subset's signature is the sum of its tokens and a hash of
    the band and segment, so deleting a token takes one subtraction.
    """

    view_set: np.ndarray
    max_difference: np.ndarray
    max_difference_to_smaller: np.ndarray
    segment_offsets: np.ndarray
    subsets: np.ndarray
    tokens: np.ndarray
    token_segment: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> "Partitioned":
        """Partition sets of uniformly distributed 64-bit tokens for a Jaccard `threshold` join."""
        numer, denom = threshold.as_integer_ratio()
        upper_bounds = _compute_band_upper_bounds(threshold)
        set_sizes = np.diff(offsets)
        set_band = np.searchsorted(upper_bounds, set_sizes)
        nonempty = np.flatnonzero(set_sizes)
        cross_band = nonempty[
            upper_bounds[set_band[nonempty] - 1] * denom >= set_sizes[nonempty] * numer
        ]
        view_set = np.concatenate([nonempty, cross_band])
        band = np.concatenate([set_band[nonempty], set_band[cross_band] - 1])
        sizes = set_sizes[view_set]
        capped_sizes = np.minimum(sizes, upper_bounds[band])

        # Use 25% more segments than required so a set can skip its empty and frequent ones.
        n_segments = (upper_bounds[band] * (denom - numer) // numer + 1) * 5 // 4 + 2
        segment_offsets = sizes_to_offsets(n_segments)
        view_tokens = tokens[concat_ranges(offsets[view_set], sizes)]
        segment = (
            (view_tokens >> 34).view(np.int64) * np.repeat(n_segments, sizes)
        ) >> 30
        segment += np.repeat(segment_offsets[:-1], sizes)
        segment_keys = (np.repeat(band, n_segments) << 40) + positions_in_row(
            segment_offsets
        )
        signatures = splitmix64(segment_keys.view(np.uint64))
        np.add.at(signatures, segment, view_tokens)
        return cls(
            view_set,
            capped_sizes * (denom - numer) // numer,
            (sizes + capped_sizes) * (denom - numer) // (denom + numer),
            segment_offsets,
            signatures,
            view_tokens,
            segment,
        )

    @property
    def segment_set(self) -> np.ndarray:
        """The index of the set that each segment belongs to."""
        return self.view_set[row_indices(self.segment_offsets)]

    @property
    def deletions(self) -> np.ndarray:
        """The signature of each token's segment with that token deleted."""
        return self.subsets[self.token_segment] - self.tokens

    def unsettled_sets(self, is_unique: np.ndarray) -> np.ndarray:
        """Return the sets that may still have a match, given a mask of subsets unique to one set."""
        return self.view_set[
            row_sums(is_unique, self.segment_offsets) <= self.max_difference
        ]

    def allocate(self, n_equal: np.ndarray, n_one_edit: np.ndarray) -> np.ndarray:
        """Allocate segment budgets greedily, choosing increments that add the fewest candidates."""
        step_cost = np.column_stack([n_equal, np.maximum(n_equal, n_one_edit)]).ravel()
        step_view = row_indices(2 * self.segment_offsets)
        cost_order = np.lexsort([step_cost, step_view])
        is_needed = (
            positions_in_row(2 * self.segment_offsets)
            <= self.max_difference_to_smaller[step_view]
        )
        return np.bincount(cost_order[is_needed] // 2, minlength=len(self.subsets))


def _compute_band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. Similar sets fall in the same or adjacent bands."""
    growth = max(1 / threshold, _MIN_BAND_GROWTH)
    upper_bounds = [0]
    while upper_bounds[-1] < _MAX_SET_SIZE:
        upper_bounds.append(int(upper_bounds[-1] * growth) + 1)
    return np.array(upper_bounds)
