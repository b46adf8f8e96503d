"""Set similarity join between two blocks of bounded size.

The filters are from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Each gives an upper bound on a pair's overlap, so there are no false negatives.
"""

from fractions import Fraction

import numpy as np

from streamledger.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

# Maximum number of array elements processed at a time.
BATCH_SIZE = 1 << 20
SUFFIX_PARTS = 4


class SetBlock:
    """Sets of sorted tokens. ``sizes`` also count tokens unique to a set, which are not stored."""

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        prefix_lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._width = len(vocabulary)
        self._lengths = lengths
        self._prefix_lengths = prefix_lengths
        self._sizes = sizes
        self._starts = sizes_to_offsets(lengths)[:-1]
        self._owners = parent_indices(lengths)
        self._keys = self._owners * self._width + self._tokens

    def joined_on_prefixes(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Join two lists of sets on prefix tokens. Return pairs ``x < y`` with match counts."""
        left_tokens, left_sets = self._prefixes(left)
        right_tokens, right_sets = self._prefixes(right)
        match_starts = right_tokens.searchsorted(left_tokens)
        match_counts = right_tokens.searchsorted(left_tokens, "right") - match_starts
        num_sets = len(self._sizes)
        prefix_overlap = np.zeros(num_sets * num_sets, np.int64)
        for batch in bounded_slices(match_counts, BATCH_SIZE):
            pair_keys = np.repeat(left_sets[batch] * num_sets, match_counts[batch])
            pair_keys += right_sets[
                concat_ranges(match_starts[batch], match_counts[batch])
            ]
            prefix_overlap += np.bincount(pair_keys, minlength=len(prefix_overlap))
        x, y = np.divmod(np.flatnonzero(prefix_overlap), num_sets)
        x, y = x[x < y], y[x < y]
        return x, y, prefix_overlap[x * num_sets + y]

    def similar_pairs(
        self,
        x: np.ndarray,
        y: np.ndarray,
        prefix_overlap: np.ndarray,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs from ``joined_on_prefixes`` that meet the Jaccard threshold."""
        ratio = threshold / (1 + threshold)
        min_overlap = -(
            -(self._sizes[x] + self._sizes[y]) * ratio.numerator // ratio.denominator
        )
        for bound in (self._length_bound, self._position_bound, self._suffix_bound):
            mask = bound(x, y, prefix_overlap) >= min_overlap
            x = x[mask]
            y = y[mask]
            prefix_overlap = prefix_overlap[mask]
            min_overlap = min_overlap[mask]
        is_similar = self._overlap(x, y) >= min_overlap
        return x[is_similar], y[is_similar]

    def _prefixes(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix postings ``(token, set)``, sorted by token."""
        indices = concat_ranges(self._starts[set_ids], self._prefix_lengths[set_ids])
        indices = indices[np.argsort(self._tokens[indices])]
        return self._tokens[indices], self._owners[indices]

    def _up_to(self, set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Count the tokens in each set that are less than or equal to the given token."""
        return (
            self._keys.searchsorted(set_ids * self._width + tokens, "right")
            - self._starts[set_ids]
        )

    def _compared(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in both sets up to which the prefix join counted every match."""
        prefix_ends = self._tokens[self._starts + self._prefix_lengths - 1]
        last_token = np.minimum(prefix_ends[x], prefix_ends[y])
        return self._up_to(x, last_token), self._up_to(y, last_token)

    def _length_bound(
        self, x: np.ndarray, y: np.ndarray, _prefix_overlap: np.ndarray
    ) -> np.ndarray:
        return np.minimum(self._lengths[x], self._lengths[y])

    def _position_bound(
        self, x: np.ndarray, y: np.ndarray, prefix_overlap: np.ndarray
    ) -> np.ndarray:
        x_pos, y_pos = self._compared(x, y)
        return prefix_overlap + np.minimum(
            self._lengths[x] - x_pos, self._lengths[y] - y_pos
        )

    def _suffix_bound(
        self, x: np.ndarray, y: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        """Split both suffixes at the same tokens; bound each part's overlap by its shorter side."""
        x_pos, y_pos = self._compared(x, y)
        suffix_start = x_pos
        suffix_length = self._lengths[x] - x_pos
        for part in range(1, SUFFIX_PARTS + 1):
            x_end = np.maximum(1, suffix_start + suffix_length * part // SUFFIX_PARTS)
            y_end = np.maximum(
                y_pos, self._up_to(y, self._tokens[self._starts[x] + x_end - 1])
            )
            overlap = overlap + np.minimum(x_end - x_pos, y_end - y_pos)
            x_pos, y_pos = x_end, y_end
        return overlap

    def _overlap(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compute exact overlaps using one bitmap per set."""
        num_words = self._width // 64 + 1
        bitmaps = np.zeros((len(self._sizes), num_words), np.uint64)
        bits = np.uint64(1) << (self._tokens % 64).astype(np.uint64)
        np.add.at(
            bitmaps.reshape(-1), self._owners * num_words + self._tokens // 64, bits
        )
        overlaps = np.empty(len(x), np.int64)
        for batch in bounded_slices(np.full(len(x), num_words), BATCH_SIZE):
            overlaps[batch] = np.bitwise_count(
                bitmaps[x[batch]] & bitmaps[y[batch]]
            ).sum(axis=1)
        return overlaps


def find_component_roots(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Map the distinct ``ids`` to their connected component's lowest id, given edges ``(x, y)``."""
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = np.arange(len(ids))
    x, y = ranks[x], ranks[y]
    while len(x):
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        x, y = roots[x], roots[y]
        x, y = x[x != y], y[x != y]
    return sorted_ids[roots[ranks]]
