"""Suffix sorting with logarithmic-time comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. Each merge sort step is vectorized
across all suffixes. Hashes can collide, so the result is verified against the raw bytes.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelwright.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    ragged_indices,
    run_starts,
)


class _HashedSuffixes:
    """Suffixes starting at (``rows``, ``columns``) in a byte matrix, compared by their first ``depth`` bytes."""

    def __init__(
        self,
        matrix: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        depth: int,
        base: int,
    ):
        width = matrix.shape[1]
        powers = np.cumprod(np.full(width, base, np.uint64))
        prefix_sums = np.zeros((len(matrix), width + 1), np.uint64)
        np.multiply(matrix, powers, out=prefix_sums[:, 1:])
        self._sums = np.cumsum(prefix_sums.ravel(), out=prefix_sums.ravel())
        self._bytes = np.pad(matrix, ((0, 0), (0, 1))).ravel()
        self._starts = rows * (width + 1) + columns
        # Scale hashes to the same powers of the base so they are comparable across start columns.
        self._scales = powers[width - 1 - columns]
        self._depth = depth

    def _hashes(self, suffixes: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        starts = self._starts[suffixes]
        return (self._sums[starts + lengths] - self._sums[starts]) * self._scales[
            suffixes
        ]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``depth``."""
        lcp = np.full(len(left), self._depth)
        mismatches = np.flatnonzero(
            self._hashes(left, self._depth) != self._hashes(right, self._depth)
        )
        if len(mismatches):
            left = left[mismatches]
            right = right[mismatches]
            match_len = np.zeros(len(mismatches), np.int64)
            for bit in reversed(range((self._depth - 1).bit_length())):
                probe_len = np.minimum(match_len + (1 << bit), self._depth)
                match_len = np.where(
                    self._hashes(left, probe_len) == self._hashes(right, probe_len),
                    probe_len,
                    match_len,
                )
            lcp[mismatches] = match_len
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the right one."""
        lcp = self.common_extension(left, right)
        is_smaller = (
            self._bytes[self._starts[left] + lcp]
            < self._bytes[self._starts[right] + lcp]
        )
        return is_smaller & (lcp < self._depth)


def _merge_runs(
    order: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    suffixes: _HashedSuffixes,
) -> None:
    """Merge pairs of sorted runs in place by ranking each element in the other run. Left runs have length ``width``."""
    pair_idx, offset = ragged_indices(ends - starts)
    start, is_left = starts[pair_idx], offset < width
    elements = order[start + offset]
    other_start = np.where(is_left, start + width, start)
    low = other_start.copy()
    high = np.where(is_left, ends[pair_idx], start + width)
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        from_left = is_left[active]
        element, pivot = elements[active], order[middle]
        after_pivot = (
            suffixes.precedes(
                np.where(from_left, pivot, element), np.where(from_left, element, pivot)
            )
            == from_left
        )
        low[active[after_pivot]], high[active[~after_pivot]] = (
            middle[after_pivot] + 1,
            middle[~after_pivot],
        )
    order[start + offset % width + low - other_start] = elements


def _merge_sort(
    order: np.ndarray, bucket_starts: np.ndarray, suffixes: _HashedSuffixes
) -> None:
    """Sort each bucket of ``order`` in place using bottom-up merge sort."""
    sizes = np.diff(bucket_starts, append=len(order))
    width = 1
    while (is_unsorted := sizes > width).any():
        bucket_starts = bucket_starts[is_unsorted]
        sizes = sizes[is_unsorted]
        bucket_idx, pair_idx = ragged_indices((sizes + width - 1) // (2 * width))
        starts = bucket_starts[bucket_idx] + 2 * width * pair_idx
        ends = np.minimum(starts + 2 * width, (bucket_starts + sizes)[bucket_idx])
        needs_merge = suffixes.precedes(
            order[starts + width], order[starts + width - 1]
        )
        _merge_runs(order, starts[needs_merge], ends[needs_merge], width, suffixes)
        width *= 2


def _verify_sort_order(sorted_bytes: np.ndarray, lcp: np.ndarray) -> bool:
    """Check byte by byte that adjacent suffixes are in order and that their hash-based LCP lengths are correct."""
    left, right = sorted_bytes[:-1], sorted_bytes[1:]
    pair_idx = np.arange(len(right))
    first_mismatch = (left != right).argmax(axis=1)
    left_byte = left[pair_idx, first_mismatch]
    right_byte = right[pair_idx, first_mismatch]
    return bool(
        np.all(
            (left_byte <= right_byte)
            & (
                np.where(left_byte == right_byte, sorted_bytes.shape[1], first_mismatch)
                == lcp
            )
        )
    )


def sort_suffixes(
    matrix: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    depth: int,
    base: int = int(GOLDEN_RATIO_64),
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at (``rows``, ``columns``) in a byte matrix by their first ``depth`` bytes (at least eight).

    Returns the sort order and the LCP length of each adjacent pair. Suffixes are bucketed by their first eight
    bytes and merge sorted within buckets. On a hash collision, the sort is retried with a different ``base``.
    """
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    unique_rows, rows = np.unique(rows, return_inverse=True)
    matrix = matrix[unique_rows]
    prefixes = sliding_uint64_view(matrix.ravel(), ">u8")[
        rows * matrix.shape[1] + columns
    ].astype(np.uint64)
    order = np.argsort(prefixes)
    bucket_starts = run_starts(prefixes[order])
    for attempt in count(1):
        suffixes = _HashedSuffixes(matrix, rows, columns, depth, base)
        _merge_sort(order, bucket_starts, suffixes)
        lcp = suffixes.common_extension(order[:-1], order[1:])
        if _verify_sort_order(
            sliding_window_view(matrix, depth, axis=1)[rows[order], columns[order]], lcp
        ):
            if np.all(np.bincount(order) == 1) and order.max() == len(order) - 1:
                return order, lcp
        order = np.argsort(prefixes)
        base = int(mix64(np.array([attempt]))[0]) | 1
