"""In-memory suffix arrays and longest previous factors for the text of a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SUFFIXES_PER_COMPARISON = 1 << 13


def build_suffix_array(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each must be at least that long.

    Returns the suffix array as indices into `starts`, with ties in arbitrary order, and the LCP
    array: each suffix's longest common prefix length with its predecessor, capped at `depth`.
    """
    prefixes = sliding_window_view(text, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    lcp = np.zeros(len(starts), np.int32)
    for offset in range(1, len(suffix_array), _SUFFIXES_PER_COMPARISON):
        batch = prefixes[suffix_array[offset - 1 : offset + _SUFFIXES_PER_COMPARISON]]
        mismatches = np.ones((len(batch) - 1, depth + 1), bool)
        np.not_equal(batch[1:], batch[:-1], out=mismatches[:, :depth])
        lcp[offset : offset + len(mismatches)] = mismatches.argmax(axis=1)
    return suffix_array, lcp


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest match with an earlier suffix.

    Based on Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time" (2008): the
    best earlier suffix is the nearest one with a smaller index on either side in the suffix array.
    Matches shorter than `min_length` are reported as length 0 and source -1.
    """
    left = _find_previous_smaller(suffix_array, lcp, min_length)
    right = _find_previous_smaller(
        suffix_array[::-1], np.roll(lcp[::-1], 1), min_length
    )
    use_left = left[0] >= right[0]
    return np.where(use_left, left[0], right[0]), np.where(use_left, left[1], right[1])


def _find_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller value by pointer jumping, tracking the minimum LCP."""
    pointers = np.arange(len(suffix_array)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[suffix_array[pointers[active]] > suffix_array[active]]):
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[min_lcp[active] >= min_length]
    matched = np.flatnonzero(min_lcp >= min_length)
    lengths = np.zeros(len(suffix_array), np.int32)
    sources = np.full(len(suffix_array), -1)
    lengths[suffix_array[matched]], sources[suffix_array[matched]] = (
        min_lcp[matched],
        suffix_array[pointers[matched]],
    )
    return lengths, sources
