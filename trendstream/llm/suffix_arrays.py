"""Suffix arrays and longest common prefix (LCP) arrays in NumPy, using linear memory.

Input sequences must consist of non-negative integers and end with a unique sentinel.
"""

from __future__ import annotations

import numpy as np

_COMPARISONS_PER_PASS = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes
    that are still tied (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    suffix_array = np.arange(len(symbols))
    rank = np.empty_like(suffix_array)
    tied = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = starts = suffix_array[tied[key_order]]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[starts] = np.maximum.accumulate(tied * is_group_start)
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton]
        starts = starts[~is_singleton]
        keys = rank[starts] * len(symbols) + rank[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`.

    If both suffixes are preceded by the same symbol, their LCP is one less than that of the
    suffixes starting one position earlier. Only the remaining (irreducible) pairs are compared,
    which takes O(n log n) steps (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix
    Array", 2009).
    """
    (irreducible,) = np.diff(symbols[suffix_array - 1]).nonzero()
    starts = suffix_array[irreducible + 1]
    predecessors = suffix_array[irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[starts] += _match_lengths(symbols, starts, predecessors)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the innermost LCP interval containing the suffix, i.e. the larger of its
    LCP lengths with its two neighbours in the suffix array.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lengths = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of the suffixes at `left` and `right`, compared in growing windows."""
    lengths = np.zeros(len(left), np.int64)
    (active_pairs,), width = (symbols[left] == symbols[right]).nonzero(), 1
    while len(active_pairs):
        width = max(min(2 * width, _COMPARISONS_PER_PASS // len(active_pairs)), 1)
        offsets = lengths[active_pairs] + np.arange(width)[:, None]
        lhs, rhs = (
            symbols.take(side[active_pairs] + offsets, mode="clip")
            for side in (left, right)
        )
        n_matched = np.logical_and.accumulate(lhs == rhs).sum(axis=0)
        lengths[active_pairs] += n_matched
        active_pairs = active_pairs[n_matched == width]
    return lengths
