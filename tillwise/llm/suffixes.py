"""Suffix arrays and longest common prefix (LCP) arrays for sequences ending in a unique smallest sentinel."""

import numpy as np

from tillwise.llm.common.arrays import run_start_mask

# Number of symbols compared per step.
COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order using prefix doubling. Each round re-sorts only tied suffixes."""
    order = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied_indices = order.copy()
    keys = symbols
    prefix_length = 1
    while len(tied_indices):
        sort_indices = np.argsort(keys)
        order[tied_indices] = starts = order[tied_indices][sort_indices]
        is_group_start = run_start_mask(keys[sort_indices])
        ranks[starts] = np.maximum.accumulate(tied_indices * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        starts = starts[is_tied]
        keys = ranks[starts] * len(symbols) + ranks[starts + prefix_length]
        prefix_length = 2 * prefix_length
    return order


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, doubling the stride at each step."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active_pairs, stride = np.flatnonzero(lengths), 1
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + np.arange(stride)
        left_block, right_block = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_block == right_block, axis=1).sum(
            axis=1
        )
        lengths[active_pairs] += n_matched
        active_pairs = active_pairs[n_matched == stride]
        stride = min(2 * stride, COMPARISON_BATCH_SIZE // (len(active_pairs) + 1) + 1)
    return lengths


def build_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of adjacent suffixes in the suffix array `order`.

    If both suffixes are preceded by the same symbol, the LCP is reducible: the match ends at the same position as
    that of the pair starting one symbol earlier. Comparing only irreducible pairs takes O(n log n) steps in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous, current = order[:-1], order[1:]
    irreducible = symbols[previous - 1] != symbols[current - 1]
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[current[irreducible]] = current[irreducible] + _match_lengths(
        symbols, previous[irreducible], current[irreducible]
    )
    return np.maximum.accumulate(match_ends)[current] - current
