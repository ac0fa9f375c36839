"""Find repeated windows within a text shard using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward extension, as in
Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). LCP values are produced in increasing order, so the search can
stop at the window length: any entry still unset is at least that large.
"""

import numpy as np

from biograph.llm.arrays import concat_ranges


def count_windows(data: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Return, for each position, the total weight of all positions that start the same window.

    A window that extends past the end of the data is treated as unique.
    """
    is_present = np.bincount(data, minlength=256) > 0
    symbols = np.append(np.cumsum(is_present).astype(np.uint16)[data], np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    is_group_start = build_lcp_array(symbols[suffix_array - 1], length) < length
    window_ids = np.empty(len(suffix_array), np.int64)
    window_ids[suffix_array] = np.cumsum(is_group_start)
    return np.bincount(window_ids[:-1], weights)[window_ids[:-1]]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array that is sorted on at least the first ``depth`` symbols.

    ``symbols`` must end in a unique zero sentinel. Prefix doubling re-sorts only tied suffixes.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.concatenate((symbols, np.zeros(prefix_length, symbols.dtype)))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    positions = suffixes = np.arange(size)
    while True:
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        group_starts = np.maximum.accumulate(positions * is_boundary[:-1])
        suffix_array[positions], ranks[suffixes] = suffixes, group_starts
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if prefix_length >= depth or not len(tied):
            return suffix_array
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = (group_starts[tied] << index_bits) | ranks[suffixes + prefix_length]
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP of each suffix with its predecessor in sorted order, capped at ``limit``.

    Each level holds the suffix array intervals of substrings of one length. Backward extension
    gives the intervals of longer substrings. An interval end visited for the first time separates
    two suffixes whose LCP equals the current level. Only those intervals advance to the next level.
    """
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    is_same_symbol = bwt[sorted_rows[1:]] == bwt[sorted_rows[:-1]]
    # For each row: its LF mapping, and the previous and next rows with the same symbol.
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[sorted_rows] = np.arange(size)
    prev_row[sorted_rows] = np.concatenate(
        ([-1], np.where(is_same_symbol, sorted_rows[:-1], -1))
    )
    next_row[sorted_rows] = np.concatenate(
        (np.where(is_same_symbol, sorted_rows[1:], size), [size])
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last occurrence within an interval bound its backward extension.
        # Extensions do not overlap, so sorting starts and ends separately keeps them paired.
        starts = np.sort(lf_mapping[rows[prev_row[rows] < np.repeat(starts, widths)]])
        ends = np.sort(lf_mapping[rows[next_row[rows] >= np.repeat(ends, widths)]]) + 1
        unvisited = np.flatnonzero(lcp[ends] == limit)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = level
    return lcp[:-1]


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key, using a faster bit-packed sort when each pair fits in 63 bits."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = (keys << value_bits) | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)
