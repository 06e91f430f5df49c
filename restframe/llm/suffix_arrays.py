"""Find repeated fixed-length substrings in a few megabytes of text, using suffix arrays built with NumPy."""

from itertools import batched

import numpy as np

from restframe.llm.ragged import (
    Texts,
    run_start_mask,
    uint64_windows,
    concat_ranges,
    slice_by_size,
)

# Two ranks and a position are packed into one 64-bit sort key, which bounds the size of a shard.
_BITS = 21
MAX_SHARD_BYTES = (1 << _BITS) - 1
_KASAI_LANE = 32


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling; see Larsson and Sadakane, "Faster Suffix Sorting" (2007).

    Suffixes with the same first `depth` bytes share a rank, given by their group's position in the sort order.
    Each pass breaks ties using the rank of the suffix `depth` bytes later and skips suffixes already sorted.
    """
    if (n := len(data)) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may hold {MAX_SHARD_BYTES} bytes at most")
    keys, depth = _pack_prefix_keys(data)
    order = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    unsorted = np.arange(n)
    suffixes = unsorted
    while len(unsorted):
        packed = np.sort(keys << _BITS | suffixes)
        suffixes = packed & MAX_SHARD_BYTES
        is_group_start = run_start_mask(packed >> _BITS)
        new_ranks = np.maximum.accumulate(unsorted * is_group_start) + 1
        order[unsorted], ranks[suffixes] = suffixes, new_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = new_ranks[tied] << _BITS | ranks[suffixes + depth]
        depth = 2 * depth
    return order


def _pack_prefix_keys(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into a sort key over a compacted alphabet. Return keys and prefix length."""
    byte_to_symbol = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(byte_to_symbol[-1]).bit_length(), 1)
    depth = 2 * _BITS // symbol_bits
    symbols = np.append(byte_to_symbol[data], np.zeros(depth, np.int64))
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    return keys, depth


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `order` and its predecessor, up to `limit`.

    Uses the algorithm of Kasai et al. (2001): the LCP drops by at most one at the next text position, so
    comparison resumes from there. The text is split into short lanes that are processed in lockstep.
    """
    n, windows64 = len(data), uint64_windows(data)
    predecessors = np.full(n, n)
    lcp = np.zeros(n, np.int64)
    predecessors[order[1:]] = order[:-1]
    for step in range(_KASAI_LANE):
        current = np.arange(step, n, _KASAI_LANE)
        previous = predecessors[current]
        min_lcp = np.maximum(lcp[current - 1] - 1, 0) if step else 0
        max_lcp = np.minimum(n - np.maximum(current, previous), limit)
        lcp[current] = min_lcp + _common_prefix_lengths(
            windows64, current + min_lcp, previous + min_lcp, max_lcp - min_lcp
        )
    return lcp[order]


def _common_prefix_lengths(
    windows64: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at that pair's limit."""
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    offset = 0
    while len(active):
        diff_bits = windows64[left[active] + offset] ^ windows64[right[active] + offset]
        lengths[active] += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        active = active[diff_bits == 0]
        offset = offset + 8
        active = active[limits[active] > offset]
    return np.minimum(lengths, limits)


def find_repeated_windows(
    texts: Texts, length: int, shard_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicates among all windows of `length` bytes that do not cross a text boundary.

    Returns a mask of the positions whose window also occurs elsewhere, and one position per distinct window.
    """
    is_window, is_repeated = np.zeros((2, len(texts.data)), bool)
    is_window[
        concat_ranges(texts.offsets[:-1], np.maximum(texts.lengths - length + 1, 0))
    ] = True
    runs = []
    for shard in slice_by_size(texts.lengths, shard_bytes):
        start = texts.offsets[shard.start]
        end = texts.offsets[shard.stop]
        order = suffix_array(texts.data[start:end])
        group_ids = np.cumsum(lcp_array(texts.data[start:end], order, length) < length)
        valid = np.flatnonzero(is_window[start:end][order])
        window_starts = start + order[valid]
        is_group_start = run_start_mask(group_ids[valid])
        is_repeated[
            window_starts[~(is_group_start & np.append(is_group_start[1:], True))]
        ] = True
        runs.append(window_starts[is_group_start])

    windows64 = uint64_windows(texts.data)

    def merge_runs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        insertion_points, found = _binary_search(
            texts.data, windows64, left, right, length
        )
        is_repeated[right[found]] = is_repeated[left[insertion_points[found]]] = True
        return np.insert(left, insertion_points[~found], right[~found])

    while len(runs) > 1:
        runs = [
            merge_runs(*pair) if len(pair) == 2 else pair[0]
            for pair in batched(runs, 2)
        ]
    return is_repeated, runs[0] if runs else np.zeros(0, np.int64)


def _binary_search(
    data: np.ndarray,
    windows64: np.ndarray,
    run: np.ndarray,
    targets: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target window's insertion point in a sorted run of distinct windows, and whether it was found."""
    run_prefixes = windows64[run].byteswap()
    target_prefixes = windows64[targets].byteswap()
    low = np.searchsorted(run_prefixes, target_prefixes, "left")
    high = np.searchsorted(run_prefixes, target_prefixes, "right")
    found = np.zeros(len(targets), bool)
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        active_targets = targets[active]
        lcp = _common_prefix_lengths(
            windows64, run[middle], active_targets, np.full(len(active), length - 1)
        )
        run_bytes = data[run[middle] + lcp]
        target_bytes = data[active_targets + lcp]
        found[active] = run_bytes == target_bytes
        low[active] = np.where(
            run_bytes <= target_bytes, middle + (run_bytes < target_bytes), low[active]
        )
        high[active] = np.where(run_bytes >= target_bytes, middle, high[active])
        active = active[low[active] < high[active]]
    return low, found
