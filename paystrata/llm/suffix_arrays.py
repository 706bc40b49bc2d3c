"""Suffix array construction and vectorized binary search over one shard of word IDs."""

import numpy as np

from paystrata.llm.vectors import is_run_start

# Terminates every match: a sentinel never matches any symbol, including another sentinel.
SENTINEL = 0


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted suffix order. ``symbols`` must end with ``SENTINEL``.

    Uses prefix doubling as in Larsson and Sadakane, "Faster suffix sorting" (2007): each iteration
    sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols, stable=True)
    ranks = np.empty(size, int)
    pending = np.arange(size)
    is_group_start = is_run_start(symbols[suffix_array]) | (
        symbols[suffix_array] == SENTINEL
    )
    depth = 1
    while True:
        ranks[suffix_array[pending]] = np.maximum.accumulate(pending * is_group_start)
        pending = pending[~(is_group_start & np.roll(is_group_start, -1))]
        if not len(pending):
            return suffix_array
        tied = suffix_array[pending]
        keys = ranks[tied] * size + ranks[tied + depth]
        order = np.argsort(keys)
        suffix_array[pending], is_group_start, depth = (
            tied[order],
            is_run_start(keys[order]),
            2 * depth,
        )


def find_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array range prefixed by each ``patterns[start : start + length]``."""
    low = np.zeros(len(starts), int)
    high = np.full(len(starts), len(suffix_array))
    active = np.arange(len(starts))
    for depth in range(lengths.max(initial=0)):
        active = active[(low[active] < high[active]) & (lengths[active] > depth)]
        targets = patterns[starts[active] + depth].astype(int)
        shifted = symbols[depth:]
        low[active] = _lower_bound(
            shifted, suffix_array, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            shifted, suffix_array, targets + 1, low[active], high[active]
        )
    return low, high


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = symbols[suffix_array[mid]] < targets[active]
        low[active[is_less]], high[active[~is_less]] = mid[is_less] + 1, mid[~is_less]
    return low
