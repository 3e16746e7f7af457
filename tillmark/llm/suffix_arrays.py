"""Sparse suffix arrays of bounded depth, and their longest-previous-factor (LPF) arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_BUCKET_BYTES = 4


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket number, then by their first ``depth`` bytes.

    Returns the sort order and the longest common prefix (LCP) array, which holds the prefix length
    each suffix shares with its predecessor. The LCP is zero across bucket boundaries.
    """
    keys = np.empty((len(starts), _BUCKET_BYTES + depth), np.uint8)
    keys[:, :_BUCKET_BYTES] = buckets.astype(">u4")[:, None].view(np.uint8)
    keys[:, _BUCKET_BYTES:] = sliding_window_view(data, depth)[starts]
    order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel())
    keys = keys[order]
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return order, np.maximum(mismatches.argmax(axis=1) - _BUCKET_BYTES, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, in suffix order.

    The longest match is with the nearest suffix on either side that has a smaller position.
    ``lcp`` holds the common prefix lengths of adjacent suffixes. Matches shorter than ``shortest``
    are pruned and reported as zero.
    """
    left_lengths = _match_with_previous_smaller(positions, lcp, shortest)
    right_lengths = _match_with_previous_smaller(
        positions[::-1], np.append(lcp[1:], 0)[::-1], shortest
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses pointer jumping: a candidate with a larger position is replaced by its own candidate.
    """
    candidates = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= shortest)
    while len(active):
        active = active[positions[candidates[active]] > positions[active]]
        skipped = candidates[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        candidates[active] = candidates[skipped]
        active = active[match_lengths[active] >= shortest]
    return np.where(match_lengths >= shortest, match_lengths, 0)
