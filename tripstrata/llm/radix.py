"""A depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

from tripstrata.llm.arrays import ranges, mark_run_starts

DIGIT_BYTES = 8


def flag_repeated_prefixes(
    digits: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Flag each suffix whose first `depth` bytes match those of a suffix listed earlier.

    `digits` is the `sliding_uint64` output for a text, and `suffixes` holds offsets into it, grouped
    by bucket. Each pass sorts the groups of tied suffixes by their next digit. The sort is stable,
    so each group remaining at full depth starts with its first occurrence.
    """
    is_repeated = np.zeros(len(suffixes), bool)
    order = np.arange(len(suffixes))
    suffixes = suffixes.copy()
    is_group_start = mark_run_starts(buckets)
    for offset in (*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES):
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if 4 * np.count_nonzero(is_tied) < 3 * len(is_tied):
            order = order[is_tied]
            suffixes = suffixes[is_tied]
            is_group_start = is_group_start[is_tied]
        digit = digits[offset:][suffixes]
        members, groups = _find_groups_to_split(digit, is_group_start)
        sorted_members = members[np.lexsort((digit[members].byteswap(), groups))]
        order[members], suffixes[members] = (
            order[sorted_members],
            suffixes[sorted_members],
        )
        is_group_start[members] |= mark_run_starts(digit[sorted_members])
    is_repeated[order[~is_group_start]] = True
    return is_repeated


def _find_groups_to_split(
    digit: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return member indices and their group ids for groups with more than one distinct digit."""
    bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    groups = (
        np.searchsorted(
            bounds, np.flatnonzero(mark_run_starts(digit) & ~is_group_start)
        )
        - 1
    )
    groups = groups[mark_run_starts(groups)]
    sizes = bounds[groups + 1] - bounds[groups]
    return ranges(bounds[groups], sizes), np.repeat(groups, sizes)
