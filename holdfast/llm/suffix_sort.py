"""Sort suffixes to a fixed depth with a most-significant-digit (MSD) radix sort."""

import numpy as np

DIGIT_BYTES = 8


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that share their first ``depth`` bytes with another suffix, sorted by that prefix.

    Also returns the start index of each group of equal prefixes. ``suffixes`` are offsets into ``data`` with at
    least ``depth`` bytes remaining, and ``depth`` must be at least ``DIGIT_BYTES``. Each pass sorts the current
    groups by the next digit. Singleton groups cannot be repeats, so they are dropped from later passes.
    """
    digits = np.ndarray(max(len(data) - DIGIT_BYTES + 1, 0), ">u8", data, strides=1)
    suffixes, is_group_start = suffixes.copy(), np.arange(len(suffixes)) == 0
    # The last digit overlaps the previous one unless the depth is a multiple of the digit size.
    for offset in (*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES):
        digit = digits[offset:][suffixes].astype(np.uint64)
        (splits,) = ((digit[1:] != digit[:-1]) & ~is_group_start[1:]).nonzero()
        if len(splits):
            group_ids = is_group_start.cumsum()
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[splits]] = True
            (rows,) = needs_sort[group_ids].nonzero()
            order = rows[_order_within_groups(group_ids[rows], digit[rows])]
            suffixes[rows], digit[rows] = suffixes[order], digit[order]
            is_group_start[1:] |= digit[1:] != digit[:-1]
        (repeated_rows,) = (
            ~is_group_start | np.append(~is_group_start[1:], False)
        ).nonzero()
        suffixes = suffixes[repeated_rows]
        is_group_start = is_group_start[repeated_rows]
    return suffixes, np.flatnonzero(is_group_start)


def _order_within_groups(group_ids: np.ndarray, digits: np.ndarray) -> np.ndarray:
    digit_order = np.argsort(digits)
    return digit_order[
        np.sort(group_ids[digit_order] << 32 | np.arange(len(digits))) & 0xFFFFFFFF
    ]
