"""Check whether two strings are within a given Levenshtein distance."""

from collections.abc import Iterable, Iterator
from itertools import repeat

# After a mismatch, the greedy alignment resumes at a match of _ANCHOR characters, looking up to _REACH ahead.
_ANCHOR, _REACH = 6, 48
_COMPARE_CHUNK_SIZE = 256
_COLUMNS_PER_CHECK = 32
STRIP_ROWS = 1 << 14


def within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_distance``. The result is exact.

    The length difference is a lower bound on the distance and the cost of any alignment is an upper bound,
    which resolves most pairs in linear time.
    """
    if abs(len(left) - len(right)) > max_distance:
        return False
    if _greedy_alignment_cost(left, right, max_distance) <= max_distance:
        return True
    # Strip the common prefix and suffix. Neither removing a prefix nor reversing both strings changes the distance.
    for _ in range(2):
        prefix_length = _common_prefix_length(left, 0, right, 0)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return within_band(left, right, max_distance)


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance over the full dynamic programming (DP) matrix."""
    return len(left) + sum(_strip_bottom_deltas(left, right, repeat(1)))


def within_band(
    left: str, right: str, max_distance: int, strip_rows: int = STRIP_ROWS
) -> bool:
    """Return whether the distance is at most ``max_distance``, using only the diagonals reachable at that cost.

    The DP matrix is computed in strips of rows, so memory is linear in the string length. Values never decrease
    along a diagonal, so this exits early once the final cell's diagonal exceeds the limit (Ukkonen, 1985).
    """
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance:
        return False
    if len(shorter) <= strip_rows:
        return _within_one_strip(shorter, longer, max_distance)
    margin = (max_distance - length_diff) // 2
    deltas = [1] * len(longer)
    start = start_distance = 0
    for top in range(0, len(shorter), strip_rows):
        rows = shorter[top : top + strip_rows]
        prev_start = start
        start = max(top - margin, 0)
        diagonal = top + len(rows) + length_diff
        start_distance += sum(deltas[prev_start:start]) + len(rows)
        band = slice(start, diagonal + margin)
        deltas[band] = _strip_bottom_deltas(rows, longer[band], deltas[band])
        if start_distance + sum(deltas[start:diagonal]) > max_distance:
            return False
    return True


def _places(rows: str) -> dict[str, int]:
    """Map each character to a bitmask of the rows in which it occurs."""
    char_masks = dict.fromkeys(rows, 0)
    for position, character in enumerate(rows):
        char_masks[character] |= 1 << position
    return char_masks


def _within_one_strip(shorter: str, longer: str, max_distance: int) -> bool:
    """Check the distance in a single strip, with no deltas to carry over and an early exit on the final diagonal."""
    char_masks = _places(shorter)
    row_mask = (1 << len(shorter)) - 1
    length_diff = len(longer) - len(shorter)
    v_pos, v_neg = row_mask, 0
    for start in range(0, len(longer), _COLUMNS_PER_CHECK):
        end = min(start + _COLUMNS_PER_CHECK, len(longer))
        for matches in map(char_masks.get, longer[start:end], repeat(0)):
            diag_zero = (matches & v_pos) + v_pos ^ v_pos | matches | v_neg
            h_pos = (v_neg | row_mask ^ (diag_zero | v_pos)) << 1 | 1
            v_pos = (
                (v_pos & diag_zero) << 1 | row_mask ^ (diag_zero | h_pos)
            ) & row_mask
            v_neg = h_pos & diag_zero
        prefix_mask = (1 << max(end - length_diff, 0)) - 1
        if (
            end + (v_pos & prefix_mask).bit_count() - (v_neg & prefix_mask).bit_count()
            > max_distance
        ):
            return False
    return True


def _strip_bottom_deltas(
    rows: str, columns: str, top_deltas: Iterable[int]
) -> Iterator[int]:
    """Yield the horizontal deltas along a strip's bottom row, using the bit-vector algorithm of Myers (1999)."""
    char_masks, height = _places(rows), len(rows)
    row_mask = (1 << height) - 1
    v_pos, v_neg = row_mask, 0
    for character, delta in zip(columns, top_deltas, strict=False):
        matches = char_masks.get(character, 0) | (delta < 0)
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos | matches | v_neg) & row_mask
        h_pos = (v_neg | row_mask ^ (diag_zero | v_pos)) << 1 | (delta > 0)
        h_neg = (v_pos & diag_zero) << 1 | (delta < 0)
        v_pos = (h_neg | row_mask ^ (diag_zero | h_pos)) & row_mask
        v_neg = h_pos & diag_zero
        yield (h_pos >> height) - (h_neg >> height)


def _common_prefix_length(left: str, left_pos: int, right: str, right_pos: int) -> int:
    """Return the length of the common prefix starting at the given positions."""
    max_length = min(len(left) - left_pos, len(right) - right_pos)
    matched = 0
    step = _COMPARE_CHUNK_SIZE
    while step:
        start = right_pos + matched
        if matched + step <= max_length and left.startswith(
            right[start : start + step], left_pos + matched
        ):
            matched += step
            if step == _COMPARE_CHUNK_SIZE:
                continue
        step //= 2
    return matched


def _greedy_alignment_cost(left: str, right: str, max_distance: int) -> int:
    """Return an upper bound on the distance by skipping matching runs and replacing the gaps between them.

    Once the cost exceeds ``max_distance``, all remaining characters count as edits.
    """
    left_pos = right_pos = cost = 0
    while left_pos < len(left) and right_pos < len(right) and cost <= max_distance:
        matched = _common_prefix_length(left, left_pos, right, right_pos)
        left_pos = left_pos + matched
        right_pos = right_pos + matched
        left_gap = min(len(left) - left_pos, _REACH)
        right_gap = min(len(right) - right_pos, _REACH)
        for offset in range(0, left_gap, 2):
            match_pos = right.find(
                left[left_pos + offset : left_pos + offset + _ANCHOR],
                right_pos,
                right_pos + _REACH,
            )
            if match_pos >= 0:
                left_gap = offset
                right_gap = match_pos - right_pos
                break
        left_pos = left_pos + left_gap
        right_pos = right_pos + right_gap
        cost = cost + max(left_gap, right_gap)
    return cost + len(left) - left_pos + len(right) - right_pos
