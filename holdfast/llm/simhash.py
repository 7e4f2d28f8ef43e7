"""SimHash fingerprints (Charikar, 2002) and Hamming radius search."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np

from holdfast.llm.arrays import GOLDEN_RATIO_64, find_equal_pairs, mix64, run_offsets
from holdfast.llm.terms import Terms

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_PROBES_PER_BATCH = 1 << 18
_FEATURES_PER_BATCH = 1 << 13
# Texts are batched in buckets whose feature counts are within this factor of each other.
_COUNT_BUCKET_RATIO = 1.4


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit fingerprint of each window of weighted features. Overlapping windows share prefix sums."""
    votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).view(np.int8) * 2 - 1
    prefix_sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(votes * weights.astype(np.int32)[:, None], axis=0, out=prefix_sums[1:])
    return np.packbits(prefix_sums[ends] - prefix_sums[starts] > 0).view(np.uint64)


def text_fingerprints(features: Terms, num_bytes: int) -> np.ndarray:
    """Compute a fingerprint of ``num_bytes`` bytes per text. Features have equal weight, and the first breaks ties.

    Every text must have at least one feature.
    """
    seeds = np.arange(-(-num_bytes // 8), dtype=np.uint64) * GOLDEN_RATIO_64
    counts = np.diff(features.offsets)
    order = np.argsort(counts)
    fingerprints = np.empty((len(counts), len(seeds)), np.uint64)
    for start, end in pairwise(
        run_offsets(np.log(counts[order]) // np.log(_COUNT_BUCKET_RATIO)).tolist()
    ):
        batch_size = max(_FEATURES_PER_BATCH // counts[order[end - 1]], 1)
        for batch_start in range(start, end, batch_size):
            text_ids = order[batch_start : min(batch_start + batch_size, end)]
            fingerprints[text_ids] = _majority_bits(
                _build_votes(
                    features.hashes, features.offsets[text_ids], counts[text_ids], seeds
                )
            ).T
    return np.ascontiguousarray(fingerprints.view(np.uint8)[:, :num_bytes])


def _build_votes(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Build an array indexed by (vote, seed, text), padding every text to the same odd number of votes.

    Ties require an even feature count, in which case the first feature votes twice. The padding votes cancel out.
    """
    vote_indices = np.arange(counts.max() | 1)[:, None, None]
    min_votes = counts.min() | 1
    votes = mix64(
        hashes[starts + vote_indices * (vote_indices < counts)] + seeds[:, None]
    )
    np.copyto(
        votes[min_votes:],
        (-(vote_indices[min_votes:] & 1)).view(np.uint64),
        where=vote_indices[min_votes:] >= counts | 1,
    )
    return votes


def _majority_bits(votes: np.ndarray) -> np.ndarray:
    """Return the bits that are set in more than half of the votes. Overwrites ``votes``."""
    half = len(votes) // 2
    majority = np.zeros_like(votes[0])
    for bit_position, digits in enumerate(_carry_save_sums(votes)):
        majority = majority & digits if half >> bit_position & 1 else majority | digits
    return majority


def _carry_save_sums(votes: np.ndarray) -> Iterator[np.ndarray]:
    """Sum the votes for all bits at once (carry-save addition), yielding binary digits least significant first."""
    while len(votes):
        carries = [votes[:0]]
        while third := len(votes) // 3:
            acc = votes[:third]
            left = votes[-third:]
            right = votes[-2 * third : -third]
            partial_sum = left ^ right
            left &= right
            left |= partial_sum & acc
            acc ^= partial_sum
            carries.append(left)
            votes = votes[: -2 * third]
        if len(votes) == 2:
            carries.append(votes[:1] & votes[1:])
            votes = votes[:1] ^ votes[1:]
        yield votes[0]
        votes = np.concatenate(carries)


@cache
def _bit_flip_masks(radius: int) -> np.ndarray:
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius]


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of 64-bit fingerprints with a Hamming distance of at most ``radius``.

    Uses multi-index hashing (Norouzi et al., 2012). A matching pair differs by at most a quarter of the radius
    in at least one of four blocks. The larger side is therefore indexed by each block, and the smaller side
    probes every value within that distance of its own.
    """
    if len(left) > len(right):
        return find_pairs_within_radius(right, left, radius)[::-1]
    flip_masks = _bit_flip_masks(radius // _BLOCKS)
    encoded_pairs = [np.empty(0, np.int64)]
    batch_size = _PROBES_PER_BATCH // len(flip_masks)
    for block in range(_BLOCKS):
        query_keys = left.view(np.uint16)[block::_BLOCKS]
        index_keys = right.view(np.uint16)[block::_BLOCKS]
        order = np.argsort(index_keys, kind="stable")
        in_index = np.zeros(_BLOCK_VALUES, bool)
        in_index[index_keys] = True
        for batch_start in range(0, len(left), batch_size):
            probes = (
                query_keys[batch_start : batch_start + batch_size, None] ^ flip_masks
            ).ravel()
            (hits,) = in_index.take(probes).nonzero()
            entry_indices, hit_indices = find_equal_pairs(
                index_keys[order], probes[hits]
            )
            left_indices = batch_start + hits[hit_indices] // len(flip_masks)
            right_indices = order[entry_indices]
            within_radius = (
                np.bitwise_count(left[left_indices] ^ right[right_indices]) <= radius
            )
            encoded_pairs.append(
                left_indices[within_radius] * len(right) + right_indices[within_radius]
            )
    return np.divmod(np.unique(np.concatenate(encoded_pairs)), max(len(right), 1))
