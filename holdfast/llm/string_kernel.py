"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002).

A word's features are its three-character subsequences, including start and end markers. Each skipped
character decays a subsequence's weight, which makes the similarity robust to inserted, doubled or
transposed letters. The kernel is the cosine similarity of two feature vectors.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    chunk_runs,
)

DECAY = 0.7
MAX_SKIPPED = 3

# Allowed offsets of a subsequence's second and third characters from its first.
_PATTERNS = [
    (second, third) for third in range(2, 3 + MAX_SKIPPED) for second in range(1, third)
]
_WEIGHTS = DECAY ** np.arange(MAX_SKIPPED + 1)
# Each subsequence is packed into one integer sort key: word id, character hash and skip count.
_HASH_BITS, _SKIP_BITS, _SLOT_BITS = 44, 3, 18
_CHARACTERS_PER_BATCH = 1 << 13


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's distinct subsequences as word ids, hashes and weights, L2-normalized per word."""
    characters = np.frombuffer(
        "".join(f"^{word}$" for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_ids = offsets_to_run_ids(
        lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    )
    keys = []
    for second, third in _PATTERNS:
        (starts,) = (word_ids[:-third] == word_ids[third:]).nonzero()
        hashes = (
            characters[starts] << 42
            | characters[starts + second] << 21
            | characters[starts + third]
        ) * GOLDEN_RATIO_64
        keys.append(
            (
                word_ids[starts] << _HASH_BITS
                | (hashes >> 64 - _HASH_BITS).view(np.int64)
            )
            << _SKIP_BITS
            | third - 2
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = run_offsets(keys >> _SKIP_BITS)[:-1]
    weights = np.add.reduceat(_WEIGHTS[keys & (1 << _SKIP_BITS) - 1], run_starts)
    word_ids = keys[run_starts] >> _SKIP_BITS + _HASH_BITS
    hashes = keys[run_starts] >> _SKIP_BITS & (1 << _HASH_BITS) - 1
    return (
        word_ids,
        hashes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class LandmarkIndex:
    """Inverted index from subsequences to a small set of landmark words, for bulk kernel evaluation."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        landmark_ids, hashes, weights = _subsequence_features(self.words)
        order = np.argsort(hashes)
        self._landmark = landmark_ids[order]
        self._hashes = hashes[order]
        self._weights = weights[order]
        self._slots = np.searchsorted(
            self._hashes, np.arange((1 << _SLOT_BITS) + 1) << _HASH_BITS - _SLOT_BITS
        )

    def kernels(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of rows."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        for batch in chunk_runs(lengths_to_offsets(sizes), _CHARACTERS_PER_BATCH):
            word_ids, hashes, weights = _subsequence_features(words[batch])
            slots = hashes >> _HASH_BITS - _SLOT_BITS
            starts = self._slots[slots]
            counts = self._slots[slots + 1] - starts
            entries = concat_ranges(starts, counts)
            shape = (batch.stop - batch.start, len(self.words))
            products = np.repeat(weights, counts) * self._weights[entries]
            products *= np.repeat(hashes, counts) == self._hashes[entries]
            flat_indices = (
                np.repeat(word_ids * shape[1], counts) + self._landmark[entries]
            )
            yield np.bincount(flat_indices, products, shape[0] * shape[1]).reshape(
                shape
            )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        return np.concatenate([np.empty((0, len(self.words))), *self.kernels(words)])
