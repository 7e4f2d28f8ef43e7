"""Vectorised helpers for processing text batches within a task: ragged NumPy arrays, Arrow buffers and 64-bit hashes."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per chunk. Temporary arrays are tens of times larger.
CHUNK_BYTES = 1 << 19
# Enough for about half a million words and their results.
_CACHE_BYTES = 16 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


@lru_cache(maxsize=4)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash base and of its inverse modulo 2 ** 64."""
    bases = (int(GOLDEN_RATIO_64), pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return tuple(np.full(count, base, np.uint64).cumprod() for base in bases)


def release_memory() -> None:
    """Clear the cached hash powers and return unused allocator memory to the operating system."""
    _hash_powers.cache_clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute the polynomial hash of each ``values[start:end]``, at a cost independent of span length."""
    powers, inverse_powers = _hash_powers(
        max(1 << len(values).bit_length(), 2 * CHUNK_BYTES)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = prefix_sums[ends] - prefix_sums[starts]
    hashes *= inverse_powers[starts]
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def find_equal_pairs(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key indices and probe indices of all equal (key, probe) pairs."""
    starts = np.searchsorted(sorted_keys, probes)
    counts = np.searchsorted(sorted_keys, probes, side="right") - starts
    return concat_ranges(starts, counts), np.repeat(np.arange(len(probes)), counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per run."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_runs(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of consecutive runs totalling at most ``size`` elements. An oversized run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most ``size`` bytes. An oversized text gets its own slice."""
    return chunk_runs(text_bytes(texts)[1], size)


class WordCache:
    """Size-bounded LRU cache, backed by Arrow arrays, for a function applied to batches of distinct words."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        result_type: pa.DataType,
        size: int = _CACHE_BYTES,
    ):
        self._compute, self._size = compute, size
        self._known = pa.record_batch(
            [[], []], pa.schema({"word": pa.string(), "result": result_type})
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        # Arrow's memory pool would otherwise retain the copies made by earlier calls.
        pa.default_memory_pool().release_unused()
        hit_mask = pc.is_in(self._known["word"], words)
        entries = self._known.filter(hit_mask)
        if len(misses := words.filter(pc.invert(pc.is_in(words, entries["word"])))):
            results = self._compute(misses.to_numpy(zero_copy_only=False).tolist())
            entries = pa.concat_batches(
                [entries, pa.record_batch([misses, results], entries.schema)]
            )
        by_recency = pa.concat_batches(
            [entries, self._known.filter(pc.invert(hit_mask))]
        )
        self._known = by_recency[
            : len(by_recency) * self._size // max(by_recency.nbytes, self._size)
        ]
        return entries["result"].take(pc.index_in(words, entries["word"]))
