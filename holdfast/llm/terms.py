"""Vectorized extraction of hashed words and shingles from batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    to_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    span_hashes,
    text_bytes,
)

SPACE = ord(" ")


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch of texts. ``offsets`` delimits the spans belonging to each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashed(self) -> "Terms":
        hashes = mix64(span_hashes(self.data, self.starts, self.ends))
        return Terms(hashes, self.ends - self.starts, self.offsets)


@dataclass(frozen=True)
class Terms:
    """Hashed words or shingles for a batch of texts. Weights are byte lengths, or frequencies after ``counted``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> slice:
        return slice(self.offsets[text_index], self.offsets[text_index + 1])

    def shingles(self, width: int) -> "Terms":
        """Return all shingles of ``width`` terms. A shorter text yields one shingle, or none if it has no terms."""
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        ends = starts + np.repeat(np.minimum(lengths, width), counts)
        cumulative_weights = lengths_to_offsets(self.weights)
        weights = cumulative_weights[ends] - cumulative_weights[starts]
        return Terms(
            mix64(span_hashes(self.hashes, starts, ends)),
            weights,
            lengths_to_offsets(counts),
        )

    def counted(self) -> "Terms":
        """Return each text's distinct terms in ascending hash order, weighted by term frequency."""
        hashes = self.hashes.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:], strict=False):
            hashes[start:end].sort()
        runs = run_offsets(hashes, offsets_to_run_ids(self.offsets))
        return Terms(
            hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, self.offsets)
        )


def _word_byte_mask(lowercase_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a letter, digit or combining mark."""
    mask = (lowercase_bytes - ord("a") < 26) | (lowercase_bytes - ord("0") < 10)
    non_ascii_positions = np.flatnonzero(lowercase_bytes >= 0x80)
    non_ascii_bytes = lowercase_bytes[non_ascii_positions]
    offsets = np.append(np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_bytes))
    characters = (
        to_binary_array(non_ascii_bytes, offsets).view(pa.string()).dictionary_encode()
    )
    is_word_char = pc.match_substring_regex(
        characters.dictionary, r"[\pL\pN\pM]"
    ).to_numpy(zero_copy_only=False)
    mask[non_ascii_positions] = np.repeat(
        is_word_char[characters.indices.to_numpy()], np.diff(offsets)
    )
    return mask


def _mask_to_spans(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
    continues_span = np.zeros(len(data) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def words(texts: pa.Array) -> Spans:
    """Lowercase the texts and return the spans of letters and digits in any script."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    return _mask_to_spans(data, offsets, _word_byte_mask(data))


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Lowercase the texts and split on spaces and control characters, keeping punctuation."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    return _mask_to_spans(data, offsets, data > SPACE)
