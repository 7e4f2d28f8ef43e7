"""Split texts into sentences represented as word sets, normalizing common word obfuscations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    to_binary_array,
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from holdfast.llm.terms import SPACE, words

# Sentences and words that exceed these limits are split.
MOST_WORDS, MOST_WORD_BYTES = 16, 48

_CHARACTER_BYTES = np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right") + 1
_BLANK, _STOP = 1, 2
_SEPARATORS = np.zeros(256, np.uint8)
_SEPARATORS[: SPACE + 1] = _BLANK
_SEPARATORS[0x80:] = _BLANK
_SEPARATORS[list(b".!?\n")] |= _STOP


@dataclass(frozen=True)
class Sentences:
    """``members`` holds ``vocabulary`` indices grouped by sentence. ``text_offsets`` are measured in sentences."""

    vocabulary: pa.Array
    members: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def nested(self) -> pa.Array:
        """Return each text as a list of sentences, each a list of words."""
        return to_list_array(
            to_list_array(self.vocabulary.take(self.members), self.offsets),
            self.text_offsets,
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Return the distinct lowercase words of each sentence.

    ASCII punctuation inside a word is dropped and runs of single letters are joined, so 'f.o-o*l' and
    'f o o l' both normalize to 'fool'. A sentence ends at a line feed, or at '.', '!' or '?' next to whitespace.
    """
    tokens = words(texts)
    token_lengths = tokens.ends - tokens.starts
    separator_flags = np.append(_SEPARATORS.take(tokens.data), np.uint8(0))
    gap_flags = np.bitwise_or.reduceat(
        separator_flags, np.column_stack([tokens.ends[:-1], tokens.starts[1:]]).ravel()
    )[::2]
    is_single_char = token_lengths == _CHARACTER_BYTES[tokens.data[tokens.starts]]
    is_word_start, is_sentence_start = np.ones((2, len(token_lengths) + 1), bool)
    is_word_start[1:-1] = (gap_flags & _BLANK > 0) & ~(
        is_single_char[:-1] & is_single_char[1:]
    )
    is_sentence_start[1:-1] = gap_flags == _BLANK | _STOP
    is_word_start[tokens.offsets] = is_sentence_start[tokens.offsets] = True
    word_bytes = tokens.data[concat_ranges(tokens.starts, token_lengths)]
    token_offsets = lengths_to_offsets(token_lengths)
    word_offsets = _split_long_words(word_bytes, token_offsets[is_word_start])
    encoded = (
        to_binary_array(word_bytes, word_offsets).view(pa.string()).dictionary_encode()
    )

    sentence_lengths = np.diff(
        np.searchsorted(word_offsets, token_offsets[is_word_start & is_sentence_start])
    )
    cumulative_sentences = lengths_to_offsets(
        concat_ranges(0, sentence_lengths) % MOST_WORDS == 0
    )
    pairs = np.sort(cumulative_sentences[1:] << 32 | encoded.indices.to_numpy())
    pairs = pairs[run_start_mask(pairs)]
    text_offsets = cumulative_sentences[
        np.searchsorted(word_offsets, token_offsets[tokens.offsets])
    ]
    return Sentences(
        encoded.dictionary, pairs & 0xFFFFFFFF, run_offsets(pairs >> 32), text_offsets
    )


def _split_long_words(word_bytes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    (long_words,) = (np.diff(offsets) > MOST_WORD_BYTES).nonzero()
    split_counts = (
        offsets[long_words + 1] - offsets[long_words] - 1
    ) // MOST_WORD_BYTES
    split_offsets = (
        np.repeat(offsets[long_words], split_counts)
        + concat_ranges(1, split_counts) * MOST_WORD_BYTES
    )
    while (is_continuation_byte := word_bytes[split_offsets] & 0xC0 == 0x80).any():
        split_offsets -= is_continuation_byte
    return np.insert(offsets, np.repeat(long_words + 1, split_counts), split_offsets)
