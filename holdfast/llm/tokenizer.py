"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from holdfast.llm.arrays import (
    WordCache,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)

# Tables store token ids as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Bytes of text per encoding batch. Larger batches have a lower proportion of distinct pieces.
ENCODING_BYTES = 2 << 20

# Detects tokenizers whose output depends on context across piece boundaries.
_PROBE_TEXT = " It's one, two.\nThree  and\n\nfour... \n 5,000.25 e.g., ΟΔΟΣ é \u0301x 'll  y\t\nz of the McÉß in a.com "
# UTF-8 lead bytes of possible whitespace: ASCII controls and the blocks containing Unicode spaces.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_END_OF_LATIN = 0x250
_TEXTS_PER_CALL = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most tokenizers split on whitespace and punctuation before merging. For those, texts are split at these
    boundaries and each distinct piece is encoded once. Plain words go directly to the tokenizer's model, using
    a character map equivalent to its normalizer and pre-tokenizer. Other tokenizers fall back to whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = WordCache(self._piece_ids, pa.binary())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._spelling = self._letter_spelling()
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        self._plain_word = re.compile(
            f" ?[{letters}]+" if letters else "(?!)"
        ).fullmatch
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
        probe = pa.array([_PROBE_TEXT])
        self._cuts = not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
        self._cuts &= not any(self._plain_word(token.content) for token in added_tokens)
        self._cuts &= self._in_pieces(probe)[0].tobytes() == self._ids([_PROBE_TEXT])[0]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets, with ``end_id`` after each text. Nulls are treated as empty."""
        if self._cuts:
            ids, offsets = self._in_pieces(texts)
        else:
            ids, offsets = _concat_ids(
                pa.array(self._ids(texts.fill_null("").to_pylist()), pa.binary())
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, texts: list[str]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            _pack_ids(encoding.ids)
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in encode(batch)
        ]

    def _letter_spelling(self) -> dict[int, str]:
        """Map a leading space, and each Latin letter that does not split a word, to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> str | None:
            parts = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            return parts[0][0] if len(parts) == 1 else None

        if not pre_tokenizer or pre_tokenize("a") != "a" or not pre_tokenize(" a"):
            return {}
        words = {
            code: pre_tokenize(f"a{chr(code)}a")
            for code in range(_END_OF_LATIN)
            if chr(code).isalpha()
        }
        return {ord(" "): pre_tokenize(" a")[:-1]} | {
            code: word[1:-1] for code, word in words.items() if word
        }

    def _piece_ids(self, pieces: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        plain_matches = list(map(self._plain_word, pieces))
        fallback_ids = iter(
            self._ids(
                [
                    piece
                    for piece, is_plain in zip(pieces, plain_matches, strict=True)
                    if not is_plain
                ]
            )
        )
        for piece, is_plain in zip(pieces, plain_matches, strict=True):
            if is_plain:
                yield _pack_ids(
                    [token.id for token in tokenize(piece.translate(self._spelling))]
                )
            else:
                yield next(fallback_ids)

    def _piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split before the last space or newline preceding a word, and between an ASCII letter and a comma or period."""
        is_boundary = np.zeros(len(data) + 1, bool)
        current_byte, next_byte = data[:-1], data[1:]
        is_boundary[:-2] = (
            (current_byte == ord(" ")) | (current_byte == ord("\n"))
        ) & self._starts_word.take(next_byte)
        is_boundary[1:-1] |= ((current_byte | 0x20) - ord("a") < 26) & (
            (next_byte == ord(",")) | (next_byte == ord("."))
        )
        # Ignore the lookahead at the last byte of a text, since the next byte belongs to another text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _in_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = text_bytes(texts)
        piece_offsets = self._piece_offsets(data, text_offsets)
        pieces = (
            to_binary_array(data, piece_offsets).view(pa.string()).dictionary_encode()
        )
        ids, offsets = _concat_ids(self._remembered(pieces.dictionary))
        indices = pieces.indices.to_numpy()
        lengths = np.diff(offsets)[indices]
        return (
            ids[concat_ranges(offsets[indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _concat_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(encoded)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the encoder for a tokenizer file, cached per worker across tasks. Every executor needs the file."""
    return Encoder(path)
