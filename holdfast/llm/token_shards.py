"""Token shard file format: fixed-size chunks of token ids, split into byte planes and compressed with zstandard.

The low and high bytes of token ids have very different distributions, and the highest bytes are all zero,
so the planes compress better separately. A chunk index lets a reader fetch any range of ids in a single
read. All numbers are little-endian.

    chunks           four checksummed zstandard frames per chunk, from the lowest byte plane to the highest
    chunk index      int64 file offset of each frame, plus the final end offset
    document index   int64 doc_id of each document; then int64 token offset of each, plus the final end offset
    trailer          int64 ids per chunk, chunk count and document count; then the magic bytes
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import zstandard

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.tokenizer import ID_TYPE

CHUNK_IDS = 1 << 16

_MAGIC = b"HFTOKEN1"
_TRAILER = struct.Struct("<qqq8s")
_NUM_BYTE_PLANES = ID_TYPE.itemsize
_INDEX_DTYPE = np.dtype("<i8")

# A batch of documents: (doc_ids, concatenated token ids, per-document token offsets).
DocumentBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_shard(
    stream: BinaryIO, documents: Iterable[DocumentBatch], chunk_ids: int = CHUNK_IDS
) -> tuple[int, int]:
    """Stream documents to a shard, keeping only the indexes in memory. Return the document and token counts."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    doc_ids = [np.empty(0, _INDEX_DTYPE)]
    lengths = [np.empty(0, _INDEX_DTYPE)]
    frame_sizes = []

    def write_chunk(chunk: np.ndarray) -> None:
        for plane in chunk.view(np.uint8).reshape(-1, _NUM_BYTE_PLANES).T:
            frame_sizes.append(
                stream.write(compressor.compress(np.ascontiguousarray(plane)))
            )

    buffer = np.empty(0, ID_TYPE)
    for batch_doc_ids, token_ids, offsets in documents:
        doc_ids.append(batch_doc_ids.astype(_INDEX_DTYPE))
        lengths.append(np.diff(offsets))
        buffer = np.concatenate([buffer, token_ids])
        while len(buffer) >= chunk_ids:
            write_chunk(buffer[:chunk_ids])
            buffer = buffer[chunk_ids:]
    if len(buffer):
        write_chunk(buffer)
    doc_offsets = lengths_to_offsets(np.concatenate(lengths))
    for index in (
        lengths_to_offsets(np.array(frame_sizes, np.int64)),
        np.concatenate(doc_ids),
        doc_offsets,
    ):
        stream.write(index.astype(_INDEX_DTYPE).tobytes())
    stream.write(
        _TRAILER.pack(
            chunk_ids,
            len(frame_sizes) // _NUM_BYTE_PLANES,
            len(doc_offsets) - 1,
            _MAGIC,
        )
    )
    return len(doc_offsets) - 1, int(doc_offsets[-1])


class ShardReader:
    """Random-access shard reader. Document ``doc_ids[n]`` spans the token range ``[offsets[n], offsets[n + 1])``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = stream.seek(0, 2) - _TRAILER.size
        trailer = (
            self._read(trailer_offset, _TRAILER.size) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token shard.")
        self._chunk_ids, n_chunks, n_documents, _ = _TRAILER.unpack(trailer)
        n_frame_offsets = n_chunks * _NUM_BYTE_PLANES + 1
        index_size = (n_frame_offsets + 2 * n_documents + 1) * _INDEX_DTYPE.itemsize
        indexes = np.frombuffer(
            self._read(trailer_offset - index_size, index_size), _INDEX_DTYPE
        )
        self._frames, self.doc_ids, self.offsets = np.split(
            indexes, [n_frame_offsets, n_frame_offsets + n_documents]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the chunks that contain them."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(f"The shard has {self.offsets[-1]} ids.")
        start_chunk = start // self._chunk_ids
        chunks = self._chunks(start_chunk, -(-end // self._chunk_ids))
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])[
            start - start_chunk * self._chunk_ids :
        ][: end - start]

    def _chunks(self, start_chunk: int, end_chunk: int) -> Iterator[np.ndarray]:
        frame_offsets = self._frames[
            start_chunk * _NUM_BYTE_PLANES : end_chunk * _NUM_BYTE_PLANES + 1
        ]
        compressed = np.frombuffer(
            self._read(frame_offsets[0], frame_offsets[-1] - frame_offsets[0]), np.uint8
        )
        frames = np.split(compressed, frame_offsets[1:] - frame_offsets[0])[:-1]
        for i in range(0, len(frames), _NUM_BYTE_PLANES):
            planes = [
                self._decompressor.decompress(frame)
                for frame in frames[i : i + _NUM_BYTE_PLANES]
            ]
            yield np.stack(
                [np.frombuffer(plane, np.uint8) for plane in planes], axis=1
            ).view(ID_TYPE).ravel()

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
