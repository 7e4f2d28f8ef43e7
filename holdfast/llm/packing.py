"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task keeps a fixed number of windows open and adds each piece to the fullest window it fits in. If it
fits in none, the fullest window is emitted and a new one is opened. Texts are not shuffled, and a document
is split only if it exceeds the sequence length. Windows that are still open when the tasks finish are then
merged by splitting up the emptiest ones to fill the others.
"""

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.arrays import chunk_texts
from holdfast.llm.corpus import TEXT_EXPR, map_batches
from holdfast.llm.tokenizer import ENCODING_BYTES, ID_TYPE, encoder
from holdfast.sources.scratch import materialize

_ID_BYTES = ID_TYPE.itemsize
_SEQUENCES_PER_BATCH = 512
# Approximate number of windows per merge group. Each group leaves at most one window partially filled.
_LEFTOVERS_PER_MERGE = 128

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingSettings:
    """``end_id`` is appended to each document. More ``open_windows`` reduce padding but use more memory per task."""

    end_id: int
    pad_id: int = 0
    length: int = 2048
    open_windows: int = 256


class Piece(NamedTuple):
    """A slice of a document's token ids beginning at ``start``, stored as bytes."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, offset: int, length: int) -> "Piece":
        ids = self.ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)


@dataclass
class Window:
    """A sequence being filled. ``leftover`` marks a window that was still open at the end of the input."""

    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


def pack_best_fit(
    documents: Iterable[Piece], settings: PackingSettings, first_id: int = 0
) -> Iterator[Window]:
    """Pack whole documents into windows, yielding each window as it is closed and then the leftovers."""
    windows = []
    sequence_ids = count(first_id)
    free_space = attrgetter("room")
    for document in documents:
        for start in range(0, document.length, settings.length):
            piece = document.part(start, settings.length)
            index = bisect_left(windows, piece.length, key=free_space)
            window = (
                windows.pop(index)
                if index < len(windows)
                else Window(next(sequence_ids), settings.length)
            )
            window.add(piece)
            if not window.room:
                yield window
                continue
            if len(windows) == settings.open_windows:
                yield windows.pop(0)
            insort(windows, window, key=free_space)
    for window in windows:
        window.leftover = True
        yield window


def merge_leftovers(leftovers: Iterable[Window]) -> Iterator[Window]:
    """Fill the fullest windows from the emptiest, splitting pieces to fit, until at most one has free space."""
    windows = deque(sorted(leftovers, key=attrgetter("room", "sequence_id")))
    while windows:
        window = windows.popleft()
        while window.room and windows:
            source = windows[-1]
            piece = source.pieces.pop()
            source.room += piece.length
            if piece.length > window.room:
                source.add(piece.part(window.room, piece.length))
            window.add(piece.part(0, window.room))
            if not source.pieces:
                windows.pop()
        yield window


def pack_sequences(
    documents: DataFrame, tokenizer_file: str, settings: PackingSettings
) -> DataFrame:
    """Return one row per packed sequence, with a unique ``sequence_id``, ``n_tokens``, binary ``ids`` and ``pieces``.

    Texts are not truncated, and every token belongs to exactly one piece. Each piece records its ``doc_id``, its
    ``start`` in that document, its ``length``, the document's token count (``doc_tokens``) and its ``offset`` in
    the sequence. Sequences are padded to the full length unless their token count is a power of two, which a
    trainer can batch without padding.

    Null or empty text produces only the end token. Every row is packed, even if its id is null or duplicated.
    Ties between equally full windows go to the one that reached that fill level first. Other columns are ignored,
    and empty input returns no rows.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], ENCODING_BYTES):
                ids, offsets = encoder(tokenizer_file).encode(
                    batch["text"][chunk], settings.end_id
                )
                for doc_id, tokens in zip(
                    batch["doc_id"][chunk].to_pylist(),
                    np.split(ids, offsets[1:-1]),
                    strict=True,
                ):
                    yield Piece(doc_id, len(tokens), 0, tokens.tobytes())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            tokenize(batches), settings, TaskContext.get().partitionId() << 32
        )
        return (
            _windows_to_batch(batch, settings)
            for batch in batched(windows, _SEQUENCES_PER_BATCH)
        )

    def merge_group(leftovers: pa.Table) -> pa.Table:
        windows = merge_leftovers(
            _row_to_window(row, settings) for row in leftovers.to_pylist()
        )
        return pa.table(_windows_to_batch(list(windows), settings))

    schema = from_arrow_schema(_SEQUENCES_SCHEMA).toDDL()
    packed = materialize(
        map_batches(
            documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text"),
            pack_partition,
            schema,
        )
    )
    leftovers = packed.where("leftover")
    num_groups = max(math.ceil(leftovers.count() / _LEFTOVERS_PER_MERGE), 1)
    grouped = leftovers.selectExpr(
        "*", f"pmod(xxhash64(sequence_id), {num_groups}) AS merge"
    ).groupBy("merge")
    return (
        packed.where("NOT leftover")
        .union(grouped.applyInArrow(merge_group, schema))
        .drop("leftover")
    )


def _windows_to_batch(
    windows: Sequence[Window], settings: PackingSettings
) -> pa.RecordBatch:
    padding = np.array(settings.pad_id, ID_TYPE).tobytes()
    rows = []
    for window in windows:
        pieces, n_tokens = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
            )
            n_tokens += piece.length
        ids = b"".join(piece.ids for piece in window.pieces) + padding * (
            window.room if n_tokens.bit_count() > 1 else 0
        )
        rows.append((window.sequence_id, n_tokens, ids, pieces, window.leftover))
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_SEQUENCES_SCHEMA))
    )


def _row_to_window(row: dict, settings: PackingSettings) -> Window:
    window = Window(row["sequence_id"], settings.length)
    for piece in row["pieces"]:
        ids = row["ids"][piece["offset"] * _ID_BYTES :][: piece["length"] * _ID_BYTES]
        window.add(Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], ids))
    return window
