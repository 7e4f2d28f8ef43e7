"""Remove long byte strings that occur earlier in the corpus, using a depth-limited suffix sort.

Suffixes are partitioned so that all occurrences of a window share a slice, and each slice is radix sorted
up to the window length. A window is partitioned by its *anchor* (minimizer), the substring with the lowest hash.
Adjacent windows usually have the same anchor, so they are shuffled together as one *segment* of text. A first
pass finds the anchors that occur only once. Their windows cannot repeat, so their segments are never shuffled.

Two measures limit skew. Identical segments are deduplicated within a batch, so only the first is sorted. And
the windows of a hot anchor that occurs in many different contexts are partitioned individually, by a hash of
all their bytes. Hashes only determine partitioning: duplicates are identified by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.llm import arrays
from holdfast.llm.arrays import (
    to_binary_array,
    to_list_array,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    text_bytes,
)
from holdfast.llm.corpus import deduplicate_by_id, map_batches
from holdfast.llm.parcels import (
    KEYS_PER_SLICE,
    KeyedRecords,
    RoutedRecords,
    shuffle_records,
    find_duplicate_keys,
    estimate_slice_count,
)
from holdfast.llm.suffix_sort import DIGIT_BYTES, find_repeated_suffixes
from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import materialize

_WINDOWS_PER_BATCH = 1 << 16
_RECORD_BYTES_PER_BATCH = 16 << 20
_SUFFIXES_PER_SLICE = 1_500_000
_LOW_32_BITS_MASK = 0xFFFFFFFF
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class SpanSettings:
    """``window`` is the minimum repeat length in bytes. Anchors occurring more than ``crowd`` times are split up."""

    window: int = 100
    crowd: int = 10_000

    def __post_init__(self):
        if self.window < DIGIT_BYTES:
            raise ValueError(f"A window has at least {DIGIT_BYTES} bytes.")

    @property
    def anchor(self) -> int:
        return self.window // 3

    @property
    def reach(self) -> int:
        """Number of possible anchor positions in a window, which is also the maximum number of windows per segment."""
        return self.window - self.anchor + 1

    @property
    def segment(self) -> np.dtype:
        """Record dtype for ``count`` windows from ``start``. ``copy`` marks a known duplicate, whose text is zeroed."""
        text_field = ("text", "u1", self.window + self.reach - 1)
        return np.dtype(
            [
                text_field,
                ("count", "i4"),
                ("copy", "?"),
                ("start", "i4"),
                ("doc_id", "i8"),
            ]
        )


def remove_repeated_spans(
    documents: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return each ``doc_id`` with its UTF-8 length ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it is in a window that also occurs earlier: in a document with a smaller id, or earlier in
    the same document. Windows may overlap but never cross documents, and all are evaluated on the original input.
    Spans are maximal runs of removed bytes, from ``start`` to ``end`` (exclusive). They can split a multi-byte
    character, so ``kept`` is binary.

    Null text is treated as empty, and text shorter than a window is unchanged. Ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and an empty table yields no rows.
    """
    texts = deduplicate_by_id(documents).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(string(text), '')) AS text"
    )
    total_bytes = texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    duplicate_anchors = materialize(
        find_duplicate_keys(
            texts, partial(_extract_anchors, settings), 2 * total_bytes / settings.reach
        )
    )
    hot_keys = materialize(
        duplicate_anchors.filter(f"total > {settings.crowd}")
        .selectExpr("key", "true AS crowded")
        .distinct()
    )
    flagged_anchors = salted_join(duplicate_anchors, hot_keys, ["key"], "node + note")
    # Segments with a hot anchor get -1 instead of a partition key.
    candidates = flagged_anchors.selectExpr(
        "node AS doc_id", "note", "if(crowded, -1, int(key & 2147483647)) AS route"
    )
    candidates = candidates.groupBy("doc_id").agg(
        *aliased_columns(segments="collect_list(struct(note, route))")
    )
    repeated_spans = shuffle_records(
        texts.join(candidates, "doc_id", "left"),
        partial(_extract_segments, settings),
        partial(_find_repeated_spans, settings),
        settings.segment,
        estimate_slice_count(documents.sparkSession, total_bytes, _SUFFIXES_PER_SLICE),
        "doc_id long, span long",
    )
    spans_by_doc = repeated_spans.groupBy("doc_id").agg(
        *aliased_columns(spans="collect_list(span)")
    )
    return map_batches(
        texts.join(spans_by_doc, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_anchors(
    settings: SpanSettings, batch: pa.RecordBatch
) -> Iterator[KeyedRecords]:
    """Yield each segment's anchor hash, document id, and its start and window count packed into one integer."""
    (data, offsets), doc_ids, pending = (
        text_bytes(batch["text"]),
        batch["doc_id"].to_numpy(),
        [],
    )
    block_starts = range(0, len(data) - settings.window + 1, _WINDOWS_PER_BATCH)
    for block_start in block_starts:
        block = data[
            block_start : block_start + _WINDOWS_PER_BATCH + settings.window - 1
        ]
        num_positions = len(block) - settings.anchor + 1
        hashes = arrays.span_hashes(
            block, slice(num_positions), slice(settings.anchor, None)
        )
        # Pack the position into the low 32 bits so that ties resolve to the leftmost minimum hash.
        packed_hashes = hashes * arrays.GOLDEN_RATIO_64 >> 32 << 32 | np.arange(
            num_positions, dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, settings.reach)
        is_start = run_start_mask(minimizers)
        is_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [block_start, block_start + len(is_start)]
                    )
                )
            ]
            - block_start
        ] = True
        (starts,) = is_start.nonzero()
        rows = np.searchsorted(offsets, block_start + starts, side="right") - 1
        remaining_windows = (
            offsets[rows + 1] - block_start - starts - settings.window + 1
        )
        counts = np.minimum(np.diff(starts, append=len(is_start)), remaining_windows)
        payloads = (block_start + starts - offsets[rows]) << 32 | counts
        keyed_records = (
            mix64(hashes[minimizers[starts] & _LOW_32_BITS_MASK]),
            doc_ids[rows],
            payloads,
        )
        pending.append([column[counts > 0] for column in keyed_records])
        if (
            block_start == block_starts[-1]
            or sum(len(keys) for keys, *_ in pending) >= KEYS_PER_SLICE
        ):
            yield tuple(map(np.concatenate, zip(*pending, strict=True)))
            pending = []


def _flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list values and the row index of each value."""
    return lists.flatten(), offsets_to_run_ids(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )


def _extract_segments(
    settings: SpanSettings, batch: pa.RecordBatch
) -> Iterator[RoutedRecords]:
    """Yield records and partition keys for the segments with duplicate anchors."""
    (data, offsets), doc_ids = text_bytes(batch["text"]), batch["doc_id"].to_numpy()
    width = settings.segment["text"].itemsize
    segment_view = sliding_window_view(
        np.append(data, np.zeros(width, np.uint8)), width
    )
    segments, rows = _flatten_lists(batch["segments"])
    payloads, partition_keys = (column.to_numpy() for column in segments.flatten())
    order = np.lexsort([payloads, doc_ids[rows]])
    rows, starts, counts, partition_keys = (
        rows[order],
        payloads[order] >> 32,
        payloads[order] & _LOW_32_BITS_MASK,
        partition_keys[order],
    )

    def build_records(
        rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return _build_segment_records(
            settings,
            segment_view[offsets[rows] + starts],
            doc_ids[rows],
            starts,
            counts,
        )

    # A segment with a hot anchor expands to one record per window.
    sizes = np.where(partition_keys < 0, counts, 1) * settings.segment.itemsize
    for chunk in arrays.chunk_runs(lengths_to_offsets(sizes), _RECORD_BYTES_PER_BATCH):
        records = build_records(rows[chunk], starts[chunk], counts[chunk])
        needs_split = (partition_keys[chunk] < 0) & ~records["copy"]
        yield _route_records(
            records[~needs_split], partition_keys[chunk][~needs_split].astype(np.uint64)
        )
        window_counts = counts[chunk][needs_split]
        window_records = build_records(
            np.repeat(rows[chunk][needs_split], window_counts),
            concat_ranges(starts[chunk][needs_split], window_counts),
            1,
        )
        text = window_records["text"].ravel()
        yield _route_records(
            window_records,
            mix64(
                arrays.span_hashes(
                    text, slice(0, len(text), width), slice(width, None, width)
                )
            ),
        )


def _build_segment_records(
    settings: SpanSettings,
    segment_bytes: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray | int,
) -> np.ndarray:
    """Build records from segments in corpus order, setting ``copy`` on duplicates after the first occurrence."""
    records = np.zeros(len(starts), settings.segment)
    records["count"] = counts
    lengths = records["count"][:, None] + settings.window - 1
    records["text"] = segment_bytes * (
        np.arange(segment_bytes.shape[1], dtype=np.int32) < lengths
    )
    # Dictionary codes are assigned in order of first appearance.
    codes = (
        to_binary_array(records, np.arange(len(records) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    records["copy"] = ~run_start_mask(np.maximum.accumulate(codes))
    records["text"][records["copy"]] = 0
    records["start"], records["doc_id"] = starts, doc_ids
    return records


def _route_records(records: np.ndarray, partition_keys: np.ndarray) -> RoutedRecords:
    """Partition known duplicates by document and position so adjacent ones can be merged; they need no comparison."""
    locality_keys = mix64(records["doc_id"].astype(np.uint64)) + (
        records["start"] // _WINDOWS_PER_BATCH
    ).astype(np.uint64)
    return records, np.where(records["copy"], locality_keys, partition_keys)


def _find_repeated_spans(settings: SpanSettings, records: np.ndarray) -> pa.Table:
    """Return the byte ranges covered by a slice's repeated windows, with start and end packed into ``span``."""
    records = records.take(np.lexsort([records["start"], records["doc_id"]]))
    # Text is the first field and records are in corpus order, so the lowest suffix offset is the earliest occurrence.
    record_offsets = np.arange(len(records)) * records.itemsize
    is_copy = records["copy"]
    suffixes = concat_ranges(record_offsets[~is_copy], records["count"][~is_copy])
    suffixes, group_starts = find_repeated_suffixes(
        records.view(np.uint8), suffixes, settings.window
    )
    is_repeat = np.zeros(records.nbytes + 1, bool)
    is_repeat[suffixes + 1] = True
    is_repeat[np.minimum.reduceat(suffixes, group_starts) + 1] = False
    run_starts, ends = np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
    run_starts = np.sort(np.append(run_starts, record_offsets[is_copy]))
    ends = np.sort(np.append(ends, record_offsets[is_copy] + records["count"][is_copy]))
    record_indices, local_offsets = np.divmod(run_starts, records.itemsize)
    doc_ids = records["doc_id"][record_indices]
    starts = records["start"][record_indices] + local_offsets
    is_start, starts, ends = _merge_spans(
        doc_ids, starts, starts + ends - run_starts + settings.window - 1
    )
    return pa.table({"doc_id": doc_ids[is_start], "span": starts << 32 | ends})


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each document's overlapping or adjacent spans. Both starts and ends must be ascending within a document.

    Returns a mask of the input spans that begin a merged span, and the merged starts and ends.
    """
    is_start = run_start_mask(doc_ids)
    is_start[1:] |= starts[1:] > ends[:-1]
    return is_start, starts[is_start], ends[np.roll(is_start, -1)]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.chunk_texts(batch["text"], _RECORD_BYTES_PER_BATCH)
    ):
        (data, offsets), (spans, rows) = text_bytes(batch["text"]), _flatten_lists(
            batch["spans"]
        )
        # Sorting starts and ends independently changes individual spans but preserves their union.
        starts, ends = (
            np.sort(offsets[rows] + endpoints)
            for endpoints in np.divmod(spans.to_numpy(), 1 << 32)
        )
        is_start, starts, ends = _merge_spans(rows, starts, ends)
        rows, bounds = rows[is_start], np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        merged_spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(merged_spans, span_offsets),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
