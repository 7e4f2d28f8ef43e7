"""Shuffle large numbers of small records as compressed blocks.

A corpus yields billions of hash keys and text fragments, and the overhead of one Spark row per record would
exceed the cost of processing it. Instead, each task sorts its records by target partition (``slice``) and
emits one binary block (``parcel``) per partition. Spark shuffles, stores and recovers these like any other rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.arrays import mix64, concat_ranges, run_offsets
from holdfast.llm.corpus import map_batches
from holdfast.session import get_shuffle_partitions

# Records and their partition keys. Records with the same partition key go to the same slice.
RoutedRecords = tuple[np.ndarray, np.ndarray]
# Keys, their node ids, and an integer payload (``note``) that is passed through unchanged.
KeyedRecords = tuple[np.ndarray, np.ndarray, np.ndarray]
# Element-wise test of whether two payloads are similar.
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

KEYS_PER_SLICE = 1_000_000
# A key that occurs more often than this is not a chance collision, so all occurrences are kept without comparison.
_MAX_COMPARED = 512
# An entry represents ``count`` occurrences of its key. A count of 0 means another entry already counts it.
_ENTRY_DTYPE = np.dtype(
    [("key", "u8"), ("node", "i8"), ("note", "i8"), ("count", "u4")]
)


def estimate_slice_count(
    spark: SparkSession, num_records: float, records_per_slice: int
) -> int:
    """Return a slice count that keeps slices small and the cluster fully utilized."""
    return max(
        math.ceil(num_records / records_per_slice), get_shuffle_partitions(spark)
    )


def shuffle_records(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable[RoutedRecords]],
    reduce_fn: Callable[[np.ndarray], pa.Table],
    record_dtype: np.dtype,
    num_slices: int,
    schema: str,
) -> DataFrame:
    """Convert each batch to records with ``map_fn``, shuffle them, and apply ``reduce_fn`` to each slice."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for records, partition_keys in (
            routed for batch in batches for routed in map_fn(batch) if len(routed[0])
        ):
            slice_ids = (partition_keys % num_slices).astype(
                np.min_scalar_type(num_slices)
            )
            order = np.argsort(slice_ids, kind="stable")
            starts = run_offsets(slice_ids[order])[:-1]
            blocks = [
                compressor.compress(part.view(np.uint8))
                for part in np.split(records.take(order), starts[1:])
            ]
            yield pa.record_batch(
                {"slice": slice_ids[order[starts]].astype(np.int64), "parcel": blocks}
            )

    def reduce_slice(blocks: pa.Table) -> pa.Table:
        decompressor = zstandard.ZstdDecompressor()
        buffer = bytearray()
        for block in blocks["parcel"]:
            buffer += decompressor.decompress(block.as_buffer())
        return reduce_fn(np.frombuffer(buffer, record_dtype))

    return (
        map_batches(df, compress_batches, "slice long, parcel binary")
        .groupBy("slice")
        .applyInArrow(reduce_slice, schema)
    )


def find_duplicate_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[KeyedRecords]],
    estimated_count: float,
    is_similar: SimilarityPredicate | None = None,
) -> DataFrame:
    """Return the occurrences of each duplicated hash ``key``, out of about ``estimated_count`` occurrences overall.

    Each row includes its ``node`` and ``note``. At least one row per key has the occurrence count in ``total``,
    and the others have 0. To avoid skew from hot keys, a batch sends one entry per key to that key's slice
    and spreads the remaining occurrences, which are known duplicates, across all slices.

    Short keys can also collide by chance. An occurrence may be dropped if ``is_similar`` matches its note to
    no other note with the same key.
    """
    num_slices = estimate_slice_count(df.sparkSession, estimated_count, KEYS_PER_SLICE)
    reduce_fn = partial(_filter_duplicate_entries, is_similar)
    schema = "key long, node long, note long, total long"
    return shuffle_records(
        df,
        lambda batch: map(_combine_entries, extract_keys(batch)),
        reduce_fn,
        _ENTRY_DTYPE,
        num_slices,
        schema,
    )


def _combine_entries(keyed_records: KeyedRecords) -> RoutedRecords:
    order = np.argsort(keyed_records[0])
    keys, nodes, payloads = (column[order] for column in keyed_records)
    entries = np.zeros(len(keys), _ENTRY_DTYPE)
    key_offsets = run_offsets(keys)
    entries["key"], entries["node"], entries["note"] = keys, nodes, payloads
    entries["count"][key_offsets[:-1]] = np.diff(key_offsets)
    return entries, np.where(
        entries["count"] > 0, keys, mix64((nodes + payloads).view(np.uint64))
    )


def _filter_duplicate_entries(
    is_similar: SimilarityPredicate | None, entries: np.ndarray
) -> pa.Table:
    entries = entries.take(np.argsort(entries["key"]))
    key_offsets = run_offsets(entries["key"])
    key_counts = np.add.reduceat(entries["count"], key_offsets[:-1], dtype=np.int64)
    entry_counts = np.diff(key_offsets)
    totals = np.repeat(key_counts, entry_counts) * (entries["count"] > 0)
    is_duplicate = totals != 1
    if is_similar:
        is_comparable = (
            (key_counts == entry_counts)
            & (entry_counts > 1)
            & (entry_counts <= _MAX_COMPARED)
        )
        is_duplicate[
            _unmatched_positions(
                entries["note"],
                key_offsets[:-1][is_comparable],
                entry_counts[is_comparable],
                is_similar,
            )
        ] = False
    columns = {
        name: entries[name][is_duplicate].view(np.int64)
        for name in ("key", "node", "note")
    }
    return pa.table({**columns, "total": totals[is_duplicate]})


def _unmatched_positions(
    payloads: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    is_similar: SimilarityPredicate,
) -> np.ndarray:
    """Return the positions in the given runs whose payload matches no other payload in the same run."""
    positions = concat_ranges(starts, lengths)
    has_match = np.zeros(len(payloads), bool)
    left = positions
    ends = np.repeat(starts + lengths, lengths)
    for gap in range(1, lengths.max(initial=0)):
        left, ends = left[left + gap < ends], ends[left + gap < ends]
        matched = left[is_similar(payloads[left], payloads[left + gap])]
        has_match[matched] = has_match[matched + gap] = True
    return positions[~has_match[positions]]
