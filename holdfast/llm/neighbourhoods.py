"""Bucket long fingerprints so that every pair within a Hamming radius shares a bucket.

Each fingerprint ends in a sketch, which has its own radius. Two sketches within that radius differ by at most a
quarter of it in at least one of four blocks, so probing all values within that distance of each block finds every
pair (multi-index hashing; Norouzi et al., 2012). At large radii this still compares a fixed fraction of all pairs,
so the cost is quadratic.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.sql import aliased_columns
from holdfast.llm.arrays import text_bytes
from holdfast.llm.buckets import SKETCH_BYTES
from holdfast.llm.corpus import broadcast_if_small, map_batches
from holdfast.llm.sketch_search import Pairs, find_close_sketch_pairs
from holdfast.sources.scratch import Materializer, checkpoint
from holdfast.sources.shipping import ship_package

PART_ROWS = 1 << 17
# Parts per partition. They are searched against another part together, so each part is read and indexed less often.
_PARTS_PER_SEARCH = 2
_PAIRS_PER_BATCH = 1 << 13
# Most unrelated pairs already exceed the radius within this many fingerprint bytes.
_LANE_BYTES = 32
# Multiplying a uint32 by this sums its four bytes into the most significant byte.
_BYTE_SUM_MULTIPLIER = np.uint32(0x01010101)


def find_neighbourhoods(
    fingerprints: DataFrame,
    radius: int,
    sketch_radius: int,
    stage: Materializer,
    part_rows: int = PART_ROWS,
    reach: int = 1,
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``size`` rows. Nodes within both radii and ``reach`` tiers share a bucket.

    ``fingerprints`` is a materialized table with one row per ``node`` and its ``size``, ``tier`` and binary
    ``fingerprint``. Each tier is hash-partitioned into parts of up to roughly ``part_rows`` rows, and a task compares
    one part with a few others at a time. It emits connected components rather than pairs, so a cluster of near
    duplicates produces no more rows than it has members.

    Each part is checkpointed once as a single row, which the cross join tasks then read. A fingerprint is therefore
    shuffled only once, regardless of how many parts it is compared with.
    """
    tier_counts = stage(
        fingerprints.groupBy("tier").agg(*aliased_columns(held="count(*)"))
    )
    num_partitions = tier_counts.selectExpr(
        f"coalesce(ceil(sum(held) / {_PARTS_PER_SEARCH * part_rows}), 1)"
    ).first()[0]
    part_expr = (
        f"shiftleft(tier, 32) + pmod(xxhash64(node), ceil(held / {part_rows})) AS part"
    )
    with_part = fingerprints.join(
        broadcast_if_small(tier_counts, "2"), "tier"
    ).selectExpr(part_expr, "node", "size", "fingerprint")
    ship_package(fingerprints.sparkSession)
    by_part = with_part.repartitionByRange(num_partitions, "part").groupBy("part")
    parts = checkpoint(
        by_part.applyInArrow(_serialize_part, "part long, members binary")
    )
    join_condition = expr(
        f"low <= high AND shiftright(high, 32) - shiftright(low, 32) <= {reach}"
    )
    part_pairs = (
        parts.toDF("low", "lower")
        .hint("shuffle_replicate_nl")
        .join(parts.toDF("high", "upper"), join_condition)
    )
    part_pairs = part_pairs.selectExpr(
        "low", "lower", "high", "if(low < high, upper, NULL) AS upper"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in _iter_search_tables(batch)):
            yield from _local_components(rows, radius, sketch_radius).to_batches()

    components = map_batches(
        part_pairs,
        search_partition,
        "low long, high long, node long, size long, root long",
    )
    return components.selectExpr("xxhash64(low, high, root) AS bucket", "node", "size")


def _serialize_part(rows: pa.Table) -> pa.Table:
    """Serialize the rows of a part into a single row containing an Arrow IPC stream."""
    members = rows.drop_columns("part")
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, members.schema) as writer:
        writer.write_table(members)
    return pa.table(
        {"part": rows["part"][:1], "members": [stream.getvalue().to_pybytes()]}
    )


def _iter_search_tables(part_pairs: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield one table per search: either a single part, or a part and a batch of the higher parts paired with it."""
    pairs = zip(*part_pairs.columns, strict=True)
    for _, group in groupby(pairs, lambda pair: (pair[0], pair[0] == pair[2])):
        for batch in batched(group, _PARTS_PER_SEARCH):
            yield _deserialize_parts(*batch[0][:-1], *(upper for *_, upper in batch))


def _deserialize_parts(
    low_id: pa.Scalar, lower: pa.Scalar, high_id: pa.Scalar, *upper: pa.Scalar
) -> pa.Table:
    """Deserialize paired parts into one table, tagging each row with the first pair's ids and its join side.

    A part that is paired with itself is included only once.
    """
    tables = [
        pa.ipc.open_stream(part.as_buffer()).read_all()
        for part in ([lower] if low_id == high_id else [lower, *upper])
    ]
    rows = pa.concat_tables(tables)
    rows = rows.append_column("low", pa.repeat(low_id, len(rows))).append_column(
        "high", pa.repeat(high_id, len(rows))
    )
    return rows.append_column("upper", pa.array(np.arange(len(rows)) >= len(tables[0])))


def _local_components(rows: pa.Table, radius: int, sketch_radius: int) -> pa.Table:
    """Return the rows that have a neighbour on the other join side, labelled with their component's ``root``."""
    fingerprints = text_bytes(rows["fingerprint"].combine_chunks())[0].reshape(
        len(rows), -1
    )
    sketches = _to_uint64_words(fingerprints[:, -SKETCH_BYTES:], 8).ravel()
    lanes = [
        _to_uint64_words(fingerprints[:, start:], _LANE_BYTES)
        for start in range(0, fingerprints.shape[1], _LANE_BYTES)
    ]
    is_upper = rows["upper"].to_numpy()
    is_self_join = rows["low"][0] == rows["high"][0]
    right = np.flatnonzero(~is_upper)
    left = right if is_self_join else np.flatnonzero(is_upper)
    roots = np.arange(len(rows))

    def filter_by_radii(pairs: Pairs) -> Pairs:
        src, dst = pairs
        if not (disjoint := roots.take(src) != roots.take(dst)).all():
            src, dst = src[disjoint], dst[disjoint]
        # The sum overflows if every bit differs, which is safe: the pair just goes on to the full comparison.
        lower_bounds = (
            _hamming_distances(lanes[0], src, dst).view(np.uint32).ravel()
            * _BYTE_SUM_MULTIPLIER
            >> 24
        )
        (matches,) = (lower_bounds <= radius).nonzero()
        src, dst = src.take(matches), dst.take(matches)
        distances = sum(
            _hamming_distances(lane, src, dst).sum(axis=1) for lane in lanes
        )
        matches = (distances <= radius) & (
            np.bitwise_count(sketches[src] ^ sketches[dst]) <= sketch_radius
        )
        return src[matches], dst[matches]

    for edges in _rebatch_pairs(
        map(
            filter_by_radii,
            _rebatch_pairs(
                find_close_sketch_pairs(sketches, left, right, sketch_radius)
            ),
        )
    ):
        _union_pairs(roots, *edges)
    components = rows.select(["low", "high", "node", "size"]).append_column(
        "root", rows["node"].take(roots)
    )
    return components.filter(np.bincount(roots)[roots] > 1)


def _to_uint64_words(rows: np.ndarray, num_bytes: int) -> np.ndarray:
    """Return the first ``num_bytes`` bytes of each row as zero-padded 64-bit words."""
    padded = np.zeros((len(rows), num_bytes), np.uint8)
    padded[:, : rows.shape[1]] = rows[:, :num_bytes]
    return padded.view(np.uint64)


def _hamming_distances(
    lane: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance per word of the lane for each pair of row indices."""
    words = lane.take(left, axis=0)
    words ^= lane.take(right, axis=0)
    return np.bitwise_count(words)


def _rebatch_pairs(pairs: Iterator[Pairs]) -> Iterator[Pairs]:
    """Coalesce small batches of pairs into larger ones."""
    buffer, count = [], 0
    for batch in pairs:
        buffer.append(batch)
        count += len(batch[0])
        if count >= _PAIRS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. On entry and exit, ``roots`` maps every index to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
