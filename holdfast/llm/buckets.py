"""Cluster similar texts from hash buckets without missing a connection or materializing all pairs in a bucket.

Texts are compared within *tiles*: subsets of one bucket that are small enough for a single task. A tile
emits only edges that merge two of its components, so it has fewer edges than members. Most buckets fit in
one tile. An oversized bucket is split into blocks and processed in two passes. The first compares within
blocks, which merges most of a near-duplicate cluster at linear cost. The second compares each block of the
remaining members with all other blocks, so a pair is skipped only if it is already connected.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from holdfast.functions.sql import aliased_columns
from holdfast.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    run_offsets,
    span_hashes,
    chunk_runs,
    text_bytes,
)
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import map_batches
from holdfast.llm.parcels import KeyedRecords, find_duplicate_keys
from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import top_n_per_group
from holdfast.sources.scratch import Materializer

BLOCK_BYTES = 4 << 20
# A member's sketch and its text size in KiB are packed into one integer and shuffled with its keys.
SKETCH_BYTES = 6
_SIZE_BITS = 64 - 8 * SKETCH_BYTES
# Minimum size counted per text, so that a block is bounded in member count as well as in bytes.
_MIN_BYTES = 8 << 10
# Assigning each member to two blocks makes a cluster's blocks overlap, so its components merge.
_FIRST_PASS_BUCKETS = 2


class Comparison(Protocol):
    """Pairwise similarity checks for a batch of texts, addressed by index."""

    def plausible(self, tile: slice) -> np.ndarray:
        """Return a square boolean matrix marking the candidate pairs in the tile."""

    def similar(self, left: int, right: int) -> bool: ...


def find_similar_groups(
    signatures: DataFrame,
    band_bytes: int,
    with_texts: Callable[[DataFrame], DataFrame],
    make_comparison: Callable[[pa.Array], Comparison],
    stage: Materializer,
    block_bytes: int = BLOCK_BYTES,
    sketch_radius: int | None = None,
) -> DataFrame:
    """Return the connected components (``node``, ``root``) of similar texts that share a signature band.

    ``signatures`` is a materialized table with one row per ``node``, its text ``size`` and a binary ``signature``
    of any number of bands, each ``band_bytes`` long. ``with_texts`` adds the ``text`` column to rows keyed by node.

    If bands are short enough to collide by chance, set ``sketch_radius`` to avoid fetching texts for false positives.
    The ``sketch`` values (``SKETCH_BYTES`` each) of similar texts must then be within that Hamming distance.
    """

    def within_sketch_radius(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count((left ^ right).view(np.uint64) >> _SIZE_BITS)
            <= sketch_radius
        )

    prefilter = None if sketch_radius is None else within_sketch_radius
    total_bands = (
        signatures.selectExpr("coalesce(sum(length(signature)), 0)").first()[0]
        // band_bytes
    )
    collisions = find_duplicate_keys(
        signatures,
        lambda batch: [_band_keys(batch, band_bytes)],
        total_bands,
        prefilter,
    )
    members = collisions.selectExpr(
        "key AS bucket", "node", f"1024 * pmod(note, {1 << _SIZE_BITS}) AS size"
    )
    return find_groups_in_buckets(
        members, with_texts, make_comparison, stage, block_bytes
    )


def find_groups_in_buckets(
    members: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    make_comparison: Callable[[pa.Array], Comparison],
    stage: Materializer,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``find_similar_groups``, but for precomputed ``members`` with ``bucket``, ``node`` and text ``size`` columns."""
    members = stage(
        members.selectExpr("bucket", "node", f"greatest(size, {_MIN_BYTES}) AS size")
    )
    bucket_sizes = members.groupBy("bucket").agg(
        *aliased_columns(held="count(*)", blocks=f"ceil(sum(size) / {block_bytes})")
    )
    oversized_buckets = stage(bucket_sizes.filter("blocks > 1"))

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = with_texts(stage(tiles)).select("tile", "node", "root", "text")
        partitioned = tile_texts.repartition("tile").sortWithinPartitions(
            "tile", "node"
        )
        return map_batches(
            partitioned,
            lambda batches: _find_tile_edges(batches, make_comparison),
            "left long, right long",
        )

    if oversized_buckets.isEmpty():
        return connected_components(
            find_edges(_distinct_tiles(members, "bucket")), stage
        )
    oversized_members = stage(
        salted_join(members, oversized_buckets, ["bucket"], "node", "inner")
    )
    regular_members = salted_join(
        members, oversized_buckets, ["bucket"], "node", "anti"
    ).selectExpr("bucket", "0L AS block", "node")
    first_pass = _distinct_tiles(
        regular_members.unionByName(_assign_blocks(oversized_members)),
        "bucket",
        "block",
    )
    components = connected_components(find_edges(first_pass), stage)
    second_pass = _cross_block_tiles(oversized_members, components, block_bytes, stage)
    return connected_components(find_edges(second_pass).union(components), stage)


def _band_keys(batch: pa.RecordBatch, band_bytes: int) -> KeyedRecords:
    data, offsets = text_bytes(batch["signature"])
    band_counts = np.diff(offsets) // band_bytes
    band_hashes = span_hashes(
        data, slice(0, len(data), band_bytes), slice(band_bytes, None, band_bytes)
    )
    keys = mix64(
        mix64(band_hashes)
        + concat_ranges(0, band_counts).astype(np.uint64) * GOLDEN_RATIO_64
    )
    payloads = np.minimum(
        batch["size"].to_numpy().astype(np.int64) // 1024, (1 << _SIZE_BITS) - 1
    )
    if "sketch" in batch.column_names:
        payloads |= batch["sketch"].to_numpy() << _SIZE_BITS
    return (
        keys,
        np.repeat(batch["node"].to_numpy(), band_counts),
        np.repeat(payloads, band_counts),
    )


def _assign_blocks(oversized_members: DataFrame) -> DataFrame:
    top_buckets = top_n_per_group(
        oversized_members,
        ["node"],
        [desc("held"), col("bucket")],
        _FIRST_PASS_BUCKETS,
        "place",
    )
    return top_buckets.selectExpr(
        "bucket", "pmod(xxhash64(bucket, node), blocks) AS block", "node"
    )


def _distinct_tiles(members: DataFrame, *group_keys: str) -> DataFrame:
    """Build one tile per distinct member set, since near duplicates produce many buckets with identical members."""
    member_sets = (
        members.groupBy(*group_keys)
        .agg(*aliased_columns(nodes="sort_array(collect_list(node))"))
        .select("nodes")
    )
    tiles = (
        member_sets.filter("size(nodes) > 1")
        .distinct()
        .selectExpr("xxhash64(nodes) AS tile", "explode(nodes) AS node")
    )
    return tiles.selectExpr("tile", "node", "node AS root")


def _cross_block_tiles(
    oversized_members: DataFrame,
    components: DataFrame,
    block_bytes: int,
    stage: Materializer,
) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, unless both belong to its largest component."""
    members = oversized_members.join(components, "node", "left").selectExpr(
        "bucket", "node", "size", "nvl(root, node) AS root"
    )
    members = stage(members)
    component_sizes = members.groupBy("bucket", "root").agg(
        *aliased_columns(size="sum(size)")
    )
    layouts = component_sizes.groupBy("bucket").agg(
        *aliased_columns(
            main="max(struct(size, root)).root",
            main_blocks=f"ceil(max(size) / {block_bytes})",
            other_blocks=f"ceil((sum(size) - max(size)) / {block_bytes})",
        )
    )
    assignments = salted_join(
        members, layouts.filter("other_blocks > 0"), ["bucket"], "node", "inner"
    ).selectExpr(
        "bucket",
        "node",
        "root",
        "if(root = main, other_blocks, other_blocks + main_blocks) AS partners",
        "if(root = main, other_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), other_blocks)) AS own",
    )
    block_pairs = assignments.selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    ).filter("partner != own")
    return block_pairs.selectExpr(
        "xxhash64(bucket, least(own, partner), greatest(own, partner)) AS tile",
        "node",
        "root",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches without splitting a tile. The input must be sorted by tile."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tile_offsets = run_offsets(combined["tile"].to_numpy())
        chunks = chunk_runs(text_bytes(combined["text"])[1][tile_offsets], CHUNK_BYTES)
        *complete, last = (
            combined[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            for chunk in chunks
        )
        pending = [last]
        yield from complete
    yield from pending


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], make_comparison: Callable[[pa.Array], Comparison]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        comparison, roots = (
            make_comparison(batch["text"]),
            batch["root"].to_numpy().copy(),
        )
        offsets = run_offsets(batch["tile"].to_numpy()).tolist()
        edges = [
            edge
            for tile in map(slice, offsets, offsets[1:])
            for edge in _union_similar_classes(comparison, tile, roots[tile])
        ]
        left, right = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"left": left, "right": right})


def _union_similar_classes(
    comparison: Comparison, tile: slice, roots: np.ndarray
) -> set[tuple[int, int]]:
    """Merge a tile's components that have similar members, and return the (old root, new root) pairs."""
    original_roots = roots.tolist()
    for member, candidate_mask in enumerate(comparison.plausible(tile)[1:], start=1):
        (candidates,) = (
            candidate_mask[:member] & (roots[:member] != roots[member])
        ).nonzero()
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if comparison.similar(tile.start + candidate, tile.start + member):
                min_root, max_root = sorted((roots[candidate], roots[member]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
    return {
        (old, new)
        for old, new in zip(original_roots, roots.tolist(), strict=True)
        if old != new
    }
