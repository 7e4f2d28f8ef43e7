"""Remove exact and near-duplicate lines across the corpus using SimHash blocking and edit similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.llm.arrays import (
    to_binary_array,
    chunk_texts,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    span_hashes,
)
from holdfast.llm.buckets import BLOCK_BYTES, SKETCH_BYTES, find_groups_in_buckets
from holdfast.llm.corpus import (
    TEXT_EXPR,
    broadcast_if_small,
    deduplicate_by_id,
    map_batches,
)
from holdfast.llm.edit_distance import within_edit_distance
from holdfast.llm.neighbourhoods import PART_ROWS, find_neighbourhoods
from holdfast.llm.simhash import text_fingerprints
from holdfast.llm.terms import SPACE, Spans, words
from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import Materializer, materialize, staging

_LINES_EXPR = r"split(text, '\n')"
_OCCURRENCES_SCHEMA = (
    "doc_id long, line long, node long, size long, tier long, fingerprint binary"
)
# Maximum number of 64-bit words in the bitmap filter for a set of lines, regardless of the size of the set.
BITMAP_WORDS = 1 << 20
_LINE_BIT_EXPR = "shiftleft(1L, int(pmod(hash(doc_id) + bigint(line), 64)))"
_BITMAP_MATCH_EXPR = f"((coalesce(bits, 0) & {_LINE_BIT_EXPR}) != 0)"
# Narrower tiers prune more pairs whose lengths already rule out a match.
_MAX_TIER_DISTANCE = 2


@dataclass(frozen=True)
class LineSettings:
    """Two lines match if their fingerprints are within ``radius`` and their edit similarity is at least ``similarity``.

    The last 48 bits of a fingerprint are its sketch, which must also be within ``sketch_radius``. The search finds
    every such pair, regardless of line length. Fingerprints are built from whole words, so lines with small edits
    in many words can meet the similarity threshold and still fall outside the Hamming radii.

    ``part_rows`` and ``block_bytes`` limit how much a task searches and verifies at once. They do not affect results.
    """

    similarity: float = 0.8
    fingerprint_bytes: int = 48 + SKETCH_BYTES
    radius: int = 90
    sketch_radius: int = 11
    fold_digits: bool = True
    part_rows: int = PART_ROWS
    block_bytes: int = BLOCK_BYTES

    def words(self, lines: pa.Array) -> Spans:
        spans = words(lines)
        if not self.fold_digits:
            return spans
        digits = spans.data - ord("0")
        digits *= (digits < 10).view(np.uint8)
        return replace(spans, data=spans.data - digits)

    def tiers(self, lengths: np.ndarray, reach: int = 1) -> np.ndarray:
        """Bin lengths into tiers such that lines more than ``reach`` tiers apart cannot meet the threshold."""
        # The margin prevents rounding errors from separating a pair that is exactly at the threshold.
        width = 1e-3 - math.log(self.similarity) if self.similarity > 0 else math.inf
        return (reach * np.log(lengths) / width).astype(np.int64)


class _LineComparison:
    def __init__(self, settings: LineSettings, lines: pa.Array):
        self._settings = settings
        spans = settings.words(lines)
        fingerprints = text_fingerprints(
            spans.hashed().counted(), settings.fingerprint_bytes
        )
        self._signs = np.unpackbits(fingerprints, axis=1).view(np.int8) * 2 - 1
        sizes = spans.ends - spans.starts + 1
        buffer = spans.data.take(concat_ranges(spans.starts, sizes), mode="clip")
        offsets = lengths_to_offsets(sizes)
        buffer[offsets[1:] - 1] = SPACE
        self._lines = [
            line[:-1].decode()
            for line in to_binary_array(buffer, offsets[spans.offsets]).to_pylist()
        ]

    def plausible(self, tile: slice) -> np.ndarray:
        signs = self._signs[tile].astype(np.float32)
        sketch = signs[:, -8 * SKETCH_BYTES :]
        within_radius = signs @ signs.T >= signs.shape[1] - 2 * self._settings.radius
        return within_radius & (
            sketch @ sketch.T >= sketch.shape[1] - 2 * self._settings.sketch_radius
        )

    def similar(self, left: int, right: int) -> bool:
        left_line = self._lines[left]
        right_line = self._lines[right]
        max_len = max(len(left_line), len(right_line))
        return within_edit_distance(
            left_line,
            right_line,
            max_len - math.ceil(round(max_len * self._settings.similarity, 6)),
        )


def _normalised_lengths(found: Spans) -> np.ndarray:
    """Return the normalised length, in characters, of each line that contains a word."""
    continuations = np.flatnonzero(found.data & 0xC0 == 0x80)
    word_idx = np.searchsorted(found.ends, continuations, side="right")
    in_word = np.append(found.starts, len(found.data))[word_idx] <= continuations
    word_lengths = (
        found.ends
        - found.starts
        - np.bincount(word_idx[in_word], minlength=len(found.starts))
    )
    lengths_with_spaces = np.diff(lengths_to_offsets(word_lengths + 1)[found.offsets])
    return lengths_with_spaces[lengths_with_spaces > 0] - 1


def _extract_line_occurrences(
    settings: LineSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per line that contains a word, with its fingerprint and its normalised text hash as ``node``."""
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        lines = pc.split_pattern(rows["text"], "\n")
        spans = settings.words(lines.flatten())
        doc_offsets = lines.offsets.to_numpy()
        terms = spans.hashed()
        (line_idx,) = np.diff(terms.offsets).nonzero()
        offsets = np.append(terms.offsets[line_idx], len(terms.hashes))
        doc_idx = offsets_to_run_ids(doc_offsets)[line_idx]
        features = replace(terms, offsets=offsets).counted()
        fingerprints = text_fingerprints(features, settings.fingerprint_bytes)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_idx),
                "line": line_idx - doc_offsets[doc_idx],
                "node": mix64(
                    span_hashes(terms.hashes, offsets[:-1], offsets[1:])
                ).view(np.int64),
                "size": pc.binary_length(lines.flatten())
                .take(line_idx)
                .cast(pa.int64()),
                "tier": settings.tiers(_normalised_lengths(spans), _MAX_TIER_DISTANCE),
                "fingerprint": to_binary_array(
                    fingerprints,
                    np.arange(len(line_idx) + 1) * settings.fingerprint_bytes,
                ),
            }
        )


def drop_duplicate_lines(
    documents: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text``, original ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and numbered from 0. They are normalised to lowercase words separated by single
    spaces, with every digit replaced by 0; normalised lines with the same 64-bit hash are treated as equal. Edit
    similarity is ``1 - Levenshtein distance / longer length`` on the normalised lines. In each connected component
    of equal or matching lines, the first line of the document with the smallest id is kept.

    Lines without words, such as blank lines, are always kept. Null text is treated as empty, and a document that
    loses all its lines is returned with empty text. Lines are not truncated. Ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(documents).selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text"
    )
    with staging(documents.sparkSession) as stage:
        removed = _find_duplicate_lines(texts, settings, stage).groupBy("doc_id")
        removed = materialize(
            removed.agg(*aliased_columns(removed="sort_array(collect_list(int(line)))"))
        )
    # Avoid a sort-merge join, which would spill another copy of the texts.
    removed = broadcast_if_small(removed, "size(removed) + 1", otherwise="shuffle_hash")
    doc_lines = texts.join(removed, "doc_id", "left").selectExpr(
        "doc_id",
        f"{_LINES_EXPR} AS lines",
        "coalesce(removed, array()) AS removed_lines",
    )
    kept_slices_expr = """zip_with(array_prepend(removed_lines, -1), array_append(removed_lines, size(lines)),
        (before, after) -> slice(lines, before + 2, after - before - 1))"""
    return doc_lines.selectExpr(
        "doc_id",
        rf"array_join(flatten({kept_slices_expr}), '\n') AS text",
        "size(lines) AS n_lines",
        "removed_lines",
    )


def _find_duplicate_lines(
    texts: DataFrame, settings: LineSettings, stage: Materializer
) -> DataFrame:
    """Return the ``doc_id`` and ``line`` of every line that is not the first in its duplicate group."""
    occurrences = stage(
        map_batches(
            texts, partial(_extract_line_occurrences, settings), _OCCURRENCES_SCHEMA
        )
    )
    locations = occurrences.select("node", "doc_id", "line")
    repeated = (
        locations.groupBy("node")
        .agg(*aliased_columns(first="min(struct(doc_id, line))", held="count(*)"))
        .filter("held > 1")
    )
    exact_duplicates = salted_join(
        locations, stage(repeated), ["node"], "struct(doc_id, line)", "inner"
    )
    exact_duplicates = stage(
        exact_duplicates.filter("struct(doc_id, line) != first").select(
            "doc_id", "line"
        )
    )
    # Only the first occurrence of each normalised line goes into the near-duplicate search.
    with_bitmap = _with_line_bitmap(occurrences, exact_duplicates, stage, "left")
    false_positives = stage(
        with_bitmap.filter(_BITMAP_MATCH_EXPR).join(
            exact_duplicates, ["doc_id", "line"], "anti"
        )
    )
    distinct_lines = with_bitmap.filter(f"NOT {_BITMAP_MATCH_EXPR}").unionByName(
        false_positives
    )
    fingerprints = distinct_lines.select("node", "size", "tier", "fingerprint")
    radii = settings.radius, settings.sketch_radius
    buckets = stage(
        find_neighbourhoods(
            fingerprints, *radii, stage, settings.part_rows, _MAX_TIER_DISTANCE
        )
    )
    node_locations = stage(
        distinct_lines.select("node", "doc_id", "line").join(buckets, "node", "semi")
    )

    def join_line_text(tiles: DataFrame) -> DataFrame:
        candidate_lines = stage(tiles.join(node_locations, "node"))
        candidate_docs = _with_line_bitmap(texts, candidate_lines, stage, "inner")
        lines = candidate_docs.selectExpr(
            "doc_id", "bits", f"posexplode_outer({_LINES_EXPR}) AS (line, text)"
        )
        return candidate_lines.join(
            lines.filter(_BITMAP_MATCH_EXPR).drop("bits"), ["doc_id", "line"]
        )

    groups = find_groups_in_buckets(
        buckets,
        join_line_text,
        partial(_LineComparison, settings),
        stage,
        settings.block_bytes,
    )
    members = stage(
        groups.union(groups.select("root", "root").distinct()).join(
            node_locations, "node"
        )
    )
    first_lines = members.groupBy("root").agg(
        *aliased_columns(first="min(struct(doc_id, line))")
    )
    near_duplicates = salted_join(
        members, first_lines, ["root"], "node", "inner"
    ).filter("struct(doc_id, line) != first")
    return exact_duplicates.union(near_duplicates.select("doc_id", "line"))


def _with_line_bitmap(
    df: DataFrame, line_keys: DataFrame, stage: Materializer, how: str
) -> DataFrame:
    """Join the ``bits`` column that ``_BITMAP_MATCH_EXPR`` uses to test whether a line may be in ``line_keys``.

    The test has a few false positives but no false negatives. The bitmap is bounded in size and broadcast, so
    only matching rows are shuffled for the exact join. An inner join drops most documents with no line in
    ``line_keys``.
    """
    word_expr = f"pmod(xxhash64(doc_id), {BITMAP_WORDS})"
    bitmap = stage(
        line_keys.groupBy(*aliased_columns(word=word_expr)).agg(
            *aliased_columns(bits=f"bit_or({_LINE_BIT_EXPR})")
        )
    )
    return (
        df.select("*", *aliased_columns(word=word_expr))
        .join(bitmap.hint("broadcast"), "word", how)
        .drop("word")
    )
