"""Detect benchmark items in documents using SimHash over item-sized sliding windows.

For each distinct item length, every window of that many shingles gets a SimHash fingerprint; a shorter text is
a single window. Multi-index hashing finds all items of that length within a Hamming radius, and these candidates
are verified by exact weighted Jaccard similarity. Windows that cannot pass verification are pruned before
fingerprinting. This does not affect results: a window's similarity to any item is bounded by the fraction of its
shingle weight that occurs in the benchmark.
"""

import math
import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.functions.sql import aliased_columns
from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, chunk_runs
from holdfast.llm.corpus import (
    TEXT_EXPR,
    map_batches,
    map_text_column,
    unique_column_name,
)
from holdfast.llm.shingle_join import find_candidate_pairs
from holdfast.llm.simhash import window_fingerprints, find_pairs_within_radius
from holdfast.llm.terms import Terms, words
from holdfast.sources.scratch import materialize, staging

_SEARCH_CHUNK_BYTES = 2 << 20
# Estimated overhead per benchmark item, excluding its text.
_ITEM_BYTES = 100
_DIGEST_EXPR = f"unhex(sha2({TEXT_EXPR}, 256))"
_SHINGLES_PER_BATCH = 1 << 16
_FILTER_SLOTS_PER_SHINGLE = 16
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "distance": pa.int32(),
            "start_word": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class ContaminationSettings:
    """Matching settings. The default ``radius`` gives 99.9% recall at the default threshold, and 100% for exact copies.

    Shorter shingles and a lower threshold also catch reworded items. ``shard_bytes`` limits the benchmark text
    per index: a larger benchmark is joined to the documents instead of being broadcast, with the same result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 19
    shard_bytes: int = 8 << 20

    def shingles(self, texts: pa.Array) -> Terms:
        return words(texts).hashed().shingles(self.shingle_words)


def weighted_jaccard(
    left: Terms, left_span: slice, right: Terms, right_span: slice
) -> float:
    """Compute the weighted Jaccard similarity of two shingle spans: intersection weight over union weight."""
    left_counts, right_counts = (
        Counter(
            zip(terms.hashes[span].tolist(), terms.weights[span].tolist(), strict=True)
        )
        for terms, span in ((left, left_span), (right, right_span))
    )
    intersection = sum(
        weight * count for (_, weight), count in (left_counts & right_counts).items()
    )
    return float(
        intersection
        / (
            left.weights[left_span].sum()
            + right.weights[right_span].sum()
            - intersection
        )
    )


def _fingerprints(shingles: Terms, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint each window, reading only the shingles covered. ``starts`` and ``ends`` must be ascending."""
    lengths, fingerprints = ends - starts, []
    new_shingle_counts = np.minimum(np.diff(ends, prepend=0), lengths)
    for chunk in chunk_runs(
        lengths_to_offsets(new_shingle_counts), _SHINGLES_PER_BATCH
    ):
        chunk_counts = np.append(lengths[chunk.start], new_shingle_counts[chunk][1:])
        covered = concat_ranges(ends[chunk] - chunk_counts, chunk_counts)
        local_ends = chunk_counts.cumsum()
        hashes = shingles.hashes[covered]
        weights = shingles.weights[covered]
        fingerprints.append(
            window_fingerprints(
                hashes, weights, local_ends - lengths[chunk], local_ends
            )
        )
    return np.concatenate(fingerprints)


class _ShingleIndex:
    """Index for one shingle width: item fingerprints grouped by length, plus a shingle membership filter."""

    def __init__(
        self, settings: ContaminationSettings, item_ids: Sequence[int], shingles: Terms
    ):
        self._settings = settings
        self._item_ids = item_ids
        self._shingles = shingles
        self._filter = np.zeros(
            1 << (_FILTER_SLOTS_PER_SHINGLE * len(self._shingles.hashes)).bit_length(),
            bool,
        )
        self._filter[self._slots(self._shingles)] = True
        lengths = np.diff(self._shingles.offsets)
        self._by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            (item_indices,) = (lengths == length).nonzero()
            starts = self._shingles.offsets[item_indices]
            self._by_length[length] = item_indices, _fingerprints(
                self._shingles, starts, starts + length
            )

    def matches(self, shingles: Terms) -> list[list[tuple]]:
        """Return the matching items per text, each with its most similar window. Ties go to the earliest window."""
        best_matches = [{} for _ in shingles.offsets[1:]]
        for window, item_idx, distance in self._candidates(shingles):
            text_idx = np.searchsorted(shingles.offsets, window.start, side="right") - 1
            best_similarity = (
                best_matches[text_idx][item_idx][1]
                if item_idx in best_matches[text_idx]
                else -1
            )
            if best_similarity == 1:
                continue
            similarity = weighted_jaccard(
                shingles, window, self._shingles, self._shingles.of(item_idx)
            )
            if similarity >= self._settings.threshold and similarity > best_similarity:
                best_matches[text_idx][item_idx] = (
                    self._item_ids[item_idx],
                    similarity,
                    distance,
                    window.start - shingles.offsets[text_idx],
                )
        return [list(text_matches.values()) for text_matches in best_matches]

    def _slots(self, shingles: Terms) -> np.ndarray:
        return shingles.hashes.view(np.int64) & len(self._filter) - 1

    def _candidates(self, shingles: Terms) -> Iterator[tuple[slice, int, int]]:
        """Yield (window, item index, Hamming distance) for each item within the radius of a candidate window."""
        for length, starts, ends, fingerprints in self._windows(shingles):
            item_indices, item_fingerprints = self._by_length[length]
            pairs = find_pairs_within_radius(
                fingerprints, item_fingerprints, self._settings.radius
            )
            for window_pos, item_pos in zip(*pairs, strict=True):
                distance = int(
                    fingerprints[window_pos] ^ item_fingerprints[item_pos]
                ).bit_count()
                yield slice(starts[window_pos], ends[window_pos]), item_indices[
                    item_pos
                ], distance

    def _windows(
        self, shingles: Terms
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (item length, starts, ends, fingerprints) for the windows that could pass verification."""
        # A window's scores have a non-negative sum exactly when enough of its weight passes the filter.
        scores = shingles.weights * (
            self._filter.take(self._slots(shingles)) - self._settings.threshold + 1e-6
        )
        prefix_sums = np.append(0, scores.cumsum())
        min_length = min(self._by_length)
        (candidate_starts,) = (
            np.maximum.accumulate(prefix_sums[::-1])[::-1][min_length:]
            >= prefix_sums[:-min_length]
        ).nonzero()
        remaining = (
            shingles.offsets[
                np.searchsorted(shingles.offsets, candidate_starts, side="right")
            ]
            - candidate_starts
        )
        for length in self._by_length:
            starts = candidate_starts[remaining >= length]
            starts = starts[prefix_sums[starts + length] >= prefix_sums[starts]]
            if len(starts):
                yield length, starts, starts + length, _fingerprints(
                    shingles, starts, starts + length
                )

        starts = shingles.offsets[:-1]
        ends = shingles.offsets[1:]
        is_short_candidate = (
            (ends > starts)
            & (ends - starts < max(self._by_length))
            & (prefix_sums[ends] >= prefix_sums[starts])
        )
        if is_short_candidate.any():
            starts = starts[is_short_candidate]
            ends = ends[is_short_candidate]
            fingerprints = _fingerprints(shingles, starts, ends)
            for length in self._by_length:
                if (is_shorter := ends - starts < length).any():
                    yield length, starts[is_shorter], ends[is_shorter], fingerprints[
                        is_shorter
                    ]


class BenchmarkIndex:
    """Benchmark items indexed by shingle width. An item shorter than a shingle becomes one shingle of its own width."""

    def __init__(self, settings: ContaminationSettings, items: Sequence[Row]):
        texts = pa.array([item.text for item in items], pa.string())
        self._by_width = {}
        widths = np.minimum(np.diff(words(texts).offsets), settings.shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            (item_indices,) = (widths == width).nonzero()
            shingles = settings.shingles(texts.take(item_indices))
            self._by_width[width] = _ShingleIndex(
                settings, [items[i].item_id for i in item_indices], shingles
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matches for each text across all shingle widths."""
        terms = words(texts).hashed()
        results = [
            index.matches(terms.shingles(width))
            for width, index in self._by_width.items()
        ]
        return pa.array(
            [
                [match for result in results for match in result[i]]
                for i in range(len(texts))
            ],
            _MATCHES_TYPE,
        )


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    output_column: str = "matches",
) -> DataFrame:
    """Add a column listing the benchmark items found in each document, in ascending order of ``item_id``.

    Each match has the ``similarity``, Hamming ``distance`` and zero-based ``start_word`` of the item's best
    window, with ties going to the earliest. Shingles are weighted by letter count, so those made of short
    function words contribute less. Case and punctuation are ignored.

    A text or item that is null or has no words never matches. A text shorter than an item is compared as a whole,
    and an item shorter than a shingle matches wherever its words appear consecutively. Each row's full text is
    searched independently, so null or duplicate ids have no effect, and empty input gives empty output. Documents are
    shuffled only if the benchmark is too large to broadcast. Duplicate items produce duplicate matches. If
    ``output_column`` already exists, it is replaced.
    """
    spark = documents.sparkSession
    matches_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    items = benchmark.selectExpr("bigint(item_id) AS item_id", f"{TEXT_EXPR} AS text")
    estimated_bytes = items.selectExpr(
        f"coalesce(sum(length(text) + {_ITEM_BYTES}), 0)"
    ).first()[0]
    if estimated_bytes <= settings.shard_bytes:
        index_rows = map_batches(
            items.repartition(1),
            partial(_build_pickled_index, settings),
            "pickled binary",
        ).collect()
        index = spark.sparkContext.broadcast(
            pickle.loads(index_rows[0].pickled)
            if index_rows
            else BenchmarkIndex(settings, [])
        )
        matches_col = map_text_column(
            spark,
            lambda texts: index.value.matches(texts),
            matches_type,
            _SEARCH_CHUNK_BYTES,
        )
        return documents.withColumn(output_column, sort_array(matches_col))

    base_docs = documents.withColumn(output_column, array().cast(matches_type))
    digest_col = unique_column_name(base_docs, "digest")
    matches_col = unique_column_name(base_docs, "found")
    texts = documents.selectExpr(f"{_DIGEST_EXPR} AS digest", f"{TEXT_EXPR} AS text")
    matches_by_digest = _find_matches_by_join(
        texts, items, settings, math.ceil(estimated_bytes / settings.shard_bytes)
    ).toDF(digest_col, matches_col)
    joined = base_docs.join(
        matches_by_digest, expr(f"{_DIGEST_EXPR} = {digest_col}"), "left"
    )
    return joined.withColumn(
        output_column, sort_array(coalesce(matches_col, output_column))
    ).drop(digest_col, matches_col)


def _build_pickled_index(
    settings: ContaminationSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = [Row(**item) for batch in batches for item in batch.to_pylist()]
    yield pa.record_batch({"pickled": [pickle.dumps(BenchmarkIndex(settings, items))]})


def _find_matches_by_join(
    texts: DataFrame, items: DataFrame, settings: ContaminationSettings, num_shards: int
) -> DataFrame:
    """Return the matches per ``digest``, comparing each text only with its candidate items, one shard at a time."""
    schema = f"digest binary, found {from_arrow_type(_MATCHES_TYPE).simpleString()}"
    with staging(texts.sparkSession) as stage:
        keyed_items = stage(items.withColumn("item", monotonically_increasing_id()))
        pairs = find_candidate_pairs(
            texts, keyed_items, settings.shingle_words, settings.threshold, stage
        )
        candidates = pairs.join(keyed_items, "item").groupBy(
            "digest", *aliased_columns(shard=f"pmod(xxhash64(item), {num_shards})")
        )
        candidates = candidates.agg(
            *aliased_columns(items="collect_list(struct(item_id, text))")
        )
        matches = map_batches(
            texts.distinct().join(candidates, "digest"),
            partial(_verify_candidates, settings),
            schema,
        )
        return materialize(
            matches.groupBy("digest").agg(
                *aliased_columns(found="flatten(collect_list(found))")
            )
        )


def _verify_candidates(
    settings: ContaminationSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexes = (
            BenchmarkIndex(settings, [Row(**item) for item in items.as_py()])
            for items in batch["items"]
        )
        matches = [
            index.matches(batch["text"][i : i + 1]) for i, index in enumerate(indexes)
        ]
        yield pa.record_batch(
            {"digest": batch["digest"], "found": pa.concat_arrays(matches)}
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop documents for which ``with_benchmark_matches`` finds a match, preserving the input schema."""
    matches_col = unique_column_name(documents, "matches")
    return (
        with_benchmark_matches(documents, benchmark, settings, matches_col)
        .where(size(matches_col) == 0)
        .drop(matches_col)
    )
