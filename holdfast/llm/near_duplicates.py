"""Detect near-duplicate documents using ProbMinHash LSH banding and exact verification."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.llm import probminhash
from holdfast.llm.arrays import to_binary_array, span_hashes
from holdfast.llm.buckets import BLOCK_BYTES, find_similar_groups
from holdfast.llm.corpus import (
    TEXT_EXPR,
    broadcast_if_small,
    deduplicate_by_id,
    map_text_column,
    exclude_ids,
)
from holdfast.llm.terms import Terms, words
from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import materialize, staging

# Rounding tolerances for the single-precision upper bound and the double-precision similarity.
_BOUND_SLACK, _SIMILARITY_SLACK = 1e-3, 1e-9
_BAND_BYTES = 8


@dataclass(frozen=True)
class NearDuplicateSettings:
    """With the default bands, the false negative rate is 1 in 17,000 at the default threshold and 1 in
    4 million at a similarity of 0.85. ``block_bytes`` limits how much text is compared at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 6
    block_bytes: int = BLOCK_BYTES

    def shingles(self, texts: pa.Array) -> Terms:
        return words(texts).hashed().shingles(self.shingle_words).counted()


class _ShingleComparison:
    def __init__(self, settings: NearDuplicateSettings, texts: pa.Array):
        self._shingles = settings.shingles(texts)
        self._threshold = settings.threshold

    def plausible(self, tile: slice) -> np.ndarray:
        return (
            probminhash.similarity_upper_bounds(self._shingles, tile)
            >= self._threshold - _BOUND_SLACK
        )

    def similar(self, left: int, right: int) -> bool:
        return (
            probminhash.probability_jaccard(self._shingles, left, right)
            >= self._threshold - _SIMILARITY_SLACK
        )


def _band_hashes(settings: NearDuplicateSettings, texts: pa.Array) -> pa.Array:
    """Compute one 64-bit hash per band for each text. A text without words gets an empty signature."""
    shingles = settings.shingles(texts)
    has_words = np.diff(shingles.offsets) > 0
    registers = probminhash.compute_signatures(
        shingles, settings.bands * settings.rows_per_band
    )[has_words].ravel()
    starts = np.arange(0, len(registers), settings.rows_per_band)
    hashes = span_hashes(registers, starts, starts + settings.rows_per_band)
    return to_binary_array(hashes, np.append(0, has_words.cumsum() * settings.bands))


def near_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each ``doc_id`` with the ``class_id`` of its near-duplicate group and a ``kept`` flag.

    Two documents match if the probability Jaccard similarity of their frequency-weighted word shingles meets
    the threshold. Case and punctuation are ignored. A class is a connected component of matching documents;
    its id is its smallest ``doc_id``, and that document is kept.

    A text shorter than the shingle size forms a single shingle. A text without words matches only identical
    texts, and null text is treated as empty. Texts are not truncated. Ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    return _build_duplicate_classes(deduplicate_by_id(documents), settings)


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the documents kept by ``near_duplicate_classes``, with all their columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents, _build_duplicate_classes(documents, settings).filter("NOT kept")
    )


def _build_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.selectExpr("bigint(doc_id) AS node", f"{TEXT_EXPR} AS text")
    signature = map_text_column(spark, partial(_band_hashes, settings), "binary").alias(
        "signature"
    )
    metadata_cols = aliased_columns(
        digest="unhex(sha2(text, 256))", size="octet_length(text)"
    )
    with staging(spark) as stage:
        signatures = stage(texts.select("node", signature, *metadata_cols))
        # Only the first of each group of exact duplicates goes into the near-duplicate search.
        exact_groups = (
            signatures.groupBy("digest")
            .agg(*aliased_columns(first="min(node)", copies="count(*)"))
            .filter("copies > 1")
        )
        exact_duplicates = salted_join(
            signatures.select("digest", "node"),
            exact_groups,
            ["digest"],
            "node",
            "inner",
        )
        exact_duplicates = broadcast_if_small(
            stage(exact_duplicates.filter("node != first").select("node", "first")), "2"
        )
        distinct_docs = (
            signatures.filter("length(signature) > 0")
            .join(exact_duplicates, "node", "anti")
            .drop("digest")
        )
        groups = find_similar_groups(
            distinct_docs,
            _BAND_BYTES,
            lambda tiles: texts.join(broadcast_if_small(tiles, "3"), "node"),
            partial(_ShingleComparison, settings),
            stage,
            settings.block_bytes,
        )
        members = signatures.join(exact_duplicates, "node", "left").selectExpr(
            "node AS doc_id", "coalesce(first, node) AS node"
        )
        classes = salted_join(members, groups, ["node"], "doc_id").selectExpr(
            "doc_id", "nvl(root, node) AS class_id"
        )
        return materialize(classes).selectExpr("*", "doc_id = class_id AS kept")
