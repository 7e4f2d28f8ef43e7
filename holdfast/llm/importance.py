"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from holdfast.llm.arrays import chunk_texts, offsets_to_run_ids
from holdfast.llm.corpus import (
    TEXT_EXPR,
    deduplicate_by_id,
    map_batches,
    map_text_column,
)
from holdfast.llm.terms import split_on_whitespace
from holdfast.operators.ordering import with_row_number
from holdfast.session import map_concurrently
from holdfast.settings import SEED
from holdfast.sources.scratch import materialize


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of up to ``longest`` words, including punctuation, hashed into a fixed number of ``buckets``.

    ``smoothing`` is the pseudocount added to each bucket.
    """

    longest: int = 2
    buckets: int = 1 << 16
    smoothing: float = 1.0

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket indices and per-text offsets for each n-gram length."""
        unigrams = split_on_whitespace(texts).hashed()
        for ngrams in (unigrams, *map(unigrams.shingles, range(2, self.longest + 1))):
            yield ((ngrams.hashes >> 32) * self.buckets >> 32).view(
                np.int64
            ), ngrams.offsets


def bucket_counts(documents: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Count n-grams per bucket over all untruncated texts. Each task emits at most one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_texts(batch["text"])
        ):
            for buckets, _ in features.of(texts):
                counts += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "held": counts[counts > 0]}
        )

    partial_counts = map_batches(
        documents.selectExpr(f"{TEXT_EXPR} AS text"),
        count_partition,
        "bucket long, held long",
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("held").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), features.buckets)


def log_probability_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is smoothed towards the raw model, so buckets unseen in the target are not favoured.
    """
    raw_probs = (raw_counts + smoothing) / (raw_counts + smoothing).sum()
    smoothed_target = target_counts + smoothing * len(raw_probs) * raw_probs
    return np.log(smoothed_target / smoothed_target.sum() / raw_probs)


def importance_weights(
    raw: DataFrame, target: DataFrame, features: NgramFeatures = NgramFeatures()
) -> DataFrame:
    """Add ``log_weight`` to the raw documents: the log-likelihood ratio of the target and raw n-gram models.

    Both models are fitted on all rows of their inputs. Null or empty text gets a log weight of 0, as does every
    text if the target is empty. An existing ``log_weight`` column is replaced.
    """
    spark = raw.sparkSession
    counts = map_concurrently(
        spark, lambda documents: bucket_counts(documents, features), (target, raw)
    )
    log_ratios = spark.sparkContext.broadcast(
        log_probability_ratios(*counts, features.smoothing)
    )

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = np.zeros(len(texts))
        for buckets, offsets in features.of(texts):
            weights += np.bincount(
                offsets_to_run_ids(offsets), log_ratios.value[buckets], len(texts)
            )
        return pa.array(weights)

    return raw.withColumn(
        "log_weight", map_text_column(spark, compute_log_weights, "double")
    )


def resample(
    raw: DataFrame,
    target: DataFrame,
    fraction: float,
    features: NgramFeatures = NgramFeatures(),
    seed: int = SEED,
) -> DataFrame:
    """Return each ``doc_id`` with its ``log_weight``, Gumbel-perturbed ``key``, ``rank`` and ``selected`` flag.

    The top ``fraction`` of documents by key, rounded to a whole number of rows, is a weighted sample without
    replacement (Gumbel top-k). The noise depends only on the id and the seed, and ties are broken by id.
    Texts are handled as in ``importance_weights`` and ids as in ``deduplicate_by_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must lie between 0 and 1.")
    weights = materialize(
        importance_weights(deduplicate_by_id(raw), target, features).select(
            "doc_id", "log_weight"
        )
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(doc_id, {seed}L), 12) + 0.5D) / {1 << 52}"
    )
    keyed = weights.selectExpr("*", f"log_weight - ln(-ln({uniform_expr})) AS key")
    ranked = with_row_number(keyed, [], [desc("key"), col("doc_id")], "rank")
    return ranked.selectExpr(
        "*", f"rank <= {math.floor(fraction * weights.count() + 0.5)} AS selected"
    )
