"""Score text toxicity with a support vector machine over a subsequence string kernel.

The kernel of two sentences is the cubed subsequence kernel summed over all their word pairs. With
Nyström landmarks, a sentence's margin reduces to a sum of per-word contributions, which a worker computes once
per distinct word. A text is scored by its most toxic sentences, regardless of their position.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from holdfast.llm.arrays import WordCache, offsets_to_run_ids, concat_ranges
from holdfast.llm.corpus import map_text_column
from holdfast.llm.sentences import split_sentences
from holdfast.llm.string_kernel import LandmarkIndex

THRESHOLD = 0.7
_SCORING_CHUNK_BYTES = 2 << 20


def sharpen_kernel(kernel: np.ndarray) -> np.ndarray:
    """Cube the kernel so that weak similarities from many benign words do not add up to a toxic score."""
    return kernel * kernel * kernel


@dataclass(frozen=True)
class SentenceClassifier:
    """Sentence-level SVM whose margin is ``intercept`` plus the weighted sum of kernels with the landmark words."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def worst_margins(self, texts: pa.Array, fractions: Sequence[float]) -> np.ndarray:
        """For each text and fraction, average the highest sentence margin and that top fraction of the rest.

        Margins are capped at 1, the toxic class's margin boundary. Texts with no sentences get NaN.
        """
        sentences = split_sentences(texts)
        word_margins = _word_margins(self)(sentences.vocabulary).to_numpy()
        margins = np.minimum(
            np.add.reduceat(word_margins[sentences.members], sentences.offsets[:-1])
            + self.intercept,
            1,
        )
        text_ids = offsets_to_run_ids(sentences.text_offsets)
        counts = np.diff(sentences.text_offsets)
        margins = margins[np.lexsort([-margins, text_ids])]
        ranks = concat_ranges(0, counts)
        means = np.full((len(texts), len(fractions)), np.nan)
        for column, fraction in enumerate(fractions):
            top_k = 1 + fraction * (counts[text_ids] - 1)
            weighted_margins = margins * np.clip(top_k - ranks, 0, 1) / top_k
            means[counts > 0, column] = np.bincount(
                text_ids, weighted_margins, len(texts)
            )[counts > 0]
        return means


@lru_cache(maxsize=1)
def _word_margins(classifier: SentenceClassifier) -> WordCache:
    landmarks = LandmarkIndex(classifier.landmarks)
    weights = np.array(classifier.weights)

    def compute_margins(words: Sequence[str]) -> np.ndarray:
        return np.concatenate(
            [sharpen_kernel(kernel) @ weights for kernel in landmarks.kernels(words)]
        )

    return WordCache(compute_margins, pa.float64())


@dataclass(frozen=True)
class ToxicityModel:
    """Models a text's log-odds as ``slope`` times the mean margin of its top ``share`` of sentences, plus ``shift``."""

    machine: SentenceClassifier
    share: float
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> pa.Array:
        log_odds = (
            self.slope * self.machine.worst_margins(texts, [self.share])[:, 0]
            + self.shift
        )
        return pa.array(np.nan_to_num((1 + np.tanh(log_odds / 2)) / 2))


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    return map_text_column(
        documents.sparkSession, model.scores, "double", _SCORING_CHUNK_BYTES
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, based only on each document's full ``text``.

    A text that is null or has no words scores 0. Rows are scored independently without a shuffle, so null or
    duplicate ids have no effect and an empty DataFrame stays empty. An existing column of the same name is replaced.
    """
    return documents.withColumn(column, _score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that ``with_toxicity`` scores below the threshold, leaving the schema unchanged."""
    return documents.filter(_score(documents, model) < threshold)
