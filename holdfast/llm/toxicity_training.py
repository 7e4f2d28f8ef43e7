"""Train the toxicity model on labelled sentences, or on sentences weakly labelled from document labels.

Most sentences in a toxic document are harmless. Its *cues* are the few character n-grams that best separate
toxic documents from clean ones. Sentences in toxic documents that contain a cue are labelled toxic, and all
sentences in clean documents are labelled clean. The kernel landmarks are the words containing a cue, plus the
most similar clean words. MLlib's LinearSVC is then trained on the Nystroem features of the sentences. Finally,
the labels are used to select the fraction of toxic sentences that makes a document toxic (possibly a single
sentence) and to calibrate the score.
"""

import random
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    desc,
    exists,
    lit,
    xxhash64,
)

from holdfast.functions.sql import aliased_columns, with_columns
from holdfast.llm import terms
from holdfast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    chunk_runs,
)
from holdfast.llm.corpus import map_text_column
from holdfast.llm.sentences import split_sentences
from holdfast.llm.string_kernel import LandmarkIndex
from holdfast.llm.toxicity import SentenceClassifier, ToxicityModel, sharpen_kernel
from holdfast.models.split import class_weight_expr
from holdfast.session import run_concurrently, get_shuffle_partitions
from holdfast.settings import SEED
from holdfast.sources.scratch import Materializer, staging
from holdfast.sources.tables import create_small_dataframe, union

NOTHING_TOXIC = ToxicityModel(
    SentenceClassifier((), (), -1.0), share=0.0, slope=5.0, shift=0.0
)

_CUE_LENGTH = 5
# Additive smoothing: a pseudo-count of clean occurrences that keeps rare cues from scoring highly.
_DOUBT = 3
# Each toxic text selects its top cue, plus runners-up that score highly enough and whose
# error (1 - evidence) is within a fixed multiple of the top cue's.
_CUES_PER_TEXT = 3
_STRONG_EVIDENCE = 2 / 3
_TIMES_THE_DOUBT = 8
_SKETCH_WORDS, _SKETCH_SHINGLES = 3, 32
_CANDIDATE_SHARES = (0.0, 0.04, 0.12)
_MIN_EIGENVALUE = 1e-6
_WORDS_PER_BATCH = 1 << 13
_FITTING_TASKS = 2

Example = tuple[list[str], float]


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Hyperparameters and limits that bound training regardless of corpus size.

    Per class, at most ``max_documents`` labelled rows are sampled by a seeded hash, and at most ``max_sentences``
    sentences are drawn from them. ``toxic_landmarks`` and ``clean_landmarks`` cap the number of landmarks.
    ``cost`` is the SVM penalty parameter C.
    """

    max_documents: int = 2000
    max_sentences: int = 3000
    toxic_landmarks: int = 384
    clean_landmarks: int = 128
    cost: float = 3.0
    max_iterations: int = 60
    seed: int = SEED


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train on the texts (sentences or whole documents) whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels, null ids and texts without words are ignored, and an id with both labels is treated as toxic.
    Unless both classes remain, the model flags nothing as toxic. Duplicates and near-duplicates are removed;
    otherwise every word in a heavily duplicated text would be learned as toxic. Other columns are ignored.
    """
    spark = documents.sparkSession
    sentences_col = map_text_column(
        spark, lambda texts: split_sentences(texts).nested(), "array<array<string>>"
    )
    with staging(spark) as stage:
        sketch_col = map_text_column(spark, _bottom_k_shingles, "array<long>")
        sample = stage(
            _sample_labelled_texts(documents, labels, settings).withColumns(
                {"sentences": sentences_col, "sketch": sketch_col}
            )
        )
        texts = sample.join(
            broadcast(stage(_deduplicate_sample(sample))), ["text_id", "toxic"], "semi"
        )
        text_words = texts.selectExpr(
            "text_id", "toxic", "explode(array_distinct(flatten(sentences))) AS word"
        )
        word_counts = stage(
            text_words.groupBy("word").agg(
                *aliased_columns(in_toxic="sum(toxic)", in_all="count(*)")
            )
        )
        toxic_words = _words_with_cues(
            text_words, word_counts, settings.toxic_landmarks, stage
        )
        hard_negatives = (
            _find_clean_lookalikes(
                word_counts, LandmarkIndex(toxic_words), settings.max_sentences
            )
            if toxic_words
            else []
        )
        if not hard_negatives:
            return NOTHING_TOXIC
        examples = _build_training_examples(
            texts, toxic_words, hard_negatives, settings
        )
        landmarks = LandmarkIndex(
            toxic_words + hard_negatives[: settings.clean_landmarks]
        )
        return _calibrate_model(
            _fit_sentence_classifier(spark, examples, landmarks, settings, stage), texts
        )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, settings: ToxicityTrainingSettings
) -> DataFrame:
    valid_labels = labels.selectExpr(
        "doc_id", "try_cast(toxic AS double) AS toxic"
    ).filter("toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_columns(toxic="int(max(toxic))")
    )
    matched_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    shuffled = matched_labels.orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id")
    sampled_labels = union(
        shuffled.filter(f"toxic = {label}").limit(settings.max_documents)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    distinct_texts = texts.selectExpr(
        "xxhash64(text) AS text_id", "toxic", "text"
    ).distinct()
    return distinct_texts.repartition(
        get_shuffle_partitions(documents.sparkSession), "text_id"
    )


def _bottom_k_shingles(texts: pa.Array) -> pa.Array:
    shingles = terms.words(texts).hashed().shingles(_SKETCH_WORDS).counted()
    counts = np.minimum(np.diff(shingles.offsets), _SKETCH_SHINGLES)
    return to_list_array(
        shingles.hashes[concat_ranges(shingles.offsets[:-1], counts)].view(np.int64),
        lengths_to_offsets(counts),
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates: keep texts that have the lowest id in their class for most of their sketch's shingles."""
    shingles = sample.selectExpr("text_id", "toxic", "explode(sketch) AS shingle")
    flagged = shingles.selectExpr(
        "*", "text_id = min(text_id) OVER (PARTITION BY toxic, shingle) AS is_first"
    )
    return (
        flagged.groupBy("text_id", "toxic")
        .agg(*aliased_columns(own="avg(int(is_first))"))
        .filter("own > 0.5")
    )


def _words_with_cues(
    text_words: DataFrame, word_counts: DataFrame, max_words: int, stage: Materializer
) -> list[str]:
    """Return majority-toxic words containing a cue selected by a toxic text, by descending toxic document frequency."""
    padded_word = "concat('^', word, '$')"
    positions_expr = (
        f"sequence(1, greatest(length({padded_word}) + 1 - {_CUE_LENGTH}, 1))"
    )
    cues_expr = f"array_union(array({padded_word}), transform({positions_expr}, at -> substr({padded_word}, at, {_CUE_LENGTH})))"
    word_cues = word_counts.selectExpr("*", f"explode({cues_expr}) AS cue")
    cue_scores = word_cues.groupBy("cue").agg(
        *aliased_columns(evidence=f"sum(in_toxic) / (sum(in_all) + {_DOUBT})")
    )
    cues_by_word = (
        word_cues.filter("2 * in_toxic > in_all")
        .join(cue_scores, "cue")
        .groupBy("word", "in_toxic")
    )
    candidates = stage(
        cues_by_word.agg(*aliased_columns(best="max(struct(evidence, cue))"))
    )
    candidates_by_text = (
        text_words.filter("toxic = 1").join(candidates, "word").groupBy("text_id")
    )
    top_cues = candidates_by_text.agg(
        *aliased_columns(
            top=f"slice(sort_array(collect_set(best), false), 1, {_CUES_PER_TEXT})"
        )
    )
    threshold_expr = (
        f"greatest({_STRONG_EVIDENCE}D, 1 - {_TIMES_THE_DOUBT} * (1 - top[0].evidence))"
    )
    selected_cues = top_cues.selectExpr(
        f"inline(filter(top, it -> it.evidence >= least(top[0].evidence, {threshold_expr})))"
    )
    matched = candidates.selectExpr(
        "word", "in_toxic", f"explode({cues_expr}) AS cue"
    ).join(selected_cues, "cue", "semi")
    return [
        row.word
        for row in matched.drop("cue")
        .distinct()
        .orderBy(desc("in_toxic"), "word")
        .take(max_words)
    ]


def _find_clean_lookalikes(
    word_counts: DataFrame, toxic_index: LandmarkIndex, max_words: int
) -> list[str]:
    """Mine hard negatives: words that are not majority-toxic but are most similar to the toxic words."""

    @arrow_udf("double")
    def compute_similarity(words: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    sharpen_kernel(batch).sum(axis=1)
                    for batch in toxic_index.kernels(words.to_pylist())
                ]
            )
        )

    clean_words = word_counts.filter("2 * in_toxic <= in_all")
    scored = clean_words.withColumn("likeness", F.round(compute_similarity("word"), 9))
    return [
        row.word for row in scored.orderBy(desc("likeness"), "word").take(max_words)
    ]


def _build_training_examples(
    texts: DataFrame,
    toxic_words: Sequence[str],
    hard_negatives: Sequence[str],
    settings: ToxicityTrainingSettings,
) -> list[Example]:
    """Sample sentences per class, adding a misspelled copy of each toxic one and hard negatives as one-word sentences."""

    def sample_sentences(df: DataFrame) -> list[list[str]]:
        shuffled = (
            df.select("words").distinct().orderBy(xxhash64("words", lit(settings.seed)))
        )
        return [row.words for row in shuffled.take(settings.max_sentences)]

    sentences = texts.selectExpr(
        "toxic", "explode(transform(sentences, words -> sort_array(words))) AS words"
    )
    toxic, clean = run_concurrently(
        texts.sparkSession,
        lambda: sample_sentences(
            sentences.filter("toxic = 1").filter(
                exists("words", lambda word: word.isin(toxic_words))
            )
        ),
        lambda: sample_sentences(sentences.filter("toxic = 0"))
        + [[word] for word in hard_negatives],
    )
    rng = random.Random(settings.seed)
    toxic_word_set = set(toxic_words)
    augmented = [
        [
            _insert_random_letter(word, rng) if word in toxic_word_set else word
            for word in words
        ]
        for words in toxic
    ]
    return [(words, 1.0) for words in toxic + augmented] + [
        (words, 0.0) for words in clean
    ]


def _insert_random_letter(word: str, rng: random.Random) -> str:
    position = rng.randrange(len(word)) + 1
    return (
        word[:position]
        + rng.choice([word[position - 1], rng.choice(string.ascii_lowercase)])
        + word[position:]
    )


def _fit_sentence_classifier(
    spark: SparkSession,
    examples: list[Example],
    landmarks: LandmarkIndex,
    settings: ToxicityTrainingSettings,
    stage: Materializer,
) -> SentenceClassifier:
    eigenvalues, eigenvectors = np.linalg.eigh(
        sharpen_kernel(landmarks.kernel(landmarks.words))
    )
    component_mask = eigenvalues > _MIN_EIGENVALUE
    whitening = eigenvectors[:, component_mask] / np.sqrt(eigenvalues[component_mask])

    @arrow_udf("array<double>")
    def compute_nystroem_features(sentences: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(sentences.value_lengths().to_numpy())
        features = []
        for batch in chunk_runs(offsets, _WORDS_PER_BATCH):
            kernel = sharpen_kernel(
                landmarks.kernel(sentences[batch].flatten().to_pylist())
            )
            features.append(
                np.add.reduceat(kernel, offsets[batch] - offsets[batch.start])
                @ whitening
            )
        return to_list_array(
            np.concatenate(features).ravel(),
            np.arange(len(offsets)) * whitening.shape[1],
        )

    examples_df = create_small_dataframe(
        spark, examples, "words array<string>, label double"
    ).coalesce(_FITTING_TASKS)
    features_df = stage(
        examples_df.select(
            "label", compute_nystroem_features("words").alias("features")
        )
    ).coalesce(_FITTING_TASKS)
    reg_param = 1 / (settings.cost * len(examples))
    svm = LinearSVC(
        regParam=reg_param, maxIter=settings.max_iterations, standardization=False
    )
    model = svm.fit(features_df.withColumn("features", array_to_vector("features")))
    weights = whitening @ model.coefficients.toArray()
    return SentenceClassifier(
        tuple(landmarks.words), tuple(weights.tolist()), model.intercept
    )


def _class_separation(
    clean_margins: np.ndarray, toxic_margins: np.ndarray
) -> tuple[int, float]:
    """Return the number of correctly ranked (clean, toxic) pairs, with the gap between the classes as a tiebreaker."""
    return (
        np.searchsorted(np.sort(clean_margins), toxic_margins).sum(),
        toxic_margins.min() - clean_margins.max(),
    )


def _calibrate_model(classifier: SentenceClassifier, texts: DataFrame) -> ToxicityModel:
    """Select the sentence fraction that best separates the classes, then fit a class-weighted logistic calibrator."""

    def compute_worst_margins(batch: pa.Array) -> pa.Array:
        return to_list_array(
            classifier.worst_margins(batch, _CANDIDATE_SHARES).ravel(),
            np.arange(len(batch) + 1) * len(_CANDIDATE_SHARES),
        )

    spark = texts.sparkSession
    scored = texts.filter("size(sentences) > 0").select(
        "toxic", map_text_column(spark, compute_worst_margins, "array<double>")
    )
    labels, margins = map(np.array, zip(*sorted(scored.collect()), strict=True))
    best_index = max(
        range(len(_CANDIDATE_SHARES)),
        key=lambda i: _class_separation(
            margins[labels == 0, i], margins[labels == 1, i]
        ),
    )
    margins_df = create_small_dataframe(
        spark,
        zip(labels, margins[:, best_index], strict=True),
        "label long, margin double",
    ).coalesce(1)
    weighted = with_columns(
        margins_df,
        {
            "weight": class_weight_expr(
                dict(enumerate(np.bincount(labels).tolist())), "label"
            )
        },
    )
    calibrator = LogisticRegression(
        weightCol="weight", regParam=1 / len(labels), standardization=False
    )
    model = calibrator.fit(
        weighted.withColumn("features", array_to_vector(array("margin")))
    )
    return ToxicityModel(
        classifier,
        _CANDIDATE_SHARES[best_index],
        float(model.coefficients[0]),
        model.intercept,
    )
