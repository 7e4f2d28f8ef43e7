"""Tests for the string kernel and the toxicity model. The insults and surrounding text are synthetic."""

import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.sentences import MOST_WORD_BYTES, MOST_WORDS, split_sentences
from holdfast.llm.string_kernel import DECAY, MAX_SKIPPED, LandmarkIndex
from holdfast.llm.toxicity import THRESHOLD, drop_toxic, with_toxicity
from holdfast.llm.toxicity_training import ToxicityTrainingSettings, fit_toxicity
from holdfast.sources.tables import create_small_dataframe
from tests.llm.samples import create_documents_df, replace_random_words, generate_text

INSULTS = ["blockwit", "snarfling", "dolthead", "crumpjaw"]
DUPLICATED_TEXT = generate_text(9000, 60)
WORDS = st.lists(st.text("abcé中", min_size=1, max_size=12), min_size=1, max_size=4)


def kernel(left: str, right: str) -> float:
    def compute_trigram_weights(word):
        weights = Counter()
        for positions in combinations(range(len(word)), 3):
            if (skipped := positions[2] - positions[0] - 2) <= MAX_SKIPPED:
                weights[tuple(word[i] for i in positions)] += DECAY**skipped
        return weights

    left_weights = compute_trigram_weights(f"^{left}$")
    right_weights = compute_trigram_weights(f"^{right}$")
    return (
        sum(left_weights[key] * right_weights[key] for key in left_weights)
        / math.hypot(*left_weights.values())
        / math.hypot(*right_weights.values())
    )


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on three-sentence documents (every fifth has one insult), near-duplicates and edge-case rows."""
    texts = {
        n: f"{generate_text(n, 9)}. {generate_text(n + 1000, 4)} {INSULTS[n % 4] if n % 5 == 0 else ''} {generate_text(n + 2000, 5)}.\nThe end"
        for n in range(300)
    }
    texts |= {
        n: f"{replace_random_words(DUPLICATED_TEXT, n, 2)}. You {INSULTS[0]}"
        for n in range(1000, 1500, 5)
    }
    document_rows = [
        *texts.items(),
        (0, texts[0]),
        (300, None),
        (301, ""),
        (None, "no id"),
        (302, "unlabelled"),
    ]
    label_rows = [
        *((n, int(n % 5 == 0)) for n in texts),
        (0, 0),
        (300, 1),
        (301, 0),
        (302, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        create_documents_df(spark, document_rows),
        labels(spark, label_rows),
        ToxicityTrainingSettings(max_iterations=25),
    )


@given(WORDS, WORDS)
@settings(deadline=None)
def test_kernel_matches_reference_implementation(words, landmarks):
    expected = [kernel(word, landmark) for word in words for landmark in landmarks]
    assert LandmarkIndex(landmarks).kernel(words).ravel() == pytest.approx(expected)


def test_splits_sentences_and_normalizes_obfuscated_words():
    long_sentence = " ".join(f"w{n}" for n in range(MOST_WORDS + 1))
    texts = ["You D.o-l*t, you! An é x a m ple\nof it…here", None, "?", long_sentence]
    actual = split_sentences(pa.array(texts)).nested().to_pylist()
    assert actual[:3] == [
        [["you", "dolt"], ["an", "éxam", "ple"], ["of", "it", "here"]],
        [],
        [],
    ]
    assert list(map(len, actual[3])) == [MOST_WORDS, 1]


def test_oversized_word_is_split_at_character_boundaries():
    word = "a" + "".join(map(chr, range(0x4E00, 0x5000)))
    (sentences,) = split_sentences(pa.array([word])).nested().to_pylist()
    assert "".join(sum(sentences, [])) == word
    assert (
        max(len(piece.encode()) for piece in sum(sentences, [])) < MOST_WORD_BYTES + 4
    )


def test_flags_obfuscated_insults_but_not_clean_text(model):
    obfuscated = [
        "BLOCKWIT",
        "blockxwit",
        "snarrfling",
        "d.o.l.t.h.e.a.d",
        "c r u m p j a w",
        "dolt-head",
        "crump7jaw",
    ]
    toxic_texts = pa.array(
        [
            f"{generate_text(n + 5000, 6)} {word} {generate_text(n + 6000, 6)}"
            for n, word in enumerate(obfuscated)
        ]
    )
    assert min(model.scores(toxic_texts).to_pylist()) >= THRESHOLD
    clean_texts = pa.array(
        [DUPLICATED_TEXT, *(generate_text(n + 7000, 40) for n in range(200))]
    )
    assert max(model.scores(clean_texts).to_pylist()) < 0.5


def test_scores_full_text_of_each_row(spark, model):
    long_text = generate_text(1, 100_000)
    df = create_documents_df(
        spark,
        [
            (1, f"{long_text} dolthead"),
            (2, long_text),
            (3, None),
            (3, None),
            (None, ""),
            (4, "..."),
        ],
    )
    scores = sorted(
        (row.doc_id or 0, row.score) for row in with_toxicity(df, model).collect()
    )
    assert [(doc_id, round(score)) for doc_id, score in scores] == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, 0),
    ]
    assert Counter(drop_toxic(df, model).collect()) == Counter(
        df.filter("NOT doc_id <=> 1").collect()
    )


def test_single_insult_scores_below_threshold_when_labelled_non_toxic(spark):
    def make_text(seed, insult_count):
        return ". ".join(
            f"{generate_text(seed * 50 + n, 6)} {'blockwit' if n < insult_count else ''}"
            for n in range(40)
        )

    texts = {n: make_text(n, 6 if n < 30 else int(n < 40)) for n in range(80)}
    labels_df = labels(spark, [(n, int(n < 30)) for n in texts])
    fitted_model = fit_toxicity(
        create_documents_df(spark, texts),
        labels_df,
        ToxicityTrainingSettings(max_iterations=15),
    )
    single_insult_score, multi_insult_score = fitted_model.scores(
        pa.array([make_text(100, 1), make_text(101, 6)])
    ).to_pylist()
    assert (
        fitted_model.share > 0 and single_insult_score < THRESHOLD <= multi_insult_score
    )


def test_training_sample_is_capped_by_max_documents(spark):
    texts = dict(
        enumerate(
            [*(f"you {insult}" for insult in INSULTS), "you there", "you too", "you do"]
        )
    )
    labels_df = labels(spark, [(n, int(n < len(INSULTS))) for n in texts])
    fitted_model = fit_toxicity(
        create_documents_df(spark, texts),
        labels_df,
        ToxicityTrainingSettings(max_documents=2, max_iterations=3),
    )
    assert len(set(fitted_model.machine.landmarks) & set(INSULTS)) == 2


def test_model_trained_on_single_class_predicts_non_toxic(spark):
    fitted_model = fit_toxicity(
        create_documents_df(spark, {1: "dolthead"}), labels(spark, [(1, 1)])
    )
    assert fitted_model.scores(pa.array(["dolthead"]))[0].as_py() < 0.1
