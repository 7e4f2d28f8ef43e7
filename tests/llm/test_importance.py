"""Tests for importance resampling."""

import math
from collections import Counter

import pytest

from holdfast.llm.importance import NgramFeatures, importance_weights, resample
from tests.llm.samples import create_documents_df, with_edge_case_rows
from tests.support import index_by_key


def extract_ngrams(text):
    words = (text or "").lower().split()
    return [
        *words,
        *(tuple(words[i : i + 2]) for i in range(max(len(words) - 1, bool(words)))),
    ]


def test_log_weight_is_log_likelihood_ratio_of_ngram_models(spark):
    raw_texts = {
        1: "good prose here",
        2: "Good prose",
        3: "junk | junk |",
        4: None,
        5: "",
        6: "x",
    }
    raw_texts[7] = "long " * 200_000 + "prose"
    target_texts = {1: raw_texts[1], 2: raw_texts[2], 3: None}
    features = NgramFeatures(buckets=1 << 20, smoothing=1e-6)
    raw_counts, target_counts = (
        Counter(sum(map(extract_ngrams, texts.values()), []))
        for texts in (raw_texts, target_texts)
    )
    prior = features.buckets * features.smoothing

    def compute_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + features.smoothing) / (
            raw_counts.total() + prior
        )
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    weights = importance_weights(
        create_documents_df(spark, raw_texts),
        create_documents_df(spark, target_texts),
        features,
    ).collect()
    expected = {
        doc_id: sum(map(compute_log_ratio, extract_ngrams(text)))
        for doc_id, text in raw_texts.items()
    }
    assert {row.doc_id: row.log_weight for row in weights} == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    raw_texts = {doc_id: "ab"[doc_id % 2] for doc_id in range(20_000)}
    target_df = create_documents_df(spark, {1: "a a a b"})
    features = NgramFeatures(longest=1, smoothing=1e-9)
    rows_by_id = index_by_key(
        resample(
            create_documents_df(spark, with_edge_case_rows(raw_texts)),
            target_df,
            0.05,
            features,
        ),
        "doc_id",
    )
    selected_ids = [doc_id for doc_id, row in rows_by_id.items() if row.selected]
    assert len(rows_by_id) == 20_000 and len(selected_ids) == 1000
    assert sum(raw_texts[doc_id] == "a" for doc_id in selected_ids) == pytest.approx(
        750, abs=45
    )
    assert [
        row.rank for row in sorted(rows_by_id.values(), key=lambda row: -row.key)
    ] == list(range(1, 20_001))
    assert (
        index_by_key(
            resample(
                create_documents_df(spark, raw_texts, partitions=7),
                target_df,
                0.05,
                features,
            ),
            "doc_id",
        )
        == rows_by_id
    )


def test_empty_target_gives_uniform_sample(spark):
    rows = resample(
        create_documents_df(spark, {1: "a", 2: "b b", 3: None, 4: "c"}),
        create_documents_df(spark, {}),
        0.5,
    ).collect()
    assert [row.log_weight for row in rows] == pytest.approx([0] * 4, abs=1e-9)
    assert sum(row.selected for row in rows) == 2
