"""Tests for ProbMinHash and near-duplicate clustering, validated against the probability Jaccard definition."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import probminhash
from holdfast.llm.near_duplicates import NearDuplicateSettings, near_duplicate_classes
from holdfast.llm.terms import words
from tests.llm.samples import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
    tokenize_words,
)
from tests.support import index_by_key

TOKEN_LISTS = st.lists(st.sampled_from("abcdefg"), min_size=1, max_size=25)


def similarity(x: Counter, y: Counter) -> float:
    pair_counts = Counter((x[element], y[element]) for element in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in pair_counts.items()
        )
        for (x_i, y_i), count_i in pair_counts.items()
        if x_i and y_i
    )


def counted(*token_lists):
    return words(pa.array(map(" ".join, token_lists))).hashed().counted()


def expected_clusters(texts: dict) -> dict:
    tokens_by_id = {doc_id: tokenize_words(text) for doc_id, text in texts.items()}
    shingle_counts = {
        doc_id: Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )
        for doc_id, tokens in tokens_by_id.items()
    }

    def is_duplicate(left, right):
        if shingle_counts[left].keys().isdisjoint(shingle_counts[right].keys()):
            return (texts[left] or "") == (texts[right] or "")
        return similarity(shingle_counts[left], shingle_counts[right]) >= 0.8 - 1e-9

    return find_connected_components(
        texts, (pair for pair in combinations(texts, 2) if is_duplicate(*pair))
    )


@given(TOKEN_LISTS, TOKEN_LISTS)
@settings(deadline=None)
def test_probability_jaccard_matches_reference_and_respects_upper_bound(left, right):
    expected = similarity(Counter(left), Counter(right))
    terms = counted("z", left, right)
    assert probminhash.probability_jaccard(terms, 1, 2) == pytest.approx(expected)
    assert (
        probminhash.similarity_upper_bounds(terms, slice(1, 3))[0, 1] >= expected - 1e-6
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [("aaaaaaabc", "abbbbbbbc"), ("abcd", "aabbccdd"), ("abcdef", "defg")],
)
def test_signature_match_rate_approximates_probability_jaccard(left, right):
    left_signature, right_signature = probminhash.compute_signatures(
        counted(left, right), 8192
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity(Counter(left), Counter(right)), abs=0.02
    )


def test_early_stopping_does_not_change_signature():
    tokens = generate_text(1, 3000).split()
    (signature,) = probminhash.compute_signatures(counted(set(tokens)), 64)
    batch_signatures = probminhash.compute_signatures(
        counted(set(tokens[:1500]), set(tokens[1500:]), ["x"], [], set(tokens)), 64
    )
    assert np.array_equal(signature, batch_signatures[-1])
    assert (
        (signature == batch_signatures[0]) | (signature == batch_signatures[1])
    ).all()


def test_clusters_match_brute_force(spark):
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 40_000)
    threshold_text = generate_text(3, 54)
    texts = {
        -7: base_text,
        1: base_text.upper() + "!",
        2: base_text,
        3: None,
        4: "",
        5: "...",
        6: "?!",
    }
    texts |= {7: "two words", 8: "Two, words", 9: "two other words"}
    texts |= {
        10: long_text,
        11: replace_random_words(long_text, 1, 200),
        12: long_text[: len(long_text) // 2],
    }
    # Add a pair exactly at the threshold, a pair differing only in shingle weights, and a chain with dissimilar endpoints.
    texts |= {
        13: threshold_text,
        14: " ".join(threshold_text.split()[:44]),
        15: generate_text(4, 60) + " la" * 6,
        16: generate_text(4, 60) + " la" * 90,
    }
    for step in range(20, 28):
        texts[step] = base_text = replace_random_words(base_text, step, 2)
    texts |= {
        doc_id: replace_random_words(
            generate_text(doc_id // 4, 100), doc_id, doc_id % 4
        )
        for doc_id in range(100, 140)
    }
    rows_by_id = index_by_key(
        near_duplicate_classes(create_documents_df(spark, with_edge_case_rows(texts))),
        "doc_id",
    )
    expected = expected_clusters(texts)
    assert [expected[doc_id] for doc_id in (4, 6, 8, 11, 12, 14, 16, 27)] == [
        3,
        6,
        7,
        10,
        12,
        13,
        16,
        -7,
    ]
    assert {doc_id: row[1:] for doc_id, row in rows_by_id.items()} == {
        doc_id: (root, doc_id == root) for doc_id, root in expected.items()
    }


def test_clusters_match_brute_force_with_oversized_buckets(spark):
    # Most variants match only the original, which has the largest ID and falls in just one of many blocks.
    base_text = generate_text(1, 100)
    texts = {
        doc_id: replace_random_words(base_text, doc_id, 2 + doc_id % 5 // 4)
        for doc_id in range(120)
    } | {500: base_text}
    clusters_df = near_duplicate_classes(
        create_documents_df(spark, texts), NearDuplicateSettings(block_bytes=64 << 10)
    )
    assert {
        row.doc_id: row.class_id for row in clusters_df.collect()
    } == expected_clusters(texts)
