"""Tests for word tokenization, hashing, duplicate key detection and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.arrays import WordCache, chunk_texts
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import broadcast_if_small, deduplicate_by_id, map_text_column
from holdfast.llm.parcels import find_duplicate_keys
from holdfast.llm.terms import words
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    find_connected_components,
    create_documents_df,
    tokenize_words,
)

TEXTS = st.lists(
    st.none() | st.text("abZ09 \n.,-éßЖ中。“\u00a0\u0301😀\0", max_size=30), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenizes_runs_of_letters_digits_and_marks(texts):
    tokenized = words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends, strict=True)
    ]
    assert [tokens[tokenized.hashed().of(i)] for i in range(len(texts))] == list(
        map(tokenize_words, texts)
    )


@given(TEXTS)
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts):
    shingles = words(pa.array(texts, pa.string())).hashed().shingles(3)
    expected = [
        [tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))]
        for tokens in map(tokenize_words, texts)
    ]
    pairs = set(zip(shingles.hashes, sum(expected, []), strict=True))
    assert len(pairs) == len(set(shingles.hashes)) == len(set(sum(expected, [])))
    shingle_counts = shingles.counted()
    for i, text_shingles in enumerate(expected):
        assert sorted(shingle_counts.weights[shingle_counts.of(i)]) == sorted(
            Counter(text_shingles).values()
        )


def test_chunking_keeps_texts_intact_and_isolates_oversized_text():
    texts = pa.array(["ab", "cd", "much too long", "", None, "e"])
    assert list(chunk_texts(texts, 4)) == [slice(0, 2), slice(2, 3), slice(3, 6)]


def test_word_cache_reuses_recent_keys_and_evicts_old_keys():
    computed_keys = []
    cache = WordCache(
        lambda keys: computed_keys.extend(keys) or map(str.upper, keys),
        pa.string(),
        size=25,
    )
    results = [
        cache(pa.array(list(keys), pa.string())).to_pylist()
        for keys in ("ab", "ca", "", "ad", "ba")
    ]
    assert list(map("".join, results)) == ["AB", "CA", "", "AD", "BA"]
    assert computed_keys == list("abcdb")


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    deduplicated_df = deduplicate_by_id(
        create_documents_df(
            spark,
            [
                (1, "a"),
                (1, "b"),
                (1, None),
                (2, None),
                (2, None),
                (3, "c"),
                (None, "d"),
            ],
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_invalid_utf8_is_replaced_before_reaching_udf(spark):
    # Synthetic byte sequence that is not valid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        invalid_df.select(
            map_text_column(spark, lambda texts: texts, "string")
        ).first()[0]
        == "a\ufffdb"
    )


def test_broadcasts_only_small_tables(spark):
    ids_df = spark.range(10)
    assert broadcast_if_small(ids_df) is not ids_df
    assert broadcast_if_small(ids_df, "1000000") is ids_df


def test_finds_duplicate_keys_within_and_across_partitions(spark):
    keys = [
        7 if node % 3 == 0 else random.Random(node).randrange(400)
        for node in range(600)
    ]

    def extract_keys(batch):
        return [
            (
                batch["key"].to_numpy().astype(np.uint64),
                batch["node"].to_numpy(),
                batch["node"].to_numpy() * 2,
            )
        ]

    keys_df = create_small_dataframe(
        spark, enumerate(keys), "node long, key long"
    ).repartition(5)
    duplicates = find_duplicate_keys(keys_df, extract_keys, len(keys)).collect()
    key_counts = Counter(keys)
    assert sorted(row[:3] for row in duplicates) == sorted(
        (k, n, 2 * n) for n, k in enumerate(keys) if key_counts[k] > 1
    )
    assert {(row.key, row.total) for row in duplicates if row.total} == {
        (k, n) for k, n in key_counts.items() if n > 1
    }

    candidate_nodes = {
        row.node
        for row in find_duplicate_keys(
            keys_df, extract_keys, len(keys), lambda a, b: abs(a - b) < 200
        ).collect()
    }
    matching_nodes = {
        n for n, k in enumerate(keys) if keys[max(n - 99, 0) : n + 100].count(k) > 1
    }
    assert matching_nodes <= candidate_nodes < {row.node for row in duplicates}


def test_connected_components_handles_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 51),
        (51, 52),
    ]
    edges += [(52, 50), (50, 51), (60, 60)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "left long, right long"), materialize
    )
    expected = find_connected_components(sum(edges, ()), edges)
    assert sorted(map(tuple, components_df.collect())) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
