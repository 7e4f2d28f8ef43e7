"""Tests for benchmark decontamination, validated against a brute-force sliding-window search."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from holdfast.llm.decontamination import (
    BenchmarkIndex,
    ContaminationSettings,
    drop_contaminated,
    with_benchmark_matches,
)
from holdfast.llm.simhash import find_pairs_within_radius
from holdfast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    create_documents_df,
    replace_random_words,
    generate_text,
    tokenize_words,
)

BENCHMARK_ITEMS = {
    1: generate_text(1, 15),
    2: generate_text(2, 60),
    3: generate_text(3, 60),
    4: "three short words",
    5: None,
    6: "?",
}


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items.items(), "item_id long, text string")


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 19])
def test_block_search_finds_all_pairs_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    left = rng.integers(0, 1 << 64, 150, np.uint64)
    right = np.tile(left, 4) ^ np.packbits(rng.random((600, 64)) < radius / 64).view(
        np.uint64
    )
    expected = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
    assert np.array_equal(find_pairs_within_radius(left, right, radius), expected)
    assert np.array_equal(find_pairs_within_radius(right, left, radius)[::-1], expected)


def test_window_pruning_preserves_matches():
    config = ContaminationSettings(shingle_words=2, threshold=0.55, radius=13)
    items = [generate_text(item_id, 12 + item_id % 4 * 5) for item_id in range(12)]
    texts = [
        f"{generate_text(100 + n, n % 9)} {replace_random_words(items[n % 12], n, n % 5)} {generate_text(200 + n, n % 7)}"
        for n in range(60)
    ]

    def compute_window_features(text, start, length):
        tokens = tokenize_words(text)[start : start + length]
        shingles = config.shingles(pa.array([" ".join(tokens)]))
        votes = (
            np.unpackbits(shingles.hashes.view(np.uint8)).reshape(-1, 64) - 0.5
        ) * shingles.weights[:, None]
        weights = Counter(
            bigram
            for bigram in zip(tokens, tokens[1:], strict=False)
            for _ in "".join(bigram).encode()
        )
        return votes.sum(axis=0) > 0, weights

    index = BenchmarkIndex(
        config, [Row(item_id=item_id, text=item) for item_id, item in enumerate(items)]
    )
    actual = index.matches(pa.array(texts)).to_pylist()
    for i, text in enumerate(texts):
        length, window_matches = len(tokenize_words(items[i % 12])), []
        item_bits, item_weights = compute_window_features(items[i % 12], 0, length)
        for start in range(len(tokenize_words(text)) - length + 1):
            bits, weights = compute_window_features(text, start, length)
            similarity = (weights & item_weights).total() / (
                weights | item_weights
            ).total()
            distance = (bits != item_bits).sum()
            if similarity >= config.threshold and distance <= config.radius:
                window_matches.append((i % 12, similarity, distance, start))
        assert [tuple(match.values()) for match in actual[i]] == sorted(
            window_matches, key=lambda match: -match[1]
        )[:1]
    assert 20 < sum(map(bool, actual)) < 55


def test_text_shorter_than_item_is_compared_in_full():
    index = BenchmarkIndex(
        ContaminationSettings(),
        [
            Row(item_id=item_id, text=text or "")
            for item_id, text in BENCHMARK_ITEMS.items()
        ],
    )
    item_tokens = BENCHMARK_ITEMS[2].split()

    def sum_shingle_weights(tokens):
        return sum(
            len("".join(tokens[i : i + 5]).encode()) for i in range(len(tokens) - 4)
        )

    excerpts = [
        item_tokens[num_trimmed // 2 : len(item_tokens) - (num_trimmed + 1) // 2]
        for num_trimmed in range(len(item_tokens) + 1)
    ]
    actual = index.matches(pa.array(map(" ".join, excerpts))).to_pylist()
    similarities = [
        sum_shingle_weights(excerpt) / sum_shingle_weights(item_tokens)
        for excerpt in excerpts
    ]
    assert [
        [(match["item_id"], match["similarity"]) for match in matches]
        for matches in actual
    ] == [[(2, similarity)] if similarity >= 0.8 else [] for similarity in similarities]
    assert sum(map(bool, actual)) > 5


def test_finds_embedded_item_shorter_than_shingle():
    items = {
        length: " ".join(f"w{length}x{i}" for i in range(length))
        for length in range(1, 7)
    }
    index = BenchmarkIndex(
        ContaminationSettings(),
        [Row(item_id=item_id, text=text) for item_id, text in items.items()],
    )
    contaminated_texts = [
        f"{generate_text(item_id, 7)} {item.upper()}! {generate_text(item_id, 9)} {item}"
        for item_id, item in items.items()
    ]
    actual = index.matches(pa.array(contaminated_texts)).to_pylist()
    assert [[tuple(match.values()) for match in matches] for matches in actual] == [
        [(item_id, 1, 0, 7)] for item_id in items
    ]
    near_misses = [
        f"{generate_text(item_id, 7)} {item}z {generate_text(item_id, 9)}"
        for item_id, item in items.items()
    ]
    assert not any(
        index.matches(pa.array([*near_misses, "w2x0", "w2x1", "", None])).to_pylist()
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 600], ids=["one shard", "several shards"]
)
def test_finds_items_at_any_offset(spark, shard_bytes):
    rows = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (
            None,
            f"{generate_text(10, 5)} {BENCHMARK_ITEMS[1].upper().replace(' ', ' | ').replace('SS', 'ß')}.",
        ),
        (
            2,
            f"{generate_text(11, 300_000)}\n{BENCHMARK_ITEMS[3]} {replace_random_words(BENCHMARK_ITEMS[2], 1, 1)} {BENCHMARK_ITEMS[3]}",
        ),
        (3, f"{BENCHMARK_ITEMS[2][:200]} {generate_text(12, 80)}"),
        (4, "Three short words!"),
        (5, "not just three short words"),
        (6, None),
        (7, ""),
    ]
    config = ContaminationSettings(shard_bytes=shard_bytes)
    actual = Counter(
        (
            row.doc_id,
            *(
                (match.item_id, match.start_word, match.similarity == 1)
                for match in row.matches
            ),
        )
        for row in with_benchmark_matches(
            create_documents_df(spark, rows), create_benchmark_df(spark), config
        ).collect()
    )
    assert actual == {
        (1, (1, 0, True)): 2,
        (None, (1, 5, True)): 1,
        (2, (2, 300_060, False), (3, 300_000, True)): 1,
        (4, (4, 0, True)): 1,
        (5, (4, 2, True)): 1,
        **{(doc_id,): 1 for doc_id in (3, 6, 7)},
    }


def test_index_is_built_on_executors_and_join_matches_broadcast(spark, monkeypatch):
    items = [
        (item_id, generate_text(item_id, 2 + 3 * item_id)) for item_id in range(30)
    ]
    texts = [
        f"{generate_text(100 + n, n % 9)} {replace_random_words(items[n % 30][1], n, n % 4 // 2)} {generate_text(n, n % 5)}"
        for n in range(90)
    ]
    texts += [text.partition(" ")[2] for _, text in items]
    benchmark_df = create_small_dataframe(
        spark,
        [*items, items[9], (None, items[20][1]), (99, None)],
        "item_id long, text string",
    )
    docs_df = create_documents_df(spark, enumerate([*texts, texts[0], None]))
    # Python workers re-import the module, so this removes the function only on the driver.
    monkeypatch.delattr("holdfast.llm.decontamination._fingerprints")
    broadcast_df, joined_df = (
        with_benchmark_matches(
            docs_df, benchmark_df, ContaminationSettings(shard_bytes=size)
        )
        for size in (1 << 20, 2000)
    )
    expected = broadcast_df.orderBy("doc_id").collect()
    assert (
        joined_df.columns == docs_df.columns
        and joined_df.orderBy("doc_id").collect() == expected
    )
    assert sum(match.similarity < 1 for row in expected for match in row.matches) > 20


def test_drop_contaminated_preserves_columns_and_is_noop_for_empty_benchmark(spark):
    docs_df = create_documents_df(
        spark, {1: BENCHMARK_ITEMS[1], 2: generate_text(9, 30), 3: None}
    )
    assert sorted(
        drop_contaminated(docs_df, create_benchmark_df(spark)).collect()
    ) == sorted(docs_df.filter("doc_id > 1").collect())
    assert drop_contaminated(docs_df, create_benchmark_df(spark, {})).count() == 3
