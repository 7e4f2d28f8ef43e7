"""Tests for fuzzy line deduplication, validated against brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import corpus, line_duplicates, sketch_search
from holdfast.llm.arrays import mix64
from holdfast.llm.edit_distance import edit_distance, within_band, within_edit_distance
from holdfast.llm.line_duplicates import LineSettings, drop_duplicate_lines
from holdfast.llm.neighbourhoods import find_neighbourhoods
from holdfast.llm.simhash import text_fingerprints
from holdfast.llm.terms import words
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_dataframe
from tests.llm.samples import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
    tokenize_words,
)
from tests.support import index_by_key, override_spark_conf, measure_shuffle_bytes

STRINGS = st.lists(
    st.sampled_from(["a", "b", "é", "abcdefgh", "x" * 50]), max_size=8
).map("".join)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@given(STRINGS, STRINGS)
@settings(deadline=None)
def test_edit_distance_matches_reference(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert within_edit_distance(left, right, distance) and not within_edit_distance(
        left, right, distance - 1
    )


@given(
    STRINGS | st.text("abc", max_size=40),
    STRINGS | st.text("abc", max_size=40),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=300)
def test_banded_edit_distance_matches_reference_for_any_strip_size(
    left, right, strip_rows
):
    distance = reference_edit_distance(left, right)
    for limit in (0, distance // 2, distance - 1, distance, distance + 1, 2 * distance):
        assert within_band(left, right, limit, strip_rows) == (distance <= limit)


def test_long_line_matches_after_block_move_but_not_word_reversal():
    line = generate_text(1, 12_000)
    assert within_edit_distance(line, line[2000:] + line[:2000], len(line) // 5)
    assert not within_edit_distance(
        line, " ".join(reversed(line.split())), len(line) // 5
    )


def test_fingerprint_is_bitwise_majority_of_feature_hashes():
    features = words(
        pa.array([generate_text(length, length) for length in (1, 2, 7, 700)])
    ).hashed()
    for i, fingerprint in enumerate(text_fingerprints(features, 8)):
        votes = (
            np.unpackbits(
                mix64(features.hashes[features.of(i)]).view(np.uint8)
            ).reshape(-1, 64)
            - 0.5
        )
        assert np.array_equal(
            np.unpackbits(fingerprint), votes.sum(axis=0) + votes[0] / 10 > 0
        )


def expected_removals(texts: dict, config: LineSettings) -> set[tuple[int, int]]:
    normalised_lines = {
        (doc_id, line_number): normalised
        for doc_id, text in texts.items()
        for line_number, line in enumerate((text or "").split("\n"))
        if (normalised := re.sub("[0-9]", "0", " ".join(tokenize_words(line))))
    }
    fingerprints = text_fingerprints(
        words(pa.array(normalised_lines.values())).hashed().counted(),
        config.fingerprint_bytes,
    )
    bits = dict(zip(normalised_lines, np.unpackbits(fingerprints, axis=1), strict=True))

    def is_duplicate(left, right):
        block_diffs, sketch_diffs = np.split(bits[left] != bits[right], [-48])
        within_radii = (
            sketch_diffs.sum() <= config.sketch_radius
            and block_diffs.sum() + sketch_diffs.sum() <= config.radius
        )
        return within_radii and 5 * edit_distance(
            normalised_lines[left], normalised_lines[right]
        ) <= max(len(normalised_lines[left]), len(normalised_lines[right]))

    roots = find_connected_components(
        normalised_lines,
        (pair for pair in combinations(normalised_lines, 2) if is_duplicate(*pair)),
    )
    return {line_key for line_key, root in roots.items() if line_key != root}


def test_drops_duplicate_lines_in_known_examples(spark):
    line = generate_text(1, 200)
    long_line = generate_text(2, 30_000)
    reordered = " ".join(reversed(line.split()))
    texts = {
        -1: f"Page 1 of 3\n\n{line}\n---\npage 2 of 3!",
        2: f"{replace_random_words(line, 1, 1)}\r\n\nown words\n---\n{reordered}\n",
        3: "PAGE 3 OF 3",
        4: None,
        5: "",
        6: long_line,
        7: f"{replace_random_words(long_line, 1, 30)}\nthe end",
    }
    rows_by_id = index_by_key(
        drop_duplicate_lines(create_documents_df(spark, with_edge_case_rows(texts))),
        "doc_id",
    )
    assert {doc_id: row[1:] for doc_id, row in rows_by_id.items()} == {
        -1: (f"Page 1 of 3\n\n{line}\n---", 5, [4]),
        2: (f"\nown words\n---\n{reordered}\n", 6, [0]),
        3: ("", 1, [0]),
        4: ("", 1, []),
        5: ("", 1, []),
        6: (long_line, 1, []),
        7: ("the end", 2, [0]),
    }


def test_removals_match_brute_force_with_oversized_buckets(spark):
    lines = [
        replace_random_words(generate_text(seed % 3, 40), seed, seed % 11)
        for seed in range(150)
    ]
    texts = {
        doc_id: "\n".join([*lines[doc_id::50], "a frequent line"])
        for doc_id in range(50)
    }
    config = LineSettings(block_bytes=32 << 10)
    rows = drop_duplicate_lines(create_documents_df(spark, texts), config).collect()
    expected = expected_removals(texts, config)
    assert 80 < len(expected) < 190
    assert {
        (row.doc_id, line_number) for row in rows for line_number in row.removed_lines
    } == expected


def test_recall_for_short_lines_with_one_edited_word(spark):
    texts = {}
    for length in (10, 20):
        lines = [generate_text(1000 * length + seed, length) for seed in range(3000)]
        texts |= {
            length: "\n".join(lines),
            100 + length: "\n".join(line.replace(" ", "x ", 1) for line in lines),
        }
    rows_by_id = index_by_key(
        drop_duplicate_lines(create_documents_df(spark, texts)), "doc_id"
    )
    removal_rates = {
        doc_id: len(row.removed_lines) / row.n_lines
        for doc_id, row in rows_by_id.items()
    }
    assert (
        removal_rates[10] == removal_rates[20] == 0
        and removal_rates[110] > 0.7
        and removal_rates[120] > 0.9
    )

    config = LineSettings()
    for length in (10, 20):
        features = [
            words(pa.array(texts[doc_id].split("\n"))).hashed().counted()
            for doc_id in (length, 100 + length)
        ]
        differences = np.bitwise_xor(
            *(
                text_fingerprints(doc_features, config.fingerprint_bytes)
                for doc_features in features
            )
        )
        bits = np.unpackbits(differences, axis=1)
        within_radii = (bits.sum(axis=1) <= config.radius) & (
            bits[:, -48:].sum(axis=1) <= config.sketch_radius
        )
        assert (
            rows_by_id[100 + length].removed_lines
            == np.flatnonzero(within_radii).tolist()
        )


def test_recall_against_edit_similarity_baseline(spark):
    lines = [generate_text(seed, 30 + seed % 50) for seed in range(400)]
    variants = [
        replace_random_words(line, seed, len(line.split()) // 10)
        for seed, line in enumerate(lines)
    ]
    pairs = list(zip(lines, variants, strict=True))
    assert all(5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs)
    rows_by_id = index_by_key(
        drop_duplicate_lines(
            create_documents_df(spark, {1: "\n".join(lines), 2: "\n".join(variants)})
        ),
        "doc_id",
    )
    assert rows_by_id[1].removed_lines == []
    assert len(rows_by_id[2].removed_lines) / len(pairs) > 0.95


def test_similar_lengths_are_at_most_one_tier_apart():
    lengths = np.arange(1, 100_000)
    for percent in (0, 50, 80, 100):
        config = LineSettings(similarity=percent / 100)
        min_lengths = np.maximum(-(-lengths * percent // 100), 1)
        assert set(config.tiers(lengths) - config.tiers(min_lengths)) <= {0, 1}


def test_boundary_pairs_share_bucket_iff_within_both_radii(spark):
    rng = np.random.default_rng(1)
    config = LineSettings()
    rows = []
    for pair_id in range(600):
        total_distance = config.radius + (pair_id % 3 == 1)
        sketch_distance = config.sketch_radius + (pair_id % 3 == 2)
        flip_masks = [
            rng.permutation(384) < total_distance - sketch_distance,
            rng.permutation(48) < sketch_distance,
        ]
        left = rng.integers(0, 256, config.fingerprint_bytes, np.uint8)
        right = left ^ np.packbits(np.concatenate(flip_masks))
        rows += [
            (2 * pair_id, 1, pair_id % 5, left.tobytes()),
            (2 * pair_id + 1, 1, pair_id % 5 + pair_id % 2, right.tobytes()),
        ]
    fingerprints_df = create_small_dataframe(
        spark, rows, "node long, size long, tier long, fingerprint binary"
    )
    buckets = {}
    for row in find_neighbourhoods(
        fingerprints_df, config.radius, config.sketch_radius, materialize, part_rows=100
    ).collect():
        buckets.setdefault(row.bucket, []).append(row.node)
    assert sorted(map(sorted, buckets.values())) == [
        [2 * pair_id, 2 * pair_id + 1] for pair_id in range(0, 600, 3)
    ]


def test_compares_partitions_without_shuffling_per_pair(spark):
    rng = np.random.default_rng(2)
    config = LineSettings()
    fingerprints = [rng.bytes(config.fingerprint_bytes) for _ in range(60)]
    rows = [(node, 1, 0, fingerprints[node // 2]) for node in range(120)]
    fingerprints_df = create_small_dataframe(
        spark, rows, "node long, size long, tier long, fingerprint binary"
    )
    neighbourhoods_df = find_neighbourhoods(
        fingerprints_df, config.radius, config.sketch_radius, materialize, part_rows=30
    )
    assert (
        "Exchange"
        not in neighbourhoods_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.node for row in neighbourhoods_df.collect()) == list(range(120))


def test_shuffles_texts_once_when_line_lists_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MOST_BROADCAST_NUMBERS", 0)
    texts = {
        doc_id: f"{generate_text(doc_id, 3000 + doc_id)}\n{replace_random_words(generate_text(99, 60), doc_id, 1)}"
        for doc_id in range(40)
    }
    docs_df = materialize(create_documents_df(spark, texts))
    config = LineSettings()
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_bytes = measure_shuffle_bytes(
            spark, lambda: materialize(docs_df.repartition("doc_id"))
        )
        assert (
            baseline_bytes
            < measure_shuffle_bytes(
                spark, lambda: materialize(drop_duplicate_lines(docs_df, config))
            )
            < 1.5 * baseline_bytes
        )


def test_saturated_bitmap_does_not_change_removals(spark, monkeypatch):
    monkeypatch.setattr(line_duplicates, "BITMAP_WORDS", 1)
    lines = [
        replace_random_words(generate_text(seed % 60, 30), seed, seed % 7 // 3)
        for seed in range(150)
    ]
    texts = {
        doc_id: "\n".join([*lines[doc_id::30], generate_text(100 + doc_id, 30)])
        for doc_id in range(30)
    }
    rows = drop_duplicate_lines(create_documents_df(spark, texts)).collect()
    removed = {
        (row.doc_id, line_number) for row in rows for line_number in row.removed_lines
    }
    assert len(removed) > 64 and removed == expected_removals(texts, LineSettings())


@pytest.mark.parametrize("radius", [0, 3, 4, 5, 10, 11, 12, 31, 32, 60])
def test_tiled_sketch_search_finds_all_pairs_within_radius(radius, monkeypatch):
    monkeypatch.setattr(sketch_search, "PRODUCTS_AT_ONCE", 50)
    rng = np.random.default_rng(radius)
    flip_masks = (
        rng.random((200, 48)) < rng.choice([0, 0.03, 0.15, 0.5, 1], (200, 1))
    ) @ 2 ** np.arange(48)
    upper_blocks_mask = (1 << 48) - (1 << 12)
    sketches = (
        flip_masks ^ rng.choice([0, upper_blocks_mask, 0x5A3C96E1B487], 200)
    ).view(np.uint64)
    within_radius = np.bitwise_count(sketches[:, None] ^ sketches) <= radius
    indices = np.arange(200)
    for left, right in ((indices, indices), (indices[:90], indices[90:])):
        matched = np.zeros_like(within_radius)
        for left_matches, right_matches in sketch_search.find_close_sketch_pairs(
            sketches, left, right, radius
        ):
            matched[left_matches, right_matches] = matched[
                right_matches, left_matches
            ] = True
        assert not (within_radius & ~matched)[np.ix_(left, right)].any()


def test_sketch_search_prunes_most_pairs_before_popcount(monkeypatch):
    sketches = np.random.default_rng(3).integers(0, 1 << 48, 40_000, np.uint64)
    indices = np.arange(40_000)
    batch_sizes = []
    original_bitwise_count = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda values: batch_sizes.append(values.size)
        or original_bitwise_count(values),
    )
    num_matches = sum(
        len(left_matches)
        for left_matches, _ in sketch_search.find_close_sketch_pairs(
            sketches, *np.split(indices, 2), 11
        )
    )
    assert 0 < num_matches < sum(batch_sizes) < 20_000**2 / 500


def test_finer_tiers_keep_similar_lengths_in_range_and_exclude_dissimilar_lengths():
    config = LineSettings()
    lengths = np.arange(20, 100_000)
    assert set(config.tiers(lengths, 2) - config.tiers(-(-lengths * 4 // 5), 2)) == {
        1,
        2,
    }
    assert (config.tiers(lengths, 2) - config.tiers(lengths * 7 // 10, 2)).min() > 2


def test_normalised_lengths_count_characters_excluding_punctuation():
    lines = pa.array(["— größer … als —", "", "…", "漢字、かな", "a b"])
    assert line_duplicates._normalised_lengths(words(lines)).tolist() == [10, 5, 3]
    assert line_duplicates._normalised_lengths(words(pa.array(["…"]))).tolist() == []


def test_fingerprints_match_bitwise_majority_for_any_text_length():
    texts = [generate_text(length, length) for length in range(1, 300)] + [
        "same " * count for count in (16, 254, 255, 256)
    ]
    for batch in (texts, texts[:254], texts[-4:-2], texts[-2:-1]):
        features = words(pa.array(batch)).hashed()
        for i, fingerprint in enumerate(text_fingerprints(features, 8)):
            votes = (
                np.unpackbits(
                    mix64(features.hashes[features.of(i)]).view(np.uint8)
                ).reshape(-1, 64)
                - 0.5
            )
            assert np.array_equal(
                np.unpackbits(fingerprint), votes.sum(axis=0) + votes[0] / 10 > 0
            )


@pytest.mark.parametrize("radius", [4, 11, 12])
def test_sketch_search_excludes_pairs_outside_radius(radius):
    sparse_sketches = (
        np.random.default_rng(radius).random((300, 48)) < 0.15
    ) @ 2 ** np.arange(48)
    sketches = sparse_sketches.view(np.uint64)
    indices = np.arange(300)
    for left, right in ((indices, indices), (indices[:100], indices[100:])):
        for left_matches, right_matches in sketch_search.find_close_sketch_pairs(
            sketches, left, right, radius
        ):
            assert (
                np.bitwise_count(sketches[left_matches] ^ sketches[right_matches])
                <= radius
            ).all()


def test_compares_partition_with_two_others_in_one_search(spark):
    config = LineSettings()
    fingerprint = np.random.default_rng(4).integers(0, 256, 54, np.uint8)
    inverted_prefix_fingerprint = np.concatenate([~fingerprint[:32], fingerprint[32:]])
    rows = [(tier, 1, tier, fingerprint.tobytes()) for tier in range(3)] + [
        (3, 1, 1, inverted_prefix_fingerprint.tobytes())
    ]
    fingerprints_df = create_small_dataframe(
        spark, rows, "node long, size long, tier long, fingerprint binary"
    )
    buckets = {}
    for row in find_neighbourhoods(
        fingerprints_df, config.radius, config.sketch_radius, materialize, reach=2
    ).collect():
        buckets.setdefault(row.bucket, []).append(row.node)
    assert sorted(map(sorted, buckets.values())) == [[0, 1, 2], [1, 2]]
