"""Tests for repeated byte span removal, checked against a brute-force set of all windows."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.repeated_spans import SpanSettings, remove_repeated_spans
from holdfast.llm.suffix_sort import find_repeated_suffixes
from tests.llm.samples import (
    create_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)
from tests.support import index_by_key


def expected_spans(texts: dict, window: int) -> dict:
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        removal_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = True
            seen.add(content[start : start + window])
        spans = (
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        expected[doc_id] = (
            len(content),
            spans,
            np.frombuffer(content, np.uint8)[~removal_mask].tobytes(),
        )
    return expected


def assert_spans(spark, texts: dict, span_settings: SpanSettings) -> None:
    rows_by_id = index_by_key(
        remove_repeated_spans(
            create_documents_df(spark, with_edge_case_rows(texts)), span_settings
        ),
        "doc_id",
    )
    actual = {
        doc_id: (row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for doc_id, row in rows_by_id.items()
    }
    assert actual == expected_spans(texts, span_settings.window)


@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 6, b"a" * 9]), max_size=20).map(
        b"".join
    ),
    st.integers(8, 21),
)
@settings(deadline=None)
def test_radix_sort_orders_and_groups_repeated_windows(content, depth):
    starts = np.arange(max(len(content) - depth + 1, 0))
    windows = defaultdict(set)
    for start in starts:
        windows[content[start : start + depth]].add(start)
    suffixes, group_starts = find_repeated_suffixes(
        np.frombuffer(content, np.uint8), starts, depth
    )
    expected = [
        positions for _, positions in sorted(windows.items()) if len(positions) > 1
    ]
    assert [set(group) for group in np.split(suffixes, group_starts)[1:]] == expected


def test_handles_duplicates_overlaps_and_edge_cases(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    window_text = "".join(random.Random(1).choices("abcdef", k=100))
    texts = {
        -3: f"{generate_text(3, 9)} {passage}",
        1: None,
        2: "",
        3: f"{passage} {generate_text(4, 9)} {passage}",
    }
    texts |= {4: "short", 5: "short"}
    # Boundary cases: exactly one window, one byte short of a window, and a window split across two documents.
    texts |= {
        6: window_text,
        7: window_text,
        8: f"<{window_text[:99]}>",
        9: window_text[:50],
        10: window_text[50:],
        11: window_text + window_text,
    }
    texts |= {
        12: "z" * 100,
        13: "y" * 101,
        14: "中文" * 3000,
        15: "\0" * 150,
        16: long_text,
        17: replace_random_words(long_text, 1, 500),
    }
    assert_spans(spark, texts, SpanSettings())


def test_skewed_anchors_do_not_change_result(spark):
    rng, line = random.Random(1), generate_text(1, 9)
    texts = {
        doc_id: f"{generate_text(rng.randrange(9), 8)} {line} {generate_text(rng.randrange(9), 8)}"
        for doc_id in range(200)
    }
    assert_spans(spark, texts, SpanSettings(crowd=20))


def test_short_windows_over_binary_alphabet(spark):
    texts = {
        doc_id: "".join(random.Random(doc_id).choices("ab", k=doc_id * 3))
        for doc_id in range(60)
    }
    assert_spans(spark, texts, SpanSettings(window=15, crowd=150))
