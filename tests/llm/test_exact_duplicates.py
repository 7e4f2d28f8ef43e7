"""Tests for exact deduplication."""

import pytest
from pyspark.sql.functions import length, lower

from holdfast.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    sha256,
)
from tests.llm.samples import create_documents_df, generate_text, with_edge_case_rows
from tests.support import index_by_key

LONG_TEXT = generate_text(1, 100_000)
TEXTS = {-4: "one", 1: None, 2: "", 3: "One", 4: "one", 5: "one ", 6: "two"}
TEXTS |= {7: LONG_TEXT + "a", 8: LONG_TEXT + "b", 9: LONG_TEXT + "a"} | dict.fromkeys(
    range(100, 400), "hot"
)


@pytest.mark.parametrize("digest", [sha256, length], ids=["sha256", "colliding"])
def test_groups_identical_texts_regardless_of_hash_collisions(spark, digest):
    groups_df = exact_duplicate_groups(
        create_documents_df(spark, with_edge_case_rows(TEXTS), partitions=5),
        digest=digest,
        salts=2,
    )
    expected = {}
    for doc_id, text in TEXTS.items():
        duplicate_ids = [
            other_id for other_id in TEXTS if (TEXTS[other_id] or "") == (text or "")
        ]
        expected[doc_id] = (
            max(duplicate_ids),
            len(duplicate_ids),
            doc_id == max(duplicate_ids),
        )
    assert {
        doc_id: row[1:4] for doc_id, row in index_by_key(groups_df, "doc_id").items()
    } == expected


def test_drop_exact_duplicates_preserves_columns_and_supports_normalisation(spark):
    docs_df = create_documents_df(
        spark, with_edge_case_rows({1: "One", 2: "one", 3: None, 4: "two"})
    )
    deduplicated_df = drop_exact_duplicates(docs_df, normalise=lower)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (2, "one", "extra"),
        (3, None, "extra"),
        (4, "two", "extra"),
    ]
