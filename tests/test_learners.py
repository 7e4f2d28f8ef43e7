"""Tests for learners on held-out data, after reloading, and under different partitionings."""

import threading
import time

import pytest
from holdfast.models.encoding import MAX_CATEGORIES, encode_long_format
from holdfast.models.inputs import FeatureSet
from holdfast.sources.scratch import materialize

FEATURES = FeatureSet(
    ("x", "noise", "constant", "absent"), ("colour",), label="label", key="id"
)


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic data with churn at both extremes of x (learnable only by tree models) and for one colour.

    The last rows introduce an unseen colour category.
    """
    features_df = spark.range(900).selectExpr(
        "id",
        "if(id % 50 = 0, NULL, pmod(hash(id), 11) - 5) AS x",
        "pmod(hash(id, 1), 10) AS noise",
        "0.1D AS constant",
        "double(NULL) AS absent",
        "CASE WHEN id >= 880 THEN 'new' WHEN id % 9 = 0 THEN 'it''s=red' WHEN id % 9 < 4 THEN 'blue' "
        "WHEN id % 9 < 8 THEN 'white' END AS colour",
    )
    return materialize(
        features_df.selectExpr(
            "*", "if(abs(x) > 3 OR colour LIKE '%red' OR id % 97 = 0, 1, 0) AS label"
        )
    )


def test_long_format_encoding_supports_more_than_max_categories(spark):
    train_df = spark.range(MAX_CATEGORIES + 10).selectExpr(
        "id", "double(id % 2) AS x", "string(id) AS colour"
    )
    input_df = spark.sql(
        "VALUES (1, 1D, '100005'), (2, NULL, 'unseen') AS rows(id, x, colour)"
    )
    encoded_df = encode_long_format(
        train_df, input_df, FeatureSet(("x",), ("colour",), label="label", key="id")
    )
    assert sorted(encoded_df.collect()) == [
        (1, "colour", "100005", 1),
        (1, "x", None, pytest.approx(1)),
        (2, "colour", "unseen", 0),
        (2, "x", None, 0),
    ]
