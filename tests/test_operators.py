"""Tests comparing the distributed operators with brute-force implementations on skewed data."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, spark_partition_id
from holdfast.operators import quantiles
from holdfast.operators.dedupe import keep_first_per_key, keep_last_per_key
from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import with_row_number
from holdfast.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, override_spark_conf

QUANTILE_LEVELS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


@pytest.fixture
def shuffling(spark):
    """Session with auto-broadcast and partition coalescing disabled, so small tables are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, overrides):
        yield spark


def assert_exact_distribution(spark, values):
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    stats = quantiles.describe(df, ["x"], QUANTILE_LEVELS, filled_levels=(0.25, 0.75))[
        "x"
    ]
    non_missing = np.array(
        [value for value in values if value is not None and not math.isnan(value)]
    )
    assert (stats.known, stats.rows) == (len(non_missing), len(values))
    if not len(non_missing):
        assert stats.median is None and stats.filled_quantile(0.25) is None
        return
    imputed = np.append(non_missing, [np.median(non_missing)] * stats.missing)
    tolerance = {"rel": 1e-9, "abs": 1e-6}
    assert [stats.quantile(level) for level in QUANTILE_LEVELS] == pytest.approx(
        np.quantile(non_missing, QUANTILE_LEVELS), **tolerance
    )
    assert [stats.filled_quantile(q) for q in (0.25, 0.75)] == pytest.approx(
        np.quantile(imputed, (0.25, 0.75)), **tolerance
    )
    assert (stats.mean, stats.std) == pytest.approx(
        (non_missing.mean(), non_missing.std()), **tolerance
    )
    assert stats.filled_moments() == pytest.approx(
        (imputed.mean(), imputed.std()), **tolerance
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e8, 1e8) | st.sampled_from([None, math.nan, 0.0, 1.0]), max_size=30
    )
)
def test_quantiles_match_numpy(spark, values):
    assert_exact_distribution(spark, values)


def test_quantiles_are_exact_with_multiple_histogram_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_CELLS", 128)
    clustered_values = 1e6 + np.random.default_rng(1).normal(size=2000)
    assert_exact_distribution(
        spark, [*clustered_values, *[1e6] * 1000, *[None] * 300, -1e9]
    )


def test_constant_column_has_exactly_zero_standard_deviation(spark):
    stats = quantiles.describe(
        spark.range(1000).selectExpr("0.1D AS x"), ["x"], (0.5,)
    )["x"]
    assert stats.filled_moments() == (0.1, 0.0)


def test_deduplication_preserves_null_keys_and_values(spark):
    rows = [(None, 2, "b"), (None, 1, None), ("k", 3, "c"), ("k", 4, None)]
    df = create_small_dataframe(spark, rows, "key string, at int, x string")
    assert set(keep_first_per_key(df, ["key"], "at").collect()) == {
        (None, 1, None),
        ("k", 3, "c"),
    }
    assert set(keep_last_per_key(df, ["key"], "at").collect()) == {
        (None, 2, "b"),
        ("k", 4, None),
    }


def test_row_numbers_match_window_function(shuffling):
    df = shuffling.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 7) AS team", "hash(id) % 20 AS points"
    )
    expected_df = df.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY team ORDER BY points DESC, id)) AS place",
    )
    assert_same_rows(
        with_row_number(df, ["team"], [desc("points"), asc("id")], "place"), expected_df
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(shuffling, how):
    skewed_df = shuffling.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = shuffling.range(0, 3000, 2).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(shuffling):
    skewed_df = shuffling.range(8000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    joined_df = salted_join(
        skewed_df,
        shuffling.range(8000).selectExpr("id AS key", "-id AS found"),
        ["key"],
        "id",
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("found")).collect()
    )
    assert max(count for _, count in partition_counts) < 4000


@pytest.fixture(scope="module")
def scored():
    rng = np.random.default_rng(7)
    scores = np.where(rng.random(600) < 1 / 3, 0.9, rng.random(600).round(2))
    return (rng.random(600) < scores).astype(int), scores


def create_scored_df(spark, labels, scores):
    rows = [
        ("g", index, *pair)
        for index, pair in enumerate(zip(labels, scores, strict=True))
    ]
    return create_small_dataframe(
        spark, rows, "team string, id int, label int, score double"
    )
