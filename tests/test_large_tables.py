"""Tests that cleaning and aggregation minimise shuffles and keep partition sizes bounded."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.operators import grouping
from holdfast.operators.dedupe import keep_first_per_key
from holdfast.product import activity, cleaning, quality
from holdfast.product.cleaning import ACTIVITY, ProductTables
from holdfast.sources.exports import read_exports, write_csv
from holdfast.sources.scratch import materialize
from holdfast.streaming.events import get_activity_table, deduplicate_events
from tests.support import assert_same_rows, measure_shuffle_bytes, table


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "FEWEST_ROWS_PER_TASK", 500)
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1000)


@pytest.fixture(scope="module")
def events(spark):
    """Synthetic skewed data: 8,000 regular events, 8,000 for one account on one day, and 4,000 duplicates of one."""
    raw_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS row_id",
        "if(id < 8000, string(id % 500), 'service') AS customer_id",
        "'2026-01-10 08:00:00' AS event_time",
        "if(id < 16000, string(id), NULL) AS session_id",
        "'billing' AS feature_name",
        "double(id % 7) AS duration_minutes",
        "2 AS events_in_session",
    )
    return materialize(raw_df)


def get_plan_operators(df) -> list[str]:
    """Return the Exchange and Aggregate operators in the physical plan, from the scan upward."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\bExchange|Aggregate(?=\()", plan)[::-1]


def test_deduplication_bounds_partition_size_with_hot_key_and_many_duplicates(events):
    deduplicated_df = cleaning.parse_and_deduplicate(events, ACTIVITY)
    assert_same_rows(
        deduplicated_df,
        keep_first_per_key(cleaning.parse(events, ACTIVITY), ACTIVITY.key, "row_id"),
    )
    assert (
        max(
            deduplicated_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
        )
        < 1500
    )


def test_compressed_export_is_cleaned_with_one_shuffle(spark, events, tmp_path):
    unskewed_df = events.where("row_id < 8000")
    write_csv(unskewed_df, f"{tmp_path}/activity_events.csv", compression="gzip")
    (raw_df,) = read_exports(spark, str(tmp_path), ["activity_events"], spread=False)
    assert_same_rows(raw_df, unskewed_df)
    assert (
        get_plan_operators(cleaning.parse_and_deduplicate(raw_df, ACTIVITY)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("most", [0, 100])
def test_hash_collisions_are_not_counted_as_duplicates(spark, monkeypatch, most):
    monkeypatch.setattr(quality, "MOST_SHARED_HASHES", most)
    # Hashing skips nulls, so the first three rows have the same hash.
    df = spark.sql(
        "VALUES (1, 'a', NULL), (2, NULL, 'a'), (3, NULL, 'a'), (4, 'b', 'c') AS rows(row_id, x, y)"
    )
    assert quality.profile_data_quality(df, "t").first() == ("t", 4, 3 / 8, 1 / 4)


def test_batch_upsert_and_daily_aggregation_each_use_one_shuffle(
    events, warehouse, monkeypatch
):
    batch_df = deduplicate_events(events.where("row_id < 8000"))
    write_operators = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        write_operators.extend(get_plan_operators(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    stored_df, _ = get_activity_table(warehouse).upsert(batch_df)
    assert (
        write_operators.count("Exchange")
        == get_plan_operators(activity.aggregate_daily_engagement(stored_df)).count(
            "Exchange"
        )
        == 1
    )


def test_daily_engagement_is_correct_for_hot_key(events):
    daily_df = activity.aggregate_daily_engagement(
        materialize(deduplicate_events(events))
    )
    counts_df = daily_df.groupBy(
        "activity_rows", "sessions", "features_used", "total_events"
    ).count()
    assert sorted(counts_df.collect()) == [
        (16, 16, 1, 32, 500),
        (8000, 8000, 1, 16_000, 1),
    ]


def test_lifetime_totals_shuffle_before_aggregating(events):
    totals_df = activity.compute_lifetime_totals(
        cleaning.parse(events.where("row_id < 16000"), ACTIVITY), datetime(2026, 1, 15)
    )
    assert get_plan_operators(totals_df)[0] == "Exchange"
    assert sorted(totals_df.groupBy("total_sessions").count().collect()) == [
        (16, 500),
        (8000, 1),
    ]


def test_constraints_are_checked_across_many_partitions(spark, events):
    customers_df = table(
        spark,
        "customers",
        [{"customer_id": "service"}],
        signup_date="2025-01-01",
        monthly_revenue=9.0,
    )
    raw_tables = ProductTables(
        customers_df,
        events,
        table(spark, "transaction_events", []),
        table(spark, "support_tickets", []),
    )
    cleaned_tables = cleaning.clean_all(raw_tables)
    assert len(cleaned_tables.activity_events.inputFiles()) > 15
    assert quality.find_constraint_violations(cleaned_tables).groupBy(
        "violation"
    ).count().collect() == [("foreign_key", 8000)]


def test_deduplication_shuffles_before_aggregating(events):
    assert (
        get_plan_operators(
            cleaning.parse_and_deduplicate(events.where("row_id < 16000"), ACTIVITY)
        )[0]
        == "Exchange"
    )


def test_quality_profile_shuffles_before_aggregating(events):
    profile_df = quality.profile_data_quality(events.where("row_id < 16014"), "t")
    assert get_plan_operators(profile_df)[0] == "Exchange"
    assert profile_df.first() == ("t", 16_014, 14 / (6 * 16_014), 7 / 16_014)


def test_usage_features_shuffle_size_stays_close_to_id_only_baseline(spark):
    sessions_df = spark.range(40_000, numPartitions=2).selectExpr(
        "string(id DIV 200) AS customer_id",
        "string(id) AS session_id",
        "timestampadd(SECOND, pmod(hash(id), 500000), timestamp_ntz'2026-01-09') AS event_time",
        "'billing' AS feature_name",
        "pmod(hash(id, 1), 5000) / 100 AS duration_minutes",
        "pmod(hash(id, 2), 50) AS events_in_session",
    )
    usage_df = activity.compute_usage_and_volume(sessions_df, datetime(2026, 1, 15))
    id_only_bytes = measure_shuffle_bytes(
        spark,
        sessions_df.select("customer_id", "session_id")
        .repartition(4, "session_id")
        .toArrow,
    )
    assert 0 < measure_shuffle_bytes(spark, usage_df.collect) < 1.6 * id_only_bytes
    assert usage_df.groupBy(
        "sessions_last_30d", "active_days_last_30d"
    ).count().collect() == [(200, 6, 200)]
