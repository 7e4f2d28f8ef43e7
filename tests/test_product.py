"""Tests for data cleaning and customer features against hand-computed examples."""

from datetime import datetime
from math import nan

import numpy as np
import pytest

from holdfast.product import cleaning, quality, queries
from holdfast.product.cleaning import (
    ACTIVITY,
    CUSTOMERS,
    EXPORTS,
    TICKETS,
    TRANSACTIONS,
    ProductTables,
)
from holdfast.product.features import build_feature_table, with_segment, with_usage
from holdfast.sources.tables import read_table, create_small_dataframe
from tests.support import index_by_key, column, table

AS_OF = datetime(2026, 1, 15)


def test_first_record_per_customer_is_kept_and_normalised(spark):
    raw_rows = [
        {"customer_id": "a", "plan": "PRO-annual", "country": ""},
        {"customer_id": "a", "country": "de"},
        {},
    ]
    (row,) = cleaning.clean(table(spark, "customers", raw_rows), CUSTOMERS).collect()
    assert (row.plan, row.country) == ("Pro-Annual", "UNKNOWN")
    assert (row.status, row.acquisition_channel) == ("active", "unknown")
    assert row.monthly_revenue is None


def test_null_key_rows_contribute_to_statistics_before_being_dropped(spark):
    raw_rows = [
        *({"amount": amount} for amount in (10.0, nan, 1000.0, 20.0)),
        {"amount": 30.0, "customer_id": None},
    ]
    transactions_df = table(
        spark,
        "transaction_events",
        raw_rows,
        customer_id="a",
        transaction_time="2026-01-01",
    )
    # The median is 25; after imputation Q1 is 20 and Q3 is 30, so the IQR clipping bounds are 5 and 45.
    assert column(cleaning.clean(transactions_df, TRANSACTIONS), "amount") == [
        10.0,
        25.0,
        45.0,
        20.0,
    ]


def test_deduplication_compares_parsed_timestamps_and_raw_strings(spark):
    raw_rows = [
        {},
        {"event_time": "2026-01-01 00:00:00.000"},
        {"feature_name": "Billing"},
        {"session_id": ""},
    ]
    defaults = {
        "customer_id": "a",
        "session_id": "s",
        "feature_name": "billing",
        "event_time": "2026-01-01",
    }
    events_df = table(spark, "activity_events", raw_rows, **defaults)
    assert column(cleaning.clean(events_df, ACTIVITY), "row_id") == [1, 3]
    dropped_df = quality.find_dropped_rows(events_df, ACTIVITY).select(
        "row_id", "reason", "first_row_id"
    )
    assert sorted(dropped_df.collect()) == [
        (2, "repeat", 1),
        (4, "missing_session_id", None),
    ]


def test_all_null_satisfaction_scores_default_to_scale_midpoint(spark):
    tickets_df = table(
        spark,
        "support_tickets",
        [{"ticket_id": "t", "customer_id": "a", "opened_at": "2026-01-01"}],
    )
    assert column(cleaning.clean(tickets_df, TICKETS), "satisfaction_score") == [3.0]


def test_quality_profile_ignores_row_ids_and_handles_empty_table(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a", None), (2, "a", None), (3, "b", 1), (4, "c", 1)],
        "row_id int, x string, y int",
    )
    assert quality.profile_data_quality(df, "t").first() == ("t", 4, 0.25, 0.25)
    assert quality.profile_data_quality(df.limit(0), "t").first() == ("t", 0, 0.0, 0.0)


def test_quarantine_contains_all_dropped_rows_with_raw_values(spark, tables, warehouse):
    queries.dropped_rows_audit(spark, tables, warehouse)
    for export in EXPORTS:
        raw_df = read_table(spark, tables, export.name)
        quarantined_df = warehouse.current("quarantine").read(export.name)
        assert quarantined_df.select(*raw_df.columns).exceptAll(raw_df).isEmpty()
        assert (
            quarantined_df.count()
            + cleaning.clean_except_measure(raw_df, export).count()
            == raw_df.count()
        )


@pytest.fixture(scope="module")
def two_customers(spark):
    event = {
        "event_time": "2026-01-11",
        "session_id": "s",
        "duration_minutes": 12.0,
        "events_in_session": 4,
    }
    ticket = {
        "ticket_id": "t",
        "opened_at": "2026-01-03",
        "resolved_at": "2026-01-04 12:00:00",
    }
    customers = [
        {"customer_id": "busy", "signup_date": "2025-01-01"},
        {"customer_id": "idle", "status": "Churned"},
    ]
    raw_tables = ProductTables(
        table(spark, "customers", customers, monthly_revenue=40.0),
        table(spark, "activity_events", [event], customer_id="busy"),
        table(
            spark,
            "transaction_events",
            [{"transaction_time": "2026-01-02", "amount": 31.0}],
            customer_id="busy",
        ),
        table(
            spark,
            "support_tickets",
            [ticket],
            customer_id="busy",
            satisfaction_score=4.5,
        ),
    )
    return index_by_key(
        build_feature_table(cleaning.clean_all(raw_tables), AS_OF), "customer_id"
    )


def test_features_for_customer_with_one_event_of_each_type(two_customers):
    expected = {
        "tenure_days": 379,
        "cohort_month": "2025-01",
        "recency_days": 4,
        "sessions_last_30d": 1,
        "active_days_last_30d": 1,
        "frequency_per_week": 1 / 12,
        "duration_minutes_last_30d": 12.0,
        "feature_adoption_ratio": 1 / 6,
        "drop_off_points": 5,
        "activity_trend_slope": 3.5 / 42,
        "monetary_value_90d": 31.0,
        "avg_resolution_hours": 36.0,
        "avg_ticket_csat": 4.5,
        "target_churn": 0,
        "engagement_score": 0.35 + 0.2 + 5 + 2 + 7 / 42,
        "churn_risk_heuristic": 0.35 * 4 / 60 + 0.2 * 5 / 6 + 0.1 / 4,
        "customer_segment": "dormant_user",
    }
    assert {name: two_customers["busy"][name] for name in expected} == pytest.approx(
        expected
    )


def test_features_for_customer_without_events(two_customers):
    expected = {
        "tenure_days": None,
        "cohort_month": "NaT",
        "recency_days": 999,
        "drop_off_points": 6,
        "engagement_score": 0.0,
        "avg_invoice_amount": 40.0,
        "avg_ticket_csat": 4.0,
        "churn_risk_heuristic": 0.55,
        "target_churn": 1,
    }
    assert {name: two_customers["idle"][name] for name in expected} == pytest.approx(
        expected
    )


def test_activity_trend_matches_least_squares_slope(spark, tables):
    for row in queries.activity_trend(spark, tables).collect():
        assert row.activity_trend_slope == pytest.approx(
            np.polyfit(range(8), row.weekly_sessions, 1)[0], abs=1e-9
        )


def test_usage_counts_distinct_days_sessions_and_features(spark):
    events_df = spark.range(400).selectExpr(
        "'a' AS customer_id",
        "TIMESTAMP_NTZ '2025-12-16 13:00:00' + make_dt_interval(id % 100) AS event_time",
        "string(id % 7) AS session_id",
        "if(id % 2 = 0, 'billing', string(id % 40)) AS feature_name",
    )
    usage = with_usage(
        events_df.select("customer_id").distinct(), events_df, datetime(2026, 1, 15, 12)
    ).first()
    assert (
        usage.active_days_last_30d,
        usage.sessions_last_30d,
        usage.feature_usage_count_90d,
    ) == (100, 7, 21)


def test_power_segment_takes_precedence_over_dormant_and_thresholds_are_inclusive(
    spark,
):
    rows = [
        (1, 9, 1.0, 0.6, 30),
        (2, 9, 1.0, 0.5, 21),
        (3, 9, 1.0, 0.5, 22),
        (4, 1, 1.0, 1.0, 0),
    ]
    schema = """
        row_id int, sessions_last_30d int, frequency_per_week double, feature_adoption_ratio double, recency_days int"""
    segments = column(
        with_segment(create_small_dataframe(spark, rows, schema)), "customer_segment"
    )
    assert segments == ["power_user", "active_user", "dormant_user", "dormant_user"]


def test_activity_trend_prunes_unused_columns(spark, tables, capsys):
    queries.activity_trend(spark, tables).explain("formatted")
    read_schemas = " ".join(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    )
    assert (
        "session_id" in read_schemas
        and "duration_minutes" not in read_schemas
        and "monthly_revenue" not in read_schemas
    )
