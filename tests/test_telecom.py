"""Tests for telecom subscriber data preparation."""

import pytest

from holdfast.sources.scratch import materialize
from holdfast.telecom import preparation
from holdfast.telecom.preparation import HOLDOUT, TELECOM_FEATURES, TRAIN, Preparation
from tests.support import index_by_key, table

SUBSCRIBER = {
    "customer_id": "1",
    "churn": "Yes",
    "monthly_revenue": "31.5",
    "total_recurring_charge": " 30 ",
    "monthly_minutes": "-99",
    "dropped_calls": "2",
    "blocked_calls": "?",
    "customer_care_calls": "3",
    "months_in_service": "48",
    "current_equipment_days": "366",
    "retention_calls": "1",
    "retention_offers_accepted": "0",
    "made_call_to_retention_team": "Yes\t",
    "handset_price": "Unknown",
    "handsets": "-1",
    "handset_models": "1",
    "service_area": "NORTH7",
    "credit_rating": "A",
    "prizm_code": "Town",
    "marital_status": "nan",
    "homeownership": "Owner ",
}


@pytest.fixture(scope="module")
def prepared(spark):
    extra_train_rows = [
        {"credit_rating": rating, "monthly_revenue": "10"} for rating in "GGBCDEF"
    ]
    holdout_rows = [
        {
            "customer_id": "1",
            "credit_rating": "F",
            "months_in_service": "121",
            "monthly_revenue": "9",
        }
    ] * 9
    train_df = preparation.cast_subscriber_columns(
        preparation.with_dataset_split(
            table(spark, "telecom_train", [SUBSCRIBER, *extra_train_rows]), TRAIN
        )
    )
    holdout_df = preparation.cast_subscriber_columns(
        preparation.with_dataset_split(
            table(spark, "telecom_holdout", holdout_rows), HOLDOUT
        )
    )
    return materialize(Preparation.fit(train_df).apply(train_df.union(holdout_df)))


def test_feature_set_has_65_numeric_and_26_categorical_features(prepared):
    assert (
        len(set(TELECOM_FEATURES.numeric)),
        len(set(TELECOM_FEATURES.categorical)),
    ) == (65, 26)
    assert {*TELECOM_FEATURES.numeric, *TELECOM_FEATURES.categorical} <= set(
        prepared.columns
    )


def test_features_for_single_subscriber(prepared):
    row = index_by_key(prepared, "dataset_split", "row_id")[TRAIN, 1]
    expected = {
        "churn": 1,
        "monthly_margin": 1.5,
        "call_problem_volume": 5.0,
        "call_problem_rate": 0.05,
        "blocked_rate": None,
        "handset_model_density": None,
        "retention_pressure_score": 2.0,
        "handset_price_missing": 1,
        "service_tenure_band": "25_48m",
        "equipment_age_bucket": "12m_plus",
        "retention_but_no_accept_flag": 1,
        "high_value_customer": 1,
        "service_area_prefix": "NOR",
        "credit_prizm_combo": "A__Town",
        "marital_home_combo": "Unknown__Owner",
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_frequent_categories_and_high_value_threshold_are_fitted_on_training_data_only(
    prepared,
):
    categories = {row.credit_rating_grouped for row in prepared.collect()}
    row = index_by_key(prepared, "dataset_split", "row_id")[HOLDOUT, 1]
    assert categories == {*"GABCDE", "Other"}
    assert (
        row.credit_rating_grouped,
        row.high_value_customer,
        row.service_tenure_band,
    ) == ("Other", 0, "nan")


def test_subscriber_deduplication_keeps_first_holdout_row(prepared):
    (row,) = preparation.deduplicate_subscribers(prepared).collect()
    assert (row.dataset_split, row.row_id, row.source_rows) == (HOLDOUT, 1, 10)
    assert row.churn is None and row.monthly_minutes is None
