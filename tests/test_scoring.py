"""Tests for predictions, explanations, actions and scoring requests, using a linear model verifiable by hand."""

import json
import math
from dataclasses import replace

import pytest

from holdfast.models.churn_model import import_linear_models
from holdfast.reports.queries import customer_explorer_cards
from holdfast.scoring import actions, explanations
from holdfast.scoring.log import ScoringLog
from holdfast.scoring.requests import RequestScorer
from holdfast.scoring.scorer import score
from holdfast.settings import RiskThresholds
from holdfast.sources.tables import create_small_dataframe
from tests.support import index_by_key, column, table

CUSTOMER_SCHEMA = "customer_id string, recency_days int, tickets_90d int, plan string"


@pytest.fixture(scope="module")
def model(spark):
    levels = [
        {"category": "Pro", "coefficient": -0.5},
        {"category": "Pro", "coefficient": -0.25},
        None,
    ]
    features = [
        {"feature": "intercept", "kind": "intercept", "coefficient": -1.0},
        {
            "feature": "recency_days",
            "mean": 10.0,
            "std": 5.0,
            "default_number": 20.0,
            "importance": 0.2,
        },
        {"feature": "tickets_90d", "std": 0.0, "importance": 0.7},
        {"feature": "never delivered", "mean": 1.0},
        {
            "feature": "plan",
            "kind": "categorical",
            "default_text": "Pro",
            "levels": levels,
        },
    ]
    defaults = {
        "kind": "numeric",
        "coefficient": 1.0,
        "mean": 0.0,
        "std": 1.0,
        "missing_rate": 0.0,
        "importance": 0.0,
    }
    return import_linear_models(
        table(spark, "model_features", features, model_source="demo", **defaults)
    )["demo"]


def test_missing_inputs_use_defaults_and_extreme_inputs_saturate_probability(
    spark, model
):
    rows = [("gaps", None, None, None), ("new plan", 10, 2, "?")]
    rows += [("huge", 2**31 - 1, 0, "?"), ("tiny", -(2**31), 0, "?")]
    predictions = index_by_key(
        model.predict(
            model.align(create_small_dataframe(spark, rows, CUSTOMER_SCHEMA))
        ),
        "customer_id",
    )
    assert predictions["gaps"].churn_probability == pytest.approx(
        1 / (1 + math.exp(-(-1 + 2 - 1 - 0.75)))
    )
    assert (
        predictions["new plan"].churn_probability,
        predictions["new plan"].predicted_churn,
    ) == (0.5, 1)
    assert (
        predictions["huge"].churn_probability,
        predictions["tiny"].churn_probability,
    ) == (1.0, 0.0)


def test_nan_and_type_mismatches_are_treated_as_missing(spark, model):
    df = create_small_dataframe(
        spark, [(math.nan, "7", 3)], "recency_days double, tickets_90d string, plan int"
    )
    assert model.align(df).first()[:3] == (20.0, 0.0, "Pro")


def collect_factors(explained_df):
    rows = (
        explanations.explode_factors(explained_df, ["customer_id"])
        .orderBy("kind", "factor_rank")
        .collect()
    )
    return [(row.kind, row.feature, row.impact, row.is_fallback) for row in rows], [
        row.message for row in rows
    ]


def test_linear_factors_break_ties_by_name_and_include_messages(spark, model):
    aligned_df = model.align(
        create_small_dataframe(spark, [("a", 20, 2, "Pro")], CUSTOMER_SCHEMA)
    )
    factors, messages = collect_factors(
        explanations.with_linear_factors(aligned_df, model.explainer)
    )
    assert factors == [
        ("protective", "never delivered", -1.0, False),
        ("protective", "plan", -0.75, False),
        ("risk", "recency_days", 2.0, False),
        ("risk", "tickets_90d", 2.0, False),
    ]
    assert messages[1] == "The value of plan stands out, which lowers the churn risk."
    assert (
        messages[2] == "The last activity was 20 days ago, which raises the churn risk."
    )


def test_model_without_explainer_uses_baseline_with_fallback_factors(spark, model):
    aligned_df = model.align(
        create_small_dataframe(spark, [("a", 0, 0, "Pro")], CUSTOMER_SCHEMA)
    )
    factors, _ = collect_factors(
        explanations.with_model_factors(aligned_df, replace(model, explainer=None))
    )
    assert factors == [
        ("protective", "recency_days", 0.4, False),
        ("risk", "tickets_90d", 0.7, True),
        ("risk", "recency_days", 0.2, True),
    ]


def test_risk_segment_lower_bounds_are_inclusive(spark):
    df = create_small_dataframe(
        spark, enumerate([0.39999, 0.4, 0.69999, 0.7]), "row_id int, p double"
    )
    assert column(df, actions.risk_segment("p", RiskThresholds())) == [
        "low_risk",
        *["medium_risk"] * 2,
        "high_risk",
    ]


def test_actions_are_suppressed_only_for_at_risk_control_group(spark):
    predictions_df = spark.range(2000).selectExpr(
        "string(id) AS customer_id",
        "if(id % 2 = 0, 0.82D, 0.1D) AS churn_probability",
        "1 AS payment_risk_flag",
        "transform(slice(array('a', 'b', 'c'), 1, id % 4), text -> struct(text AS message)) AS risk_factors",
    )
    actions_pdf = actions.with_product_action(
        predictions_df, RiskThresholds(), "b1"
    ).toPandas()
    cases_pdf = actions_pdf[
        ["risk_segment", "experiment_group", "recommended_action", "status"]
    ]
    assert set(cases_pdf.itertuples(index=False)) == {
        ("high_risk", "control", "holdout_control", "suppressed"),
        ("high_risk", "treatment", "discount_offer", "queued"),
        ("low_risk", "control", "loyalty_nurture", "queued"),
        ("low_risk", "treatment", "loyalty_nurture", "queued"),
    }
    assert (actions_pdf.experiment_group == "control").mean() == pytest.approx(
        0.5, abs=0.05
    )
    assert list(actions_pdf.rationale[:4]) == [
        actions.DEFAULT_RATIONALE,
        "a",
        "a; b",
        "a; b",
    ]
    assert set(
        actions_pdf[actions_pdf.recommended_action == "discount_offer"].payload_json
    ) == {'{"offer_percent": 15}'}


def test_batch_writes_are_idempotent_in_prediction_and_action_logs(
    spark, model, warehouse
):
    log = ScoringLog(warehouse)
    customers_df = create_small_dataframe(
        spark, [("a", 21, 0, "?"), ("b", 0, 0, "?")], CUSTOMER_SCHEMA
    )
    for batch_id in ("b1", "b2", "b2"):
        log.write_batch(score(customers_df, model, batch_id), "demo", batch_id)
    predictions = index_by_key(log.predictions(), "id")
    logged_actions = index_by_key(log.actions(), "id")
    assert len(predictions) == 4 and predictions.keys() == logged_actions.keys()
    assert [predictions[key].batch_id for key in sorted(predictions)] == [
        "b1",
        "b1",
        "b2",
        "b2",
    ]
    prediction = next(row for row in predictions.values() if row.customer_id == "a")
    assert prediction.churn_probability == 0.5498
    (factor,) = json.loads(prediction.explanation_json)
    assert (factor["feature"], factor["impact"]) == ("recency_days", 2.2)


def test_each_request_gets_one_response_and_invalid_requests_do_not_fail_batch(
    spark, model
):
    # The malformed JSON is synthetic test data.
    requests = [
        {"customer_id": "a"},
        {
            "features": '{"recency_days": "15", "tickets_90d": 1, "plan": "?", "unknown": [1]}',
            "model_source": "auto",
        },
        {"customer_id": "nobody", "features": '{"recency_days": 1}'},
        {"customer_id": "a", "model_source": "telecom"},
        {"customer_id": "", "features": '{"recency_days": '},
        {"request_id": 1, "customer_id": "a"},
    ]
    scorer = RequestScorer(
        {"demo": model},
        {"demo": create_small_dataframe(spark, [("a", 15, 1, "?")], CUSTOMER_SCHEMA)},
        active="demo",
    )
    responses_df = scorer.answer(table(spark, "scoring_requests", requests)).orderBy(
        "request_id"
    )
    assert responses_df.select(
        "customer_id", "outcome", "churn_probability"
    ).collect() == [
        ("a", "lookup", 0.5),
        ("adhoc-customer", "inline", 0.5),
        ("nobody", "not_found", None),
        ("a", "unknown_source", None),
        (None, "invalid", None),
    ]


def test_requests_are_rejected_when_no_model_is_registered(spark):
    responses_df = RequestScorer({}, {}, active=None).answer(
        table(spark, "scoring_requests", [{"customer_id": "a"}])
    )
    assert responses_df.select(
        "outcome", "churn_probability", "risk_factors"
    ).collect() == [("unknown_source", None, None)]


def test_each_customer_and_subscriber_has_one_formatted_explorer_card(
    spark, tables, features
):
    cards = index_by_key(
        customer_explorer_cards(spark, tables), "model_source", "customer_id"
    )
    assert {customer_id for source, customer_id in cards if source == "demo"} == set(
        index_by_key(features, "customer_id")
    )
    assert cards["demo", "ODD-1"].card.startswith(
        "ODD-1: High Risk (90.0% chance of churn)\nRecommended action: Write"
    )
    assert "- Days since last activity: 0" in cards["demo", "ODD-1"].card
    assert (
        "(not scored)" in cards["telecom", "77"].card
        and "- Months in service: 121" in cards["telecom", "77"].card
    )
