"""Explicit schemas for all inputs. Schema inference is never used."""

# All of these columns arrive as strings in the carrier's subscriber file.
TELECOM_NUMERIC_COLUMNS = (
    "monthly_revenue",
    "monthly_minutes",
    "total_recurring_charge",
    "director_assisted_calls",
    "overage_minutes",
    "roaming_calls",
    "perc_change_minutes",
    "perc_change_revenues",
    "dropped_calls",
    "blocked_calls",
    "unanswered_calls",
    "customer_care_calls",
    "threeway_calls",
    "received_calls",
    "outbound_calls",
    "inbound_calls",
    "peak_calls_in_out",
    "off_peak_calls_in_out",
    "dropped_blocked_calls",
    "call_forwarding_calls",
    "call_waiting_calls",
    "months_in_service",
    "unique_subs",
    "active_subs",
    "handsets",
    "handset_models",
    "current_equipment_days",
    "age_hh1",
    "age_hh2",
    "retention_calls",
    "retention_offers_accepted",
    "referrals_made_by_subscriber",
    "income_group",
    "adjustments_to_credit_rating",
    "handset_price",
)
TELECOM_CATEGORICAL_COLUMNS = (
    "service_area",
    "children_in_hh",
    "handset_refurbished",
    "handset_web_capable",
    "truck_owner",
    "rv_owner",
    "homeownership",
    "buys_via_mail_order",
    "responds_to_mail_offers",
    "opt_out_mailings",
    "non_us_travel",
    "owns_computer",
    "has_credit_card",
    "new_cellphone_user",
    "not_new_cellphone_user",
    "owns_motorcycle",
    "made_call_to_retention_team",
    "credit_rating",
    "prizm_code",
    "occupation",
    "marital_status",
)
_TELECOM_SCHEMA = "row_id bigint, " + ", ".join(
    f"{column} string"
    for column in (
        "customer_id",
        "churn",
        *TELECOM_NUMERIC_COLUMNS,
        *TELECOM_CATEGORICAL_COLUMNS,
    )
)

SCHEMAS = {
    "customers": """
        row_id bigint, customer_id string, signup_date string, churned_at string, plan string, country string,
        monthly_revenue double, status string, acquisition_channel string""",
    "activity_events": """
        row_id bigint, customer_id string, event_time string, session_id string, feature_name string,
        duration_minutes double, events_in_session int""",
    "transaction_events": """
        row_id bigint, customer_id string, transaction_time string, amount double, status string, days_late int""",
    "support_tickets": """
        row_id bigint, ticket_id string, customer_id string, opened_at string, resolved_at string, priority string,
        category string, satisfaction_score double""",
    "telecom_train": _TELECOM_SCHEMA,
    "telecom_holdout": _TELECOM_SCHEMA,
    "validation_scores": """
        row_id bigint, customer_id string, churn int, logistic_regression double, random_forest double,
        boosted_shallow double, boosted_deep double""",
    "prediction_logs": """
        id bigint, prediction_time timestamp_ntz, customer_id string, model_source string, model_name string,
        model_version string, churn_probability double, risk_segment string, recommended_action string,
        explanation_json string, actual_churn int, batch_id string""",
    "retention_actions": """
        id bigint, created_at timestamp_ntz, customer_id string, churn_probability double, risk_segment string,
        action_type string, channel string, rationale string, payload_json string, experiment_group string,
        status string, batch_id string""",
    "scoring_requests": """
        request_id bigint, received_at timestamp_ntz, customer_id string, model_source string, features string,
        persist boolean""",
    "model_runs": """
        id bigint, run_timestamp timestamp_ntz, model_source string, model_name string, model_version string,
        metrics_json string""",
    "model_features": """
        feature string, model_source string, kind string, coefficient double, mean double, std double,
        missing_rate double, importance double, default_number double, default_text string,
        levels array<struct<category: string, coefficient: double>>""",
}
