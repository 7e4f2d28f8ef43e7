"""Build human-readable customer and subscriber summary cards for outreach teams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdfast.functions.sql import array, literal, aliased_columns, struct, with_columns
from holdfast.reports.logs import PROBABILITY_OR_NULL
from holdfast.reports.portfolio import with_model_or_rule_explanation, with_prediction
from holdfast.scoring.explanations import compute_portfolio_quartiles, with_rule_factors
from holdfast.scoring.sentences import (
    PROTECTIVE,
    RISK,
    format_numeric,
    format_factor_messages,
)
from holdfast.settings import PRODUCT, TELECOM

# Snapshot fields for each model source, mapping a display label to the SQL expression for its value.
PRODUCT_SNAPSHOT = {
    "Plan": "plan",
    "Segment": "customer_segment",
    "Engagement score": format_numeric("engagement_score", "0.0"),
    "Days since last activity": format_numeric("recency_days", "0"),
    "Sessions in 30 days": format_numeric("sessions_last_30d", "0"),
    "Feature adoption": format_numeric("feature_adoption_ratio", "0%"),
    "Tickets in 90 days": format_numeric("tickets_90d", "0"),
}
TELECOM_SNAPSHOT = {
    "Credit rating": "credit_rating_grouped",
    "Months in service": format_numeric("months_in_service", "0"),
    "Tenure band": "service_tenure_band",
    "Monthly revenue": format_numeric("monthly_revenue", "0.00"),
    "Monthly margin": format_numeric("monthly_margin", "0.00"),
    "Call problem rate": format_numeric("call_problem_rate", "0.00%"),
    "Device age": "equipment_age_bucket",
}


def build_customer_cards(
    features_df: DataFrame, latest_df: DataFrame, report_df: DataFrame
) -> DataFrame:
    """Build one card per row of the feature table."""
    explained_df = with_model_or_rule_explanation(features_df, latest_df)
    return _render_cards(
        with_prediction(explained_df, report_df, PRODUCT), PRODUCT, PRODUCT_SNAPSHOT
    )


def build_subscriber_cards(
    subscribers_df: DataFrame, portfolio_df: DataFrame, report_df: DataFrame
) -> DataFrame:
    """Build one card per subscriber, with rule-based explanations using the current portfolio's quartiles."""
    predictions_df = with_prediction(subscribers_df, report_df, TELECOM)
    explained_df = with_rule_factors(
        predictions_df, TELECOM, compute_portfolio_quartiles(portfolio_df, TELECOM)
    )
    explanation_exprs = {
        "explanation_mode": "'rule_based'",
        "risk_messages": format_factor_messages("risk_factors", RISK),
        "protective_messages": format_factor_messages("protective_factors", PROTECTIVE),
    }
    return _render_cards(
        with_columns(explained_df, explanation_exprs), TELECOM, TELECOM_SNAPSHOT
    )


def _format_label(code_expr: str) -> str:
    return f"initcap(replace({code_expr}, '_', ' '))"


def _format_section(title: str, lines_expr: str) -> str:
    bullets_expr = f"if(cardinality({lines_expr}) > 0, array_join({lines_expr}, '\\n- '), 'Nothing stands out.')"
    return f"{literal(title)} || '\\n- ' || {bullets_expr}"


def _render_cards(
    df: DataFrame, model_source: str, snapshot_fields: Mapping[str, str]
) -> DataFrame:
    snapshot_exprs = (
        struct(label=literal(label), value=f"coalesce({expr}, 'unknown')")
        for label, expr in snapshot_fields.items()
    )
    card_fields_df = df.select(
        *aliased_columns(model_source=literal(model_source)),
        "customer_id",
        "churn_probability",
        *aliased_columns(
            risk_label=_format_label("risk_segment"),
            action_label=_format_label(
                "if(recommended_action = '', 'review', recommended_action)"
            ),
        ),
        "rationale",
        *aliased_columns(snapshot=array(snapshot_exprs)),
        "explanation_mode",
        "risk_messages",
        "protective_messages",
    )
    probability_expr = f"coalesce({format_numeric(PROBABILITY_OR_NULL, '0.0%')} || ' chance of churn', 'not scored')"
    section_exprs = (
        f"customer_id || ': ' || risk_label || ' (' || {probability_expr} || ')'",
        "'Recommended action: ' || action_label",
        "if(rationale = '', NULL, 'Rationale: ' || rationale)",
        _format_section(
            "Snapshot", "transform(snapshot, line -> line.label || ': ' || line.value)"
        ),
        _format_section("Risk factors", "risk_messages"),
        _format_section("Protective factors", "protective_messages"),
    )
    return with_columns(
        card_fields_df, {"card": f"concat_ws('\\n', {', '.join(section_exprs)})"}
    )
