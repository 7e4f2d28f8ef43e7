"""Map churn probabilities to risk segments and retention actions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.sql import case_when, literal, struct, with_columns
from holdfast.functions.text import md5_bucket
from holdfast.models.inputs import CATEGORICAL, NUMERIC, column_kinds
from holdfast.settings import TELECOM, RiskThresholds

HIGH_RISK = "high_risk"
MEDIUM_RISK = "medium_risk"
LOW_RISK = "low_risk"
CONTROL_PERCENT = 50
DEFAULT_RATIONALE = "General churn risk threshold exceeded."
# Subscriber actions are only proposed for manual review and are not part of an experiment.
REVIEW_QUEUE = {
    "channel": "review_queue",
    "experiment_group": "not_applicable",
    "status": "proposed",
}


@dataclass(frozen=True)
class ActionRule:
    """An action for a risk segment, with an optional (feature, operator, value) condition."""

    segment: str | None
    test: tuple[str, str, float | str] | None
    action: str
    channel: str = REVIEW_QUEUE["channel"]
    payload: tuple[str, int | str] = ("source", TELECOM)
    rationale: str = ""


# Action rules for each source, in priority order. The first matching rule applies.
PRODUCT_ACTION_RULES = (
    ActionRule(
        HIGH_RISK,
        ("payment_risk_flag", "=", 1),
        "discount_offer",
        "email",
        ("offer_percent", 15),
    ),
    ActionRule(
        HIGH_RISK,
        ("support_risk_flag", "=", 1),
        "support_outreach",
        "phone",
        ("owner", "customer_success"),
    ),
    ActionRule(
        HIGH_RISK,
        ("feature_adoption_ratio", "<", 0.35),
        "onboarding_reactivation",
        "email",
        ("journey", "feature_adoption"),
    ),
    ActionRule(
        HIGH_RISK, None, "executive_checkin", "phone", ("owner", "retention_team")
    ),
    ActionRule(
        MEDIUM_RISK,
        ("activity_decay_flag", "=", 1),
        "reminder_email",
        "email",
        ("template", "usage_drop_detected"),
    ),
    ActionRule(
        MEDIUM_RISK,
        ("feature_adoption_ratio", "<", 0.5),
        "feature_nudge",
        "in_app",
        ("feature_pack", "high_value_features"),
    ),
    ActionRule(MEDIUM_RISK, None, "value_recap", "email", ("template", "roi_summary")),
    ActionRule(
        LOW_RISK,
        ("customer_segment", "=", "power_user"),
        "upsell_opportunity",
        "email",
        ("offer", "premium_addon"),
    ),
    ActionRule(
        LOW_RISK, None, "loyalty_nurture", "email", ("template", "customer_story")
    ),
)
CONTROL_GROUP_RULE = ActionRule(
    None,
    None,
    "holdout_control",
    "none",
    ("note", "A/B control group - no intervention"),
)
TELECOM_ACTION_RULES = (
    ActionRule(
        HIGH_RISK,
        ("retention_pressure_score", ">", 0),
        "priority_retention_callback",
        rationale="Customer already shows retention friction and remains high risk.",
    ),
    ActionRule(
        HIGH_RISK,
        ("monthly_margin", ">", 20),
        "discount_offer",
        rationale="High-value customer with elevated churn probability.",
    ),
    ActionRule(
        HIGH_RISK,
        None,
        "service_quality_outreach",
        rationale="High churn risk with likely service-quality friction.",
    ),
    ActionRule(
        MEDIUM_RISK,
        ("high_call_problem_flag", "=", 1),
        "proactive_support_checkin",
        rationale="Call-quality issues and medium churn risk.",
    ),
    ActionRule(
        MEDIUM_RISK,
        None,
        "loyalty_nudge",
        rationale="Medium churn risk; reinforce plan value before churn accelerates.",
    ),
    ActionRule(
        LOW_RISK,
        None,
        "upsell_or_cross_sell",
        rationale="Low churn risk; focus on account expansion.",
    ),
)


def risk_segment(probability: str, thresholds: RiskThresholds) -> str:
    """Return a SQL expression that maps a probability to its risk segment."""
    segment_thresholds = {HIGH_RISK: thresholds.high, MEDIUM_RISK: thresholds.medium}
    cases = (
        (f"{probability} >= {literal(threshold)}", literal(segment))
        for segment, threshold in segment_thresholds.items()
    )
    return case_when(cases, literal(LOW_RISK))


def experiment_group(customer_id: str, batch_id: str) -> str:
    """Return a SQL expression that assigns an A/B group by hashing the customer and batch ids, so reruns are stable."""
    bucket = md5_bucket(f"{customer_id} || {literal(f':{batch_id}')}", 100)
    return f"if({bucket} < {CONTROL_PERCENT}, 'control', 'treatment')"


def with_product_action(
    explained_df: DataFrame, thresholds: RiskThresholds, batch_id: str
) -> DataFrame:
    """Assign a retention action to each scored customer. Expects ``risk_factors`` to include messages.

    Actions are suppressed for at-risk customers in the control group so the treatment effect can be measured.
    """
    assignment_exprs = {
        "risk_segment": risk_segment("churn_probability", thresholds),
        "experiment_group": experiment_group("customer_id", batch_id),
    }
    is_suppressed = (
        f"experiment_group = 'control' AND risk_segment <> {literal(LOW_RISK)}"
    )
    rationale_expr = "array_join(slice(risk_factors.message, 1, 2), '; ')"
    return _apply_action_rules(
        with_columns(explained_df, assignment_exprs),
        [
            (is_suppressed, CONTROL_GROUP_RULE),
            *_build_rule_conditions(explained_df, PRODUCT_ACTION_RULES),
        ],
        status=f"if({is_suppressed}, 'suppressed', 'queued')",
        rationale=f"if(size(risk_factors) > 0, {rationale_expr}, {literal(DEFAULT_RATIONALE)})",
    )


def with_telecom_action(scored_df: DataFrame, thresholds: RiskThresholds) -> DataFrame:
    """Propose a retention action for each scored subscriber."""
    segmented_df = with_columns(
        scored_df, {"risk_segment": risk_segment("churn_probability", thresholds)}
    )
    review_exprs = {column: literal(value) for column, value in REVIEW_QUEUE.items()}
    return _apply_action_rules(
        segmented_df,
        _build_rule_conditions(scored_df, TELECOM_ACTION_RULES),
        **review_exprs,
    )


def _build_rule_conditions(
    df: DataFrame, rules: Sequence[ActionRule]
) -> list[tuple[str, ActionRule]]:
    """Return (SQL condition, rule) pairs, skipping rules whose feature is missing from ``df`` or has the wrong type."""
    kinds, rule_conditions = column_kinds(df), []
    for rule in rules:
        condition = f"risk_segment = {literal(rule.segment)}"
        if rule.test:
            feature, operator, value = rule.test
            if kinds.get(feature) != (
                CATEGORICAL if isinstance(value, str) else NUMERIC
            ):
                continue
            condition += f" AND {feature} {operator} {literal(value)}"
        rule_conditions.append((condition, rule))
    return rule_conditions


def _build_action_literals(rule: ActionRule) -> dict[str, str]:
    key, value = rule.payload
    column_values = {
        "recommended_action": rule.action,
        "channel": rule.channel,
        "payload_key": key,
        "payload_value": str(value),
        "payload_json": json.dumps({key: value}),
        "rationale": rule.rationale,
    }
    return {column: literal(text) for column, text in column_values.items()}


def _apply_action_rules(
    df: DataFrame, rule_conditions: Sequence[tuple[str, ActionRule]], **overrides: str
) -> DataFrame:
    action_struct = case_when(
        (condition, struct(**_build_action_literals(rule)))
        for condition, rule in rule_conditions
    )
    field_exprs = {
        column: f"_play.{column}"
        for column in _build_action_literals(CONTROL_GROUP_RULE)
    }
    return with_columns(
        with_columns(df, {"_play": action_struct}), field_exprs | overrides
    ).drop("_play")
