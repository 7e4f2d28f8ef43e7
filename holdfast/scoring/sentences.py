"""Explanation messages: one sentence per factor, stating the feature's value and its effect on churn risk."""

from collections import defaultdict
from decimal import Decimal

from holdfast.functions.sql import case_when, is_in, literal, lookup

RISK, PROTECTIVE = "risk", "protective"
_EFFECT_SUFFIXES = {
    RISK: ", which raises the churn risk.",
    PROTECTIVE: ", which lowers the churn risk.",
}

# Message template and number format per feature. Unlisted features get a generic message without the value.
_FEATURE_TEMPLATES = {
    "recency_days": ("The last activity was {} days ago", "0"),
    "sessions_last_30d": ("There were {} sessions in the last 30 days", "0"),
    "feature_adoption_ratio": ("Feature adoption stands at {}", "0%"),
    "activity_trend_slope": ("Sessions are changing by {} a week", "0.00"),
    "engagement_score": ("The engagement score is {}", "0.0"),
    "failed_transactions_180d": ("{} payments failed in the last 180 days", "0"),
    "avg_payment_delay_days": ("Payments arrive {} days late on average", "0.0"),
    "tickets_90d": ("{} support tickets were opened in the last 90 days", "0"),
    "avg_resolution_hours": ("Support takes {} hours to resolve a ticket", "0.0"),
    "avg_ticket_csat": ("Support is rated {} out of 5", "0.0"),
    "churn_risk_heuristic": ("The rule-based risk score is {}", "0.00"),
    "monthly_revenue": ("Monthly revenue is {}", "0.00"),
    "monthly_margin": ("The monthly margin is {}", "0.00"),
    "revenue_per_minute": ("Revenue per minute is {}", "0.000"),
    "perc_change_minutes": ("Usage changed by {} minutes on the period before", "0"),
    "perc_change_revenues": ("Revenue changed by {} on the period before", "0"),
    "call_problem_rate": ("The call problem rate is {}", "0.00%"),
    "months_in_service": ("The subscriber has been in service for {} months", "0"),
    "current_equipment_days": ("The current device is {} days old", "0"),
    "retention_pressure_score": ("The retention pressure score is {}", "0"),
    "active_sub_ratio": ("The ratio of active subscriptions is {}", "0.00"),
}


def format_numeric(value: str, pattern: str) -> str:
    """Build SQL that formats a number using a pattern such as '0.0' or '0%', yielding null on overflow.

    Uses half-even rounding. Unlike ``format_number``, this avoids the overhead of a formatter object.
    """
    digits, percent, _ = pattern.partition("%")
    quantum = Decimal(1).scaleb(Decimal(digits).as_tuple().exponent)
    scaled_expr = f"try_cast(rint({value} * {literal(float((100 if percent else 1) / quantum))}) AS bigint)"
    return f"(string({scaled_expr} * {quantum}) || {literal(percent)})"


def format_factor_message(factor: str, kind_expr: str) -> str:
    """Build SQL for the message describing a (``feature``, ``value``) struct. Both arguments are SQL expressions."""
    feature = f"{factor}.feature"
    fragments = {
        name: text.split("{}") for name, (text, _) in _FEATURE_TEMPLATES.items()
    }
    prefix, suffix = (
        lookup(feature, {name: parts[i] for name, parts in fragments.items()})
        for i in (0, 1)
    )
    features_by_format = defaultdict(list)
    for name, (_, pattern) in _FEATURE_TEMPLATES.items():
        features_by_format[format_numeric(f"{factor}.value", pattern)].append(name)
    formatted_value = case_when(
        (is_in(feature, names), expr) for expr, names in features_by_format.items()
    )
    fallback_message = f"'The value of ' || {feature} || ' stands out'"
    effect = case_when(
        (f"{kind_expr} = {literal(kind)}", literal(text))
        for kind, text in _EFFECT_SUFFIXES.items()
    )
    return f"coalesce({prefix} || {formatted_value} || {suffix}, {fallback_message}) || {effect}"


def format_factor_messages(factors: str, kind: str) -> str:
    """Build SQL that maps an array of risk or protective factors to their messages."""
    return f"transform({factors}, factor -> {format_factor_message('factor', literal(kind))})"
