"""Per-customer explanations: the factors that increase or decrease churn risk.

There are three methods: linear model contributions, z-scores against the training baseline, and
fixed rules based on portfolio quartiles. Each adds ``risk_factors`` and ``protective_factors``,
arrays of up to three (feature, impact, value) structs. Factors are selected with row-level
expressions, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from holdfast.functions.numbers import finite_or_null, round_to_nine_decimals
from holdfast.functions.sql import (
    all_matches,
    array,
    literal,
    aliased_columns,
    struct,
    with_columns,
)
from holdfast.functions.text import parse_json
from holdfast.models.churn_model import ChurnModel
from holdfast.models.classifiers import LinearClassifier
from holdfast.models.inputs import NUMERIC, MIN_STD
from holdfast.operators.quantiles import Distribution, describe
from holdfast.scoring.sentences import PROTECTIVE, RISK, format_factor_message
from holdfast.settings import PRODUCT, TELECOM
from holdfast.sources.reports import REPORT_DECIMALS

TOP_FACTORS = 3
Z_SCORE_THRESHOLD = 0.5

HIGH, LOW = 1, -1
# Features compared with the baseline, and whether high or low values indicate risk.
RISK_DIRECTION = {
    PRODUCT: {
        "recency_days": HIGH,
        "avg_payment_delay_days": HIGH,
        "tickets_90d": HIGH,
        "sessions_last_30d": LOW,
        "feature_adoption_ratio": LOW,
        "activity_trend_slope": LOW,
    },
    TELECOM: {
        "call_problem_rate": HIGH,
        "current_equipment_days": HIGH,
        "retention_pressure_score": HIGH,
        "perc_change_minutes": LOW,
        "perc_change_revenues": LOW,
        "monthly_margin": LOW,
        "months_in_service": LOW,
        "revenue_per_minute": LOW,
    },
}


@dataclass(frozen=True)
class Rule:
    """Compares a feature with a portfolio quartile, falling back to ``limit`` if the quartile is unset, 0 or undefined."""

    kind: str
    feature: str
    comparison: str
    limit: float
    quartile: float | None = None


# Portfolio rules for each source, in reporting order.
RULES = {
    PRODUCT: (
        Rule(RISK, "recency_days", ">=", 14, quartile=0.75),
        Rule(RISK, "sessions_last_30d", "<=", 6, quartile=0.25),
        Rule(RISK, "feature_adoption_ratio", "<=", 0.35, quartile=0.25),
        Rule(RISK, "tickets_90d", ">=", 2, quartile=0.75),
        Rule(RISK, "activity_trend_slope", "<", 0),
        Rule(PROTECTIVE, "engagement_score", ">=", 35, quartile=0.75),
        Rule(PROTECTIVE, "feature_adoption_ratio", ">=", 0.65, quartile=0.75),
        Rule(PROTECTIVE, "avg_ticket_csat", ">=", 4.0, quartile=0.75),
        Rule(PROTECTIVE, "avg_payment_delay_days", "<=", 1.0, quartile=0.25),
    ),
    TELECOM: (
        Rule(RISK, "perc_change_minutes", "<", -50),
        Rule(RISK, "perc_change_revenues", "<", -10),
        Rule(RISK, "call_problem_rate", ">=", 0.12, quartile=0.75),
        Rule(RISK, "retention_pressure_score", ">", 0),
        Rule(RISK, "current_equipment_days", ">=", 600, quartile=0.75),
        Rule(RISK, "monthly_margin", "<=", 0, quartile=0.25),
        Rule(PROTECTIVE, "months_in_service", ">=", 50, quartile=0.75),
        Rule(PROTECTIVE, "monthly_revenue", ">=", 60, quartile=0.75),
        Rule(PROTECTIVE, "call_problem_rate", "<=", 0.03, quartile=0.25),
        Rule(PROTECTIVE, "active_sub_ratio", ">=", 1),
    ),
}

_NO_FACTORS = (
    "cast(array() AS array<struct<feature: string, impact: double, value: double>>)"
)
_EMPTY_EXPLANATION = {"risk_factors": _NO_FACTORS, "protective_factors": _NO_FACTORS}


def _factor_struct(feature: str, impact: str, value: str) -> str:
    return struct(feature=feature, impact=f"double({impact})", value=f"double({value})")


def _take_top_factors(factors: str) -> str:
    return f"slice({factors}, 1, {TOP_FACTORS})"


def with_model_factors(aligned_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Add factors from the model's linear explainer, falling back to its training baseline if it has none."""
    return (
        with_linear_factors(aligned_df, model.explainer)
        if model.explainer
        else with_baseline_factors(aligned_df, model)
    )


def with_linear_factors(
    aligned_df: DataFrame, explainer: LinearClassifier
) -> DataFrame:
    """Add the factors with the largest positive and negative logit contributions, breaking ties by feature name.

    Only the numeric contributions are sorted, which is much cheaper than sorting structs. The highest
    and lowest values are then mapped back to their features.
    """
    if not explainer.inputs:
        return with_columns(aligned_df, _EMPTY_EXPLANATION)
    inputs = sorted(explainer.inputs, key=lambda model_input: model_input.feature)
    feature_names = array(literal(model_input.feature) for model_input in inputs)
    ranks = range(min(TOP_FACTORS, len(inputs)))
    array_exprs = {
        "_impacts": array(
            f"coalesce({explainer.contribution(model_input)}, 0D)"
            for model_input in inputs
        ),
        "_values": array(
            model_input.value if model_input.kind == NUMERIC else "double(NULL)"
            for model_input in inputs
        ),
    }
    top_impacts = {
        RISK: (">", [f"_sorted[{len(inputs) - 1 - rank}]" for rank in ranks]),
        PROTECTIVE: ("<", [f"_sorted[{rank}]" for rank in ranks]),
    }
    position_exprs, factor_exprs = {}, {}
    for kind, (operator, impacts) in top_impacts.items():
        position_exprs[f"_{kind}"] = array(_array_positions("_impacts", impacts))
        candidate_factors = array(
            _factor_struct(
                f"element_at({feature_names}, _{kind}[{rank}])",
                impact,
                f"element_at(_values, _{kind}[{rank}])",
            )
            for rank, impact in enumerate(impacts)
        )
        factor_count = " + ".join(f"int({impact} {operator} 0)" for impact in impacts)
        factor_exprs[f"{kind}_factors"] = (
            f"slice({candidate_factors}, 1, {factor_count})"
        )
    for exprs in (
        array_exprs,
        {"_sorted": "sort_array(_impacts)"},
        position_exprs,
        factor_exprs,
    ):
        aligned_df = with_columns(aligned_df, exprs)
    return aligned_df.drop(*array_exprs, "_sorted", *position_exprs)


def _array_positions(array_expr: str, sorted_values: Sequence[str]) -> list[str]:
    """Return a SQL expression for each sorted value's 1-based array position. Duplicates map to successive occurrences."""
    positions = [f"int(array_position({array_expr}, {sorted_values[0]}))"]
    for previous, value in pairwise(sorted_values):
        next_position = f"{positions[-1]} + array_position(slice({array_expr}, {positions[-1]} + 1, size({array_expr})), {value})"
        positions.append(
            f"int(if({value} = {previous}, {next_position}, array_position({array_expr}, {value})))"
        )
    return positions


def with_baseline_factors(aligned_df: DataFrame, model: ChurnModel) -> DataFrame:
    """Add factors for the most important features at least half a standard deviation from the training mean.

    Customers with no risk factors fall back to the most important features and are flagged with ``is_fallback``.
    """
    directions = RISK_DIRECTION[model.source]
    baseline_inputs = [
        model_input
        for model_input in model.by_importance()
        if model_input.kind == NUMERIC and model_input.feature in directions
    ]
    if not baseline_inputs:
        return with_columns(aligned_df, _EMPTY_EXPLANATION | {"is_fallback": "false"})

    risk_cases = []
    protective_cases = []
    fallback_factors = []
    for model_input in baseline_inputs:
        feature_name = literal(model_input.feature)
        importance = literal(model_input.importance)
        z_score = f"(({model_input.value} - {literal(model_input.mean)}) / {literal(max(model_input.std, MIN_STD))})"
        factor = _factor_struct(
            feature_name, f"abs({z_score}) * {importance}", model_input.value
        )
        risk_cases.append(
            (
                f"{directions[model_input.feature]} * {z_score} >= {Z_SCORE_THRESHOLD}",
                factor,
            )
        )
        protective_cases.append(
            (
                f"{-directions[model_input.feature]} * {z_score} >= {Z_SCORE_THRESHOLD}",
                factor,
            )
        )
        fallback_factors.append(
            _factor_struct(feature_name, importance, model_input.value)
        )
    is_fallback = f"NOT ({' OR '.join(condition for condition, _ in risk_cases)})"
    factor_exprs = {
        "risk_factors": _take_top_factors(
            f"if({is_fallback}, {array(fallback_factors)}, {all_matches(risk_cases)})"
        ),
        "protective_factors": _take_top_factors(all_matches(protective_cases)),
        "is_fallback": is_fallback,
    }
    return with_columns(aligned_df, factor_exprs)


def get_rule_features(source: str) -> list[str]:
    """Return the feature columns used by a source's rules."""
    return sorted({rule.feature for rule in RULES[source]})


def compute_portfolio_quartiles(
    portfolio: DataFrame, source: str
) -> dict[str, Distribution]:
    """Compute the quartiles used as thresholds by a source's rules."""
    return describe(
        portfolio,
        sorted({rule.feature for rule in RULES[source] if rule.quartile}),
        (0.25, 0.75),
    )


def with_rule_factors(
    df: DataFrame, source: str, quartiles: Mapping[str, Distribution] | None = None
) -> DataFrame:
    """Add factors for the first matching rules, treating nulls as 0. Quartiles are computed from ``df`` by default."""
    quartiles = quartiles or compute_portfolio_quartiles(df, source)

    def build_case(rule: Rule) -> tuple[str, str]:
        value = f"coalesce(double({rule.feature}), 0D)"
        threshold = (
            rule.quartile and quartiles[rule.feature].quantile(rule.quartile)
        ) or rule.limit
        condition = f"{round_to_nine_decimals(value)} {rule.comparison} {round_to_nine_decimals(literal(float(threshold)))}"
        return condition, _factor_struct(literal(rule.feature), "NULL", value)

    factor_exprs = {
        f"{kind}_factors": _take_top_factors(
            all_matches(build_case(rule) for rule in RULES[source] if rule.kind == kind)
        )
        for kind in (RISK, PROTECTIVE)
    }
    return with_columns(df, factor_exprs)


def explode_factors(explained_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode to one row per factor, with the key columns, kind, factor_rank, feature, impact, is_fallback and message."""
    factor_columns = aliased_columns(
        risks="size(risk_factors)",
        stands_in="is_fallback" if "is_fallback" in explained_df.columns else "false",
        factors="concat(risk_factors, protective_factors)",
    )
    # With plain posexplode, Spark would infer a filter on the array size and evaluate each array twice.
    exploded_df = explained_df.select(*key, *factor_columns).selectExpr(
        "*", "posexplode_outer(factors) AS (place, factor)"
    )
    kind = f"if(place < risks, {literal(RISK)}, {literal(PROTECTIVE)})"
    output_columns = aliased_columns(
        kind=kind,
        factor_rank="if(place < risks, place, place - risks) + 1",
        feature="factor.feature",
        impact="factor.impact",
        is_fallback="stands_in AND place < risks",
        message=format_factor_message("factor", kind),
    )
    return exploded_df.filter("place IS NOT NULL").select(*key, *output_columns)


def format_risk_factors(factors: str) -> str:
    """Return a SQL expression that formats risk factors for logs and responses: feature, rounded impact and message."""
    impact = f"round(factor.impact, {REPORT_DECIMALS})"
    message = format_factor_message("factor", literal(RISK))
    return f"transform({factors}, factor -> {struct(feature='factor.feature', impact=impact, message=message)})"


def with_saved_factors(predictions: DataFrame) -> DataFrame:
    """Parse ``explanation_json`` into ``saved_factors``, which is empty unless the JSON is an array of objects."""
    factors_schema = "array<struct<feature: string, impact: double, message: string>>"
    parsed_df = with_columns(
        predictions,
        {
            "saved_factors": parse_json(
                "explanation_json", factors_schema, single_quotes=True
            )
        },
    )
    factor = struct(
        feature="factor.feature",
        impact=finite_or_null("factor.impact"),
        message="factor.message",
    )
    is_object_array = "forall(saved_factors, factor -> factor IS NOT NULL)"
    valid_factors = (
        f"if({is_object_array}, transform(saved_factors, factor -> {factor}), array())"
    )
    return with_columns(parsed_df, {"saved_factors": valid_factors})
