"""Portfolio reports that join customers and subscribers to their latest predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.functions.sql import literal, aliased_columns, with_columns
from holdfast.operators.joins import salted_join
from holdfast.reports.logs import PROBABILITY_OR_NULL, with_risk_rank
from holdfast.scoring.actions import HIGH_RISK
from holdfast.scoring.explanations import (
    TOP_FACTORS,
    compute_portfolio_quartiles,
    with_rule_factors,
    with_saved_factors,
)
from holdfast.scoring.sentences import PROTECTIVE, RISK, format_factor_messages
from holdfast.settings import PRODUCT, SEED, TELECOM
from holdfast.sources.scratch import materialize
from holdfast.telecom.preparation import deduplicate_subscribers

SAMPLE_SIZE = 4000
# Default values for a customer with no current prediction.
PREDICTION_DEFAULTS = {
    "risk_segment": "unknown",
    "recommended_action": "review",
    "rationale": "",
}
MAIN_FEATURES = {
    PRODUCT: (
        "plan",
        "customer_segment",
        "engagement_score",
        "recency_days",
        "sessions_last_30d",
        "feature_adoption_ratio",
        "tickets_90d",
    ),
    TELECOM: (
        "credit_rating_grouped",
        "months_in_service",
        "service_tenure_band",
        "monthly_revenue",
        "monthly_margin",
        "call_problem_rate",
        "equipment_age_bucket",
    ),
}


def filter_by_source(df: DataFrame, source: str, *columns: str) -> DataFrame:
    """Filter to one model source and select ``customer_id`` and the given columns."""
    return df.filter(f"model_source = {literal(source)}").select(
        "customer_id", *columns
    )


def compute_portfolio_kpis(
    customers: DataFrame,
    train: DataFrame,
    holdout: DataFrame,
    latest_predictions: DataFrame,
) -> DataFrame:
    """Compute the size, observed churn and predicted risk of both portfolios.

    The telecom portfolio is the holdout split. It is unlabelled, so its churn rate comes from the training split.
    """
    dataset_stats = (
        customers.selectExpr(
            f"{literal(PRODUCT)} AS model_source",
            "count(*) AS size",
            "avg(target_churn) AS churn",
        )
        .union(holdout.selectExpr(literal(TELECOM), "count(*)", "NULL"))
        .union(train.selectExpr(literal(TELECOM), "NULL", "avg(churn)"))
    )
    portfolio_stats = dataset_stats.groupBy("model_source").agg(
        *aliased_columns(customers="max(size)", observed_churn_rate="max(churn)")
    )
    risk_exprs = {
        "scored_customers": "count(*)",
        "high_risk_customers": f"count_if(risk_segment = {literal(HIGH_RISK)})",
        "avg_predicted_risk": f"avg({PROBABILITY_OR_NULL})",
    }
    risk_stats = latest_predictions.groupBy("model_source").agg(
        *aliased_columns(**risk_exprs)
    )
    return portfolio_stats.join(risk_stats, "model_source", "left").fillna(
        0, subset=list(risk_exprs)
    )


def get_observed_outcomes(customers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return the churn label, where known, for each customer and each subscriber across both splits."""
    subscriber_labels = deduplicate_subscribers(
        subscribers.select("dataset_split", "row_id", "customer_id", "churn")
    )
    customer_labels = customers.selectExpr(
        f"{literal(PRODUCT)} AS model_source", "customer_id", "target_churn AS outcome"
    )
    return customer_labels.union(
        subscriber_labels.selectExpr(literal(TELECOM), "customer_id", "churn")
    )


def with_prediction(df: DataFrame, report: DataFrame, source: str) -> DataFrame:
    """Add each customer's probability, risk segment, action and rationale from the latest prediction report."""
    predictions = filter_by_source(
        report, source, "churn_probability", *PREDICTION_DEFAULTS
    )
    return df.join(predictions, "customer_id", "left").fillna(PREDICTION_DEFAULTS)


def rank_by_risk(features: DataFrame, report: DataFrame, source: str) -> DataFrame:
    """Return the main features, latest prediction and ``risk_rank`` for a source. Expects one row per customer."""
    profiles = features.select("customer_id", *MAIN_FEATURES[source])
    return with_risk_rank(with_prediction(profiles, report, source), [], "risk_rank")


def with_model_or_rule_explanation(
    features: DataFrame, latest_predictions: DataFrame
) -> DataFrame:
    """Add the explanation saved with each customer's latest prediction, falling back to the portfolio rules.

    Models save only risk factors, so protective factors always come from the rules.
    """
    saved_factors = with_saved_factors(
        filter_by_source(latest_predictions, PRODUCT, "explanation_json")
    )
    top_factors = saved_factors.selectExpr(
        "customer_id", f"slice(saved_factors, 1, {TOP_FACTORS}) AS saved"
    )
    has_saved_factors = "cardinality(saved) > 0"
    saved_messages = "array_compact(transform(saved, factor -> coalesce(factor.message, factor.feature)))"
    explanation_exprs = {
        "explanation_mode": f"if({has_saved_factors}, 'saved_model_explanation', 'rule_based')",
        "risk_features": f"if({has_saved_factors}, saved.feature, risk_factors.feature)",
        "protective_features": "protective_factors.feature",
        "risk_messages": f"if({has_saved_factors}, {saved_messages}, {format_factor_messages('risk_factors', RISK)})",
        "protective_messages": format_factor_messages("protective_factors", PROTECTIVE),
    }
    quartiles = compute_portfolio_quartiles(features, PRODUCT)
    explained_df = with_rule_factors(
        features.join(top_factors, "customer_id", "left"), PRODUCT, quartiles
    )
    return with_columns(explained_df, explanation_exprs).drop("saved")


def explain_customers(features: DataFrame, latest_predictions: DataFrame) -> DataFrame:
    """Return each customer's explanation mode, risk features and protective features."""
    explained_df = with_model_or_rule_explanation(features, latest_predictions)
    return explained_df.select(
        "customer_id", "explanation_mode", "risk_features", "protective_features"
    )


def risk_by_credit_and_tenure(
    holdout: DataFrame, latest_predictions: DataFrame
) -> DataFrame:
    """Average the predicted risk of preprocessed subscribers by credit rating and tenure band, with band subtotals."""
    group_columns = ["credit_rating_grouped", "service_tenure_band"]
    predictions = filter_by_source(latest_predictions, TELECOM, "churn_probability")
    subscribers = salted_join(
        holdout.select("row_id", "customer_id", *group_columns),
        predictions,
        ["customer_id"],
        "row_id",
    )
    agg_exprs = aliased_columns(
        is_total="grouping(credit_rating_grouped) = 1",
        subscribers="count(*)",
        scored=f"count({PROBABILITY_OR_NULL})",
        avg_risk=f"avg({PROBABILITY_OR_NULL})",
    )
    aggregated_df = subscribers.groupingSets(
        [group_columns, ["service_tenure_band"]], *group_columns
    ).agg(*agg_exprs)
    report = with_columns(
        aggregated_df,
        {"credit_rating_grouped": "if(is_total, 'ALL', credit_rating_grouped)"},
    )
    return report.select(
        "is_total", *group_columns, "subscribers", "scored", "avg_risk"
    )


def sample_call_friction(
    holdout: DataFrame,
    latest_predictions: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a uniform, deterministic sample of subscribers with their margin, call problem rate and predicted risk.

    Selects the rows with the lowest seeded hash, so each task can apply the ``sample_size`` limit locally.
    """
    features = holdout.select(
        "row_id", "customer_id", "monthly_margin", "call_problem_rate"
    )
    sample = materialize(
        features.orderBy(expr(f"xxhash64({seed}, row_id)"), "row_id").limit(sample_size)
    )
    predictions = filter_by_source(
        latest_predictions, TELECOM, "churn_probability", "risk_segment"
    )
    # Both broadcasts are bounded by the sample size.
    sample_predictions = predictions.join(
        broadcast(sample.select("customer_id")), "customer_id", "semi"
    )
    joined_df = sample.join(broadcast(sample_predictions), "customer_id", "left")
    return joined_df.select(*features.columns, "churn_probability", "risk_segment")
