"""Exploratory summaries of the feature table: churn rates and churn drivers."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import array, literal, aliased_columns, struct
from holdfast.operators.ordering import global_row_number
from holdfast.product.features import NUMERIC_FEATURES
from holdfast.sources.tables import union

TOP_GAPS = 8

# Per feature: the sign of the mean difference (churned - retained) that triggers a warning, and its message.
EARLY_WARNING_RULES = {
    "recency_days": (
        ">",
        "Customers who left had been silent for longer than those who stayed.",
    ),
    "feature_adoption_ratio": (
        "<",
        "Customers who left had used fewer parts of the product.",
    ),
    "failed_transactions_180d": (">", "Customers who left had more payments fail."),
    "avg_resolution_hours": (">", "Customers who left had waited longer for support."),
}

_PROFILE_AGGREGATES = {
    "customers": "count(*)",
    "churn_rate": "avg(target_churn)",
    "avg_engagement": "avg(engagement_score)",
    "avg_adoption": "avg(feature_adoption_ratio)",
}


def rank_features_by_mean_difference(features_df: DataFrame) -> DataFrame:
    """Rank numeric features by the absolute difference in means between churned and retained customers."""
    means_expr = array(
        struct(
            feature=literal(feature),
            mean_churned=f"avg(if(target_churn = 1, {feature}, NULL))",
            mean_retained=f"avg(if(target_churn = 0, {feature}, NULL))",
        )
        for feature in NUMERIC_FEATURES
    )
    means_df = features_df.agg(*aliased_columns(means=means_expr)).selectExpr(
        "inline(means)"
    )
    differences_df = means_df.selectExpr("*", "mean_churned - mean_retained AS gap")
    return differences_df.select(
        "*",
        *aliased_columns(
            driver_rank=global_row_number("round(abs(gap), 4) DESC, feature")
        ),
    )


def churn_by_cohort_and_plan(customers_df: DataFrame) -> DataFrame:
    aggregates = aliased_columns(
        customers="count(*)",
        churned="sum(target_churn)",
        churn_rate="avg(target_churn)",
    )
    return customers_df.groupBy("cohort_month", "plan").agg(*aggregates)


def profile_cohorts(features_df: DataFrame) -> DataFrame:
    return features_df.groupBy("cohort_month").agg(
        *aliased_columns(**_PROFILE_AGGREGATES)
    )


def profile_segments(features_df: DataFrame) -> DataFrame:
    aggregates = aliased_columns(
        **_PROFILE_AGGREGATES, avg_sessions_last_30d="avg(sessions_last_30d)"
    )
    return features_df.groupBy("customer_segment").agg(*aggregates)


def retention_by_tenure(customers_df: DataFrame) -> DataFrame:
    """Compute the retention rate by plan and 30-day tenure month. Rates are not cumulative."""
    grouped = customers_df.filter("tenure_days IS NOT NULL").groupBy(
        "plan", *aliased_columns(tenure_month="greatest(tenure_days DIV 30, 1)")
    )
    return grouped.agg(
        *aliased_columns(
            customers="count(*)",
            churn_rate="avg(target_churn)",
            retention_rate="avg(1 - target_churn)",
        )
    )


def summarise_churn(features_df: DataFrame) -> DataFrame:
    """Build the exploration report in long format, with section, item and value columns."""
    summary_metrics = {
        ("overall", "churn_rate"): "avg(target_churn)",
        (
            "pattern",
            "dormant_user_churn_rate",
        ): "avg(target_churn) FILTER (WHERE customer_segment = 'dormant_user')",
        (
            "pattern",
            "power_user_churn_rate",
        ): "avg(target_churn) FILTER (WHERE customer_segment = 'power_user')",
        (
            "pattern",
            "avg_engagement_active",
        ): "avg(engagement_score) FILTER (WHERE target_churn = 0)",
        (
            "pattern",
            "avg_engagement_churned",
        ): "avg(engagement_score) FILTER (WHERE target_churn = 1)",
    }
    metrics_expr = array(
        struct(section=literal(section), item=literal(item), value=value)
        for (section, item), value in summary_metrics.items()
    )

    def build_breakdown(section: str, column: str, agg_expr: str) -> DataFrame:
        return features_df.groupBy(*aliased_columns(item=column)).agg(
            *aliased_columns(section=literal(section), value=agg_expr)
        )

    warning_condition = " OR ".join(
        f"(feature = '{name}' AND round(gap, 4) {op} 0)"
        for name, (op, _) in EARLY_WARNING_RULES.items()
    )
    sections_expr = f"array(if(driver_rank <= {TOP_GAPS}, 'top_driver', NULL), if({warning_condition}, 'warning', NULL))"
    drivers_df = rank_features_by_mean_difference(features_df).selectExpr(
        f"explode({sections_expr}) AS section", "feature AS item", "gap AS value"
    )
    return union(
        [
            features_df.agg(*aliased_columns(figures=metrics_expr)).selectExpr(
                "inline(figures)"
            ),
            build_breakdown("plan_churn", "plan", "avg(target_churn)"),
            build_breakdown("segment_count", "customer_segment", "double(count(*))"),
            drivers_df.filter("section IS NOT NULL"),
        ]
    )
