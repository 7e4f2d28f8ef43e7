"""Build the feature table (one row per customer) from cleaned customers, activity, payments and tickets.

Each event table is aggregated to one row per customer before joining, so every join is one-to-one
on the customer ID and there is no join key skew.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.sql import (
    case_when,
    flag,
    literal,
    aliased_columns,
    with_columns,
)
from holdfast.functions.times import (
    microseconds_between,
    month_label,
    full_days_between,
)
from holdfast.models.inputs import FeatureSet
from holdfast.operators.quantiles import Distribution, describe
from holdfast.product.activity import (
    unused_feature_count,
    compute_usage_counts,
    compute_usage_and_volume,
    with_usage_features,
    in_lookback_window,
)
from holdfast.product.cleaning import ProductTables
from holdfast.sources.scratch import materialize

ACTIVITY_FEATURES = (
    "recency_days",
    "sessions_last_30d",
    "active_days_last_30d",
    "frequency_per_week",
    "duration_minutes_last_30d",
    "feature_usage_count_90d",
    "feature_adoption_ratio",
    "drop_off_points",
    "avg_events_per_session",
)
PAYMENT_FEATURES = (
    "avg_payment_delay_days",
    "failed_transactions_180d",
    "monetary_value_90d",
    "avg_invoice_amount",
)
SUPPORT_FEATURES = (
    "tickets_90d",
    "avg_resolution_hours",
    "avg_ticket_csat",
    "open_tickets_90d",
)
RISK_SIGNALS = (
    "rfm_recency",
    "rfm_frequency",
    "rfm_monetary",
    "engagement_score",
    "activity_decay_flag",
    "payment_risk_flag",
    "support_risk_flag",
    "churn_risk_heuristic",
)
_BEHAVIOUR_FEATURES = (
    *ACTIVITY_FEATURES,
    "activity_trend_slope",
    *PAYMENT_FEATURES,
    *SUPPORT_FEATURES,
    *RISK_SIGNALS,
)

NUMERIC_FEATURES = ("tenure_days", "monthly_revenue", *_BEHAVIOUR_FEATURES)
CATEGORICAL_FEATURES = (
    "plan",
    "country",
    "acquisition_channel",
    "cohort_month",
    "customer_segment",
)
LABEL = "target_churn"
PRODUCT_FEATURES = FeatureSet(
    NUMERIC_FEATURES, CATEGORICAL_FEATURES, label=LABEL, key="customer_id"
)
FEATURE_TABLE_COLUMNS = (
    "customer_id",
    "signup_date",
    "plan",
    "country",
    "monthly_revenue",
    "status",
    "acquisition_channel",
    "snapshot_date",
    "cohort_month",
    "tenure_days",
    *_BEHAVIOUR_FEATURES,
    "customer_segment",
    LABEL,
)

HAS_CHURNED = flag("status = 'churned'")
DEFAULT_CSAT = 4.0
POWER_USER_QUANTILE = 0.75
_SEGMENT_MEASURES = ("sessions_last_30d", "frequency_per_week")

# The weight of each feature in the engagement score.
ENGAGEMENT_WEIGHTS = {
    "sessions_last_30d": 0.35,
    "active_days_last_30d": 0.2,
    "feature_adoption_ratio": 30.0,
    "avg_events_per_session": 0.5,
    "activity_trend_slope": 2.0,
}
# Components of the rule-based churn risk score, as (weight, cap). A value at the cap contributes its full weight.
RISK_SCORE_COMPONENTS = {
    "recency_days": (0.35, 60),
    "greatest(1 - feature_adoption_ratio, 0)": (0.2, 1),
    "failed_transactions_180d": (0.15, 3),
    "avg_payment_delay_days": (0.1, 20),
    "tickets_90d": (0.1, 4),
    "activity_decay_flag": (0.1, 1),
}


def _join_measures(
    customers_df: DataFrame, measures_df: DataFrame, **defaults: float | None
) -> DataFrame:
    """Left join per-customer measures, filling nulls with the given default or 0."""
    measure_columns = [
        column for column in measures_df.columns if column != "customer_id"
    ]
    fill_exprs = {
        name: f"coalesce({name}, {literal(defaults.get(name, 0))})"
        for name in measure_columns
    }
    return with_columns(
        customers_df.join(measures_df, "customer_id", "left"), fill_exprs
    )


def with_account_features(customers_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the snapshot time, signup cohort, tenure and churn label."""
    account_exprs = {
        "snapshot_date": literal(as_of),
        "cohort_month": month_label("signup_date"),
        "tenure_days": full_days_between("signup_date", literal(as_of), at_least=1),
        LABEL: HAS_CHURNED,
    }
    return with_columns(customers_df, account_exprs)


def with_usage(
    customers_df: DataFrame, events_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add recency, frequency, adoption and trend features. The events may contain duplicates."""
    return with_usage_features(
        customers_df.join(
            compute_usage_counts(events_df, as_of), "customer_id", "left"
        ),
        as_of,
    )


def with_activity_features(
    customers_df: DataFrame, events_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add all activity features and the engagement score. The events must be deduplicated."""
    usage_df = customers_df.join(
        compute_usage_and_volume(events_df, as_of), "customer_id", "left"
    )
    activity_df = with_usage_features(usage_df, as_of).fillna(
        0, ["avg_events_per_session", "duration_minutes_last_30d"]
    )
    return _with_engagement_score(activity_df)


def _with_engagement_score(customers_df: DataFrame) -> DataFrame:
    score_expr = " + ".join(
        f"{literal(weight)} * {feature}"
        for feature, weight in ENGAGEMENT_WEIGHTS.items()
    )
    return with_columns(customers_df, {"engagement_score": score_expr})


def with_payment_features(
    customers_df: DataFrame, transactions_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the payment features. ``avg_invoice_amount`` stays null without payments; see ``impute_invoice_amount``."""
    is_recent_success = (
        f"status = 'succeeded' AND {in_lookback_window('transaction_time', as_of, 90)}"
    )
    aggregates = aliased_columns(
        avg_payment_delay_days="avg(days_late)",
        failed_transactions_180d="count_if(status <> 'succeeded')",
        monetary_value_90d=f"sum(amount) FILTER (WHERE {is_recent_success})",
        avg_invoice_amount="avg(amount)",
    )
    payments_df = (
        transactions_df.filter(in_lookback_window("transaction_time", as_of, 180))
        .groupBy("customer_id")
        .agg(*aggregates)
    )
    return _join_measures(customers_df, payments_df, avg_invoice_amount=None)


def impute_invoice_amount(
    customers_df: DataFrame, distributions: dict[str, Distribution]
) -> DataFrame:
    """Fill null ``avg_invoice_amount`` values with the median monthly revenue from ``distributions``."""
    median_revenue = literal(distributions["monthly_revenue"].median)
    return with_columns(
        customers_df,
        {"avg_invoice_amount": f"coalesce(avg_invoice_amount, {median_revenue})"},
    )


def with_support_features(
    customers_df: DataFrame, tickets_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the support features."""
    aggregates = aliased_columns(
        tickets_90d="count(*)",
        avg_resolution_hours=f"avg({microseconds_between('opened_at', 'resolved_at')}) / 3.6e9",
        avg_ticket_csat="avg(satisfaction_score)",
        open_tickets_90d="count_if(resolved_at IS NULL)",
    )
    support_df = (
        tickets_df.filter(in_lookback_window("opened_at", as_of, 90))
        .groupBy("customer_id")
        .agg(*aggregates)
    )
    return _join_measures(customers_df, support_df, avg_ticket_csat=DEFAULT_CSAT)


def with_risk_signals(customers_df: DataFrame) -> DataFrame:
    """Add the RFM values, three warning flags and a rule-based churn risk score."""
    signal_exprs = {
        "rfm_recency": "recency_days",
        "rfm_frequency": "sessions_last_30d + frequency_per_week",
        "rfm_monetary": "monetary_value_90d",
        "activity_decay_flag": flag("activity_trend_slope < 0 AND recency_days > 14"),
        "payment_risk_flag": flag(
            "avg_payment_delay_days > 5 OR failed_transactions_180d >= 2"
        ),
        "support_risk_flag": flag("tickets_90d >= 2 AND avg_resolution_hours > 48"),
    }
    risk_expr = " + ".join(
        f"{literal(weight)} * least({component}, {cap}) / {cap}"
        for component, (weight, cap) in RISK_SCORE_COMPONENTS.items()
    )
    return with_columns(
        with_columns(customers_df, signal_exprs), {"churn_risk_heuristic": risk_expr}
    )


def with_segment(
    customers_df: DataFrame, distributions: dict[str, Distribution] | None = None
) -> DataFrame:
    """Label customers as power, dormant or active users. Power-user cutoffs are the customer base's upper quartiles."""
    distributions = distributions or describe(
        customers_df, _SEGMENT_MEASURES, (POWER_USER_QUANTILE,)
    )
    sessions_cutoff, frequency_cutoff = (
        f"double({literal(distributions[name].quantile(POWER_USER_QUANTILE))})"
        for name in _SEGMENT_MEASURES
    )
    is_power_user = f"sessions_last_30d >= {sessions_cutoff} AND frequency_per_week >= {frequency_cutoff} AND feature_adoption_ratio >= 0.6"
    is_dormant = "recency_days > 21 OR sessions_last_30d <= 1"
    segment_expr = case_when(
        [(is_power_user, "'power_user'"), (is_dormant, "'dormant_user'")],
        "'active_user'",
    )
    return with_columns(
        customers_df,
        {
            "customer_segment": segment_expr,
            "sessions_cutoff": sessions_cutoff,
            "frequency_cutoff": frequency_cutoff,
        },
    )


def build_behaviour_features(
    cleaned_tables: ProductTables, as_of: datetime
) -> DataFrame:
    """Build the activity, payment, support and risk features, which do not depend on other customers."""
    customers_df = with_activity_features(
        cleaned_tables.customers, cleaned_tables.activity_events, as_of
    )
    customers_df = with_payment_features(
        customers_df, cleaned_tables.transaction_events, as_of
    )
    return with_risk_signals(
        with_support_features(customers_df, cleaned_tables.support_tickets, as_of)
    )


def build_feature_table(cleaned_tables: ProductTables, as_of: datetime) -> DataFrame:
    """Build the feature table at ``as_of``. The result is cheap to reread and has no lineage to the input tables."""
    customers_df = with_account_features(
        build_behaviour_features(cleaned_tables, as_of), as_of
    )
    features_df = materialize(
        customers_df.selectExpr(
            *(name for name in FEATURE_TABLE_COLUMNS if name in customers_df.columns)
        )
    )
    distributions = describe(
        features_df, ["monthly_revenue", *_SEGMENT_MEASURES], (0.5, POWER_USER_QUANTILE)
    )
    return with_segment(
        impute_invoice_amount(features_df, distributions), distributions
    ).selectExpr(*FEATURE_TABLE_COLUMNS)


def refresh_usage_features(
    features_df: DataFrame, usage_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Refresh a feature table to a later ``as_of`` using updated values for a subset of its activity features.

    Tenure, engagement, risk signals and segments are recomputed. Payment and support features are unchanged,
    as are the activity features of customers not in ``usage_df``.
    """
    usage_columns = [name for name in usage_df.columns if name != "customer_id"]
    updates_df = usage_df.selectExpr(
        "customer_id", f"struct({', '.join(usage_columns)}) AS newer"
    )
    merged_df = features_df.join(updates_df, "customer_id", "left")
    merged_df = with_columns(
        merged_df, {name: f"coalesce(newer.{name}, {name})" for name in usage_columns}
    )
    merged_df = with_columns(
        merged_df, {"drop_off_points": unused_feature_count("feature_usage_count_90d")}
    )
    refreshed_df = with_account_features(
        with_risk_signals(_with_engagement_score(merged_df)), as_of
    )
    return with_segment(materialize(refreshed_df.drop("newer"))).selectExpr(
        *FEATURE_TABLE_COLUMNS
    )


def filter_as_of(cleaned_tables: ProductTables, as_of: datetime) -> ProductTables:
    """Exclude records and ticket resolutions after ``as_of``, for rebuilding a historical snapshot."""
    cutoff = literal(as_of)
    tickets_df = cleaned_tables.support_tickets.filter(f"opened_at <= {cutoff}")
    return ProductTables(
        cleaned_tables.customers.filter(
            f"signup_date IS NULL OR signup_date <= {cutoff}"
        ),
        cleaned_tables.activity_events.filter(f"event_time <= {cutoff}"),
        cleaned_tables.transaction_events.filter(f"transaction_time <= {cutoff}"),
        with_columns(
            tickets_df,
            {"resolved_at": f"if(resolved_at <= {cutoff}, resolved_at, NULL)"},
        ),
    )
