"""Predefined queries over a folder containing the raw product tables as Parquet.

Each query reads and cleans only the data its result needs.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal, aliased_columns
from holdfast.operators.quantiles import describe
from holdfast.product import activity, cleaning, exploration, features, quality
from holdfast.product.cleaning import (
    ACTIVITY,
    CUSTOMERS,
    EXPORTS,
    TICKETS,
    TRANSACTIONS,
    ExportSpec,
    ProductTables,
)
from holdfast.session import map_concurrently
from holdfast.settings import DEFAULT_AS_OF
from holdfast.sources.scratch import materialize, staging
from holdfast.sources.tables import read_table, union
from holdfast.sources.warehouse import TABLE_WRITE_OPTIONS, Warehouse

_EXPORTS_WITH_OUTLIER_FENCES = (CUSTOMERS, ACTIVITY, TRANSACTIONS)


def _load_cleaned(spark: SparkSession, folder: str, export: ExportSpec) -> DataFrame:
    return cleaning.clean(read_table(spark, folder, export.name), export)


def _load_cleaned_except_measure(
    spark: SparkSession, folder: str, export: ExportSpec
) -> DataFrame:
    return cleaning.clean_except_measure(read_table(spark, folder, export.name), export)


def _load_events_with_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid events for distinct counts, which duplicates do not affect. Skipping deduplication saves a shuffle."""
    return cleaning.fill_and_normalise(
        cleaning.parse(read_table(spark, folder, ACTIVITY.name), ACTIVITY), ACTIVITY
    )


def read_raw_tables(spark: SparkSession, folder: str) -> ProductTables:
    return ProductTables(
        *(read_table(spark, folder, export.name) for export in EXPORTS)
    )


def read_and_clean_tables(
    spark: SparkSession, folder: str, measured: Collection[ExportSpec] = EXPORTS
) -> ProductTables:
    return cleaning.clean_all(read_raw_tables(spark, folder), measured)


def load_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _load_cleaned_except_measure(spark, folder, CUSTOMERS).select("customer_id")


def load_customer_accounts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load each customer's plan, cohort, tenure and churn label."""
    accounts_df = features.with_account_features(
        _load_cleaned_except_measure(spark, folder, CUSTOMERS), as_of
    )
    return accounts_df.select(
        "customer_id", "plan", "cohort_month", "tenure_days", features.LABEL
    )


def load_customer_engagement(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Extend ``load_customer_accounts`` with the engagement score and its underlying activity features."""
    events_df = _load_cleaned_except_measure(spark, folder, ACTIVITY)
    return features.with_activity_features(
        load_customer_accounts(spark, folder, as_of), events_df, as_of
    )


def load_behaviour_features(
    spark: SparkSession,
    folder: str,
    measured: Collection[ExportSpec],
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load features that do not depend on other customers. Measure-based ones are only valid for ``measured`` exports."""
    return features.build_behaviour_features(
        read_and_clean_tables(spark, folder, measured), as_of
    )


def load_customer_features(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the full feature table without publishing it."""
    with staging(spark, **TABLE_WRITE_OPTIONS) as stage:
        return features.build_feature_table(
            cleaning.clean_all(read_raw_tables(spark, folder), stage=stage), as_of
        )


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer, with dates parsed, text normalised and revenue imputed and clipped."""
    return _load_cleaned(spark, folder, CUSTOMERS)


def clean_activity_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity events without duplicates or missing keys, with nulls imputed and outliers clipped."""
    return _load_cleaned(spark, folder, ACTIVITY)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments without duplicates or missing keys, with amounts and delays imputed and clipped."""
    return _load_cleaned(spark, folder, TRANSACTIONS)


def clean_support_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ticket, with missing priority, category and satisfaction score imputed."""
    return _load_cleaned(spark, folder, TICKETS)


def outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fill values and outlier fences used in cleaning, and how many values they change."""

    def compute_fences(export: ExportSpec) -> DataFrame:
        return quality.compute_exact_fences(
            read_table(spark, folder, export.name), export
        )

    return union(map_concurrently(spark, compute_fences, _EXPORTS_WITH_OUTLIER_FENCES))


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fill values and outlier fences in one pass using fixed-size sketches."""
    return union(
        quality.estimate_fences(read_table(spark, folder, export.name), export)
        for export in _EXPORTS_WITH_OUTLIER_FENCES
    )


def dropped_rows_audit(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the raw rows that cleaning drops to quarantine tables, and return their row IDs and drop reasons."""
    with (warehouse or Warehouse.fresh(spark)).publish("quarantine") as release:

        def quarantine_dropped_rows(export: ExportSpec) -> DataFrame:
            quarantined_df = release.write(
                export.name,
                quality.find_dropped_rows(
                    read_table(spark, folder, export.name), export
                ),
            )
            return quarantined_df.select(
                *aliased_columns(table_name=literal(export.name)),
                "row_id",
                "reason",
                "first_row_id"
            )

        return union(map_concurrently(spark, quarantine_dropped_rows, EXPORTS))


def cleaned_table_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count, null rate and duplicate rate of each table as ingestion would store it."""
    tables = cleaning.with_ingestion_time(
        read_and_clean_tables(spark, folder)
    )._asdict()
    return union(
        map_concurrently(
            spark, lambda name: quality.profile_data_quality(tables[name], name), tables
        )
    )


def declared_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find not-null, maximum length and foreign key violations in the cleaned tables."""
    return quality.find_constraint_violations(read_and_clean_tables(spark, folder))


def activity_features(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's recency, sessions, duration and adoption over 30-, 84- and 90-day windows."""
    features_df = features.with_activity_features(
        load_customer_ids(spark, folder), clean_activity_events(spark, folder), as_of
    )
    return features_df.select("customer_id", *features.ACTIVITY_FEATURES)


def activity_lifetime_totals(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the last event, distinct sessions, total minutes and recency for each customer ID with activity."""
    return activity.compute_lifetime_totals(clean_activity_events(spark, folder), as_of)


def approx_session_counts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate distinct sessions per customer ID in bounded memory."""
    return activity.estimate_session_counts(
        _load_events_with_duplicates(spark, folder), as_of
    )


def activity_trend(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's weekly sessions for the last eight weeks, oldest first, and their least-squares slope."""
    usage_df = features.with_usage(
        load_customer_ids(spark, folder),
        _load_events_with_duplicates(spark, folder),
        as_of,
    )
    return usage_df.select("customer_id", "weekly_sessions", "activity_trend_slope")


def payment_features(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's payment delay, failed transactions, amount paid and average invoice amount."""
    customers_df, transactions_df = map_concurrently(
        spark,
        lambda export: _load_cleaned(spark, folder, export),
        (CUSTOMERS, TRANSACTIONS),
    )
    distributions = describe(customers_df, ["monthly_revenue"], (0.5,))
    features_df = features.impute_invoice_amount(
        features.with_payment_features(customers_df, transactions_df, as_of),
        distributions,
    )
    return features_df.select("customer_id", *features.PAYMENT_FEATURES)


def support_features(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's ticket volume, resolution time, satisfaction and open tickets over 90 days."""
    features_df = features.with_support_features(
        load_customer_ids(spark, folder), clean_support_tickets(spark, folder), as_of
    )
    return features_df.select("customer_id", *features.SUPPORT_FEATURES)


def engagement_risk_signals(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's RFM values, engagement score, warning flags and rule-based churn risk."""
    return load_behaviour_features(spark, folder, [TRANSACTIONS], as_of).select(
        "customer_id", *features.RISK_SIGNALS
    )


def customer_segments(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each customer as a power, dormant or active user, and include the cutoffs used."""
    usage_df = features.with_usage(
        load_customer_ids(spark, folder),
        _load_events_with_duplicates(spark, folder),
        as_of,
    )
    segmentation_columns = (
        "recency_days",
        "sessions_last_30d",
        "frequency_per_week",
        "feature_adoption_ratio",
    )
    segmented_df = features.with_segment(
        materialize(usage_df.select("customer_id", *segmentation_columns))
    )
    return segmented_df.select(
        "customer_id", "customer_segment", "sessions_cutoff", "frequency_cutoff"
    )


def churn_driver_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Rank numeric features by the absolute difference in means between churned and retained customers."""
    return exploration.rank_features_by_mean_difference(
        load_customer_features(spark, folder)
    )


def cohort_plan_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the churn rate by signup month and plan."""
    return exploration.churn_by_cohort_and_plan(load_customer_accounts(spark, folder))


def cohort_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise churn, engagement and feature adoption by signup month."""
    return exploration.profile_cohorts(load_customer_engagement(spark, folder))


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention rate by plan and tenure month."""
    return exploration.retention_by_tenure(load_customer_accounts(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise customer count, usage, engagement and churn for the power, active and dormant segments."""
    return exploration.profile_segments(
        features.with_segment(materialize(load_customer_engagement(spark, folder)))
    )
