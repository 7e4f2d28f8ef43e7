"""Entry points for running jobs ad hoc against a folder of Parquet tables.

Each entry point first publishes the job's required inputs to the warehouse. A new warehouse is created by default.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.churn_model import IMPORTED_VERSION
from holdfast.models.queries import import_into_registry, load_stored_model
from holdfast.models.registry import ModelRegistry
from holdfast.plans import (
    dashboard,
    exploration,
    ingest,
    insights,
    monitoring,
    nightly,
    scoring,
)
from holdfast.plans.stages import run_stages
from holdfast.product.queries import (
    read_and_clean_tables,
    load_customer_accounts,
    load_customer_features,
)
from holdfast.reports.portfolio import get_observed_outcomes
from holdfast.scoring.explanations import with_saved_factors
from holdfast.scoring.log import ScoringLog
from holdfast.session import run_concurrently
from holdfast.settings import (
    DEFAULT_AS_OF,
    DEFAULT_BATCH,
    DEFAULT_SUBSCRIBER_BATCH,
    MODEL_SOURCES,
    PRODUCT,
    SEED,
    TELECOM,
    SplitSettings,
)
from holdfast.sources.datasets import CUSTOMER_FEATURES, TELECOM_HOLDOUT, Dataset
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import (
    read_repartitioned,
    read_table,
    create_small_dataframe,
)
from holdfast.sources.warehouse import Warehouse
from holdfast.telecom.preparation import HOLDOUT, TRAIN
from holdfast.telecom.queries import prepare_splits, prepare_holdout, read_typed_split

DEFAULT_SNAPSHOTS = (datetime(2025, 11, 15), datetime(2025, 12, 15), DEFAULT_AS_OF)


def customer_feature_store(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the feature table, one row per customer, and publish it as the latest version of the feature store."""
    feature_store = Dataset(warehouse or Warehouse.fresh(spark), CUSTOMER_FEATURES)
    return feature_store.save(
        load_customer_features(spark, folder, as_of),
        metadata={"as_of": as_of.isoformat()},
    )


def feature_snapshot_backfill(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    snapshot_times: Sequence[datetime] = DEFAULT_SNAPSHOTS,
) -> DataFrame:
    """Backfill point-in-time feature store versions, each excluding events after its as-of time."""
    snapshots = ingest.backfill_snapshots(
        warehouse or Warehouse.fresh(spark),
        read_and_clean_tables(spark, folder),
        snapshot_times,
    )
    return snapshots.select(
        "version",
        "customer_id",
        "is_latest",
        "tenure_days",
        "recency_days",
        "sessions_last_30d",
        "activity_trend_slope",
        "monetary_value_90d",
        "open_tickets_90d",
        "engagement_score",
        "churn_risk_heuristic",
        "customer_segment",
    )


def _ensure_features(
    spark: SparkSession, folder: str, warehouse: Warehouse | None
) -> Warehouse:
    warehouse = warehouse or Warehouse.fresh(spark)
    customer_feature_store(spark, folder, warehouse)
    return warehouse


def _ensure_features_and_model(
    spark: SparkSession, folder: str, warehouse: Warehouse | None
) -> Warehouse:
    warehouse = warehouse or Warehouse.fresh(spark)
    run_concurrently(
        spark,
        lambda: customer_feature_store(spark, folder, warehouse),
        lambda: ModelRegistry(warehouse).deploy(
            load_stored_model(spark, folder, PRODUCT)
        ),
    )
    return warehouse


def churn_eda_report(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise churn rates, drivers and early warning signals, and publish the report with its chart tables."""
    return exploration.explore_churn(_ensure_features(spark, folder, warehouse))


def score_customers_nightly(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batch_id: str = DEFAULT_BATCH,
) -> DataFrame:
    """Score every customer with the stored model and log the predictions, explanations and recommended actions."""
    return scoring.score_customers(
        _ensure_features_and_model(spark, folder, warehouse), batch_id
    ).selectExpr(
        "customer_id",
        "batch_id",
        "model_source",
        "churn_probability",
        "predicted_churn",
        "decision_threshold",
        "risk_segment",
        "recommended_action",
        "channel",
        "experiment_group",
        "status",
        "actual_churn",
        "risk_factors.feature AS risk_features",
        "rationale",
    )


def daily_monitoring_report(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batch_id: str = DEFAULT_BATCH,
) -> DataFrame:
    """Report customer feature drift and model performance on the latest logged predictions."""
    prediction_log = read_table(spark, folder, "prediction_logs")
    return monitoring.monitor_customers(
        _ensure_features_and_model(spark, folder, warehouse), batch_id, prediction_log
    )


def backfill_actual_churn(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a copy of the prediction log with missing labels backfilled from observed outcomes."""
    subscribers = read_typed_split(spark, folder, TRAIN).union(
        read_typed_split(spark, folder, HOLDOUT)
    )
    outcomes = get_observed_outcomes(load_customer_accounts(spark, folder), subscribers)
    prediction_log = read_table(spark, folder, "prediction_logs")
    return scoring.backfill_outcomes(
        warehouse or Warehouse.fresh(spark), prediction_log, outcomes
    ).select(
        "id",
        "model_source",
        "batch_id",
        "customer_id",
        "churn_probability",
        "actual_churn",
        "label_origin",
    )


def refresh_dashboard_tables(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the twelve dashboard tables atomically and return their sizes."""
    features, telecom_splits = run_concurrently(
        spark,
        lambda: load_customer_features(spark, folder),
        lambda: prepare_splits(spark, folder, TRAIN, HOLDOUT),
    )
    logs = (
        read_table(spark, folder, name)
        for name in ("prediction_logs", "retention_actions")
    )
    inputs = dashboard.DashboardInputs(features, *telecom_splits, *logs)
    return dashboard.refresh_dashboard(warehouse or Warehouse.fresh(spark), inputs)


def telecom_score_nightly(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    batch_id: str = DEFAULT_SUBSCRIBER_BATCH,
) -> DataFrame:
    """Score every holdout subscriber with the stored model and log the predictions, explanations and proposed actions."""
    warehouse = warehouse or Warehouse.fresh(spark)
    run_concurrently(
        spark,
        lambda: Dataset(warehouse, TELECOM_HOLDOUT).save(
            prepare_holdout(spark, folder)
        ),
        lambda: ModelRegistry(warehouse).deploy(
            load_stored_model(spark, folder, TELECOM)
        ),
    )
    return with_saved_factors(
        scoring.score_subscribers(warehouse, batch_id)
    ).selectExpr(
        "customer_id",
        "batch_id",
        "model_source",
        "churn_probability",
        "risk_segment",
        "recommended_action",
        "rationale",
        "channel",
        "experiment_group",
        "status",
        "actual_churn",
        "saved_factors.feature AS risk_features",
    )


def model_insights(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the metrics, threshold, leaderboard and top features of each source's serving model."""
    return insights.publish_insights(
        import_into_registry(
            spark, folder, warehouse or Warehouse.fresh(spark)
        ).warehouse
    )
