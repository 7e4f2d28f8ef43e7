"""Predefined streaming queries over a folder of Parquet tables.

Each query processes all available input, stops, and returns its output table. When rerun with the
same warehouse, it processes only the files added since the previous run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.scoring.queries import build_request_scorer
from holdfast.settings import DEFAULT_AS_OF
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import activity, scoring
from holdfast.streaming.runner import read_table_stream


def stream_activity_ingest(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest and deduplicate activity events, regardless of how late a duplicate arrives."""
    events = read_table_stream(spark, folder, "activity_events")
    return activity.ingest_activity(events, warehouse or Warehouse.fresh(spark))


def stream_daily_engagement(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update row, session, feature and event counts per customer and day."""
    events = read_table_stream(spark, folder, "activity_events")
    return activity.count_daily_engagement(events, warehouse or Warehouse.fresh(spark))


def stream_feature_upsert(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert each active customer's recency, frequency, adoption and trend features from incoming events."""
    events = read_table_stream(spark, folder, "activity_events")
    return activity.upsert_usage_features(
        events, warehouse or Warehouse.fresh(spark), as_of
    )


def stream_request_scoring(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score incoming requests that have ``persist`` set, and log each exactly once."""
    requests = read_table_stream(spark, folder, "scoring_requests")
    scorer = build_request_scorer(spark, folder)
    return scoring.score_request_stream(
        requests, scorer, warehouse or Warehouse.fresh(spark)
    ).selectExpr(
        "request_id",
        "received_at",
        "batch_id",
        "model_source",
        "customer_id",
        "exact_probability AS churn_probability",
        "predicted_churn",
        "risk_segment",
        "recommended_action",
        "experiment_group",
        "status",
    )


def stream_prediction_monitor(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain running risk and accuracy metrics per scoring batch as predictions are logged."""
    predictions = read_table_stream(spark, folder, "prediction_logs")
    return scoring.monitor_predictions(predictions, warehouse or Warehouse.fresh(spark))
