"""Predefined monitoring queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.profile import compute_moments
from holdfast.models.queries import load_stored_model
from holdfast.monitoring import drift, performance
from holdfast.monitoring.performance import BATCH_KEY_COLUMNS
from holdfast.product.features import NUMERIC_FEATURES
from holdfast.product.queries import load_customer_features
from holdfast.settings import PRODUCT
from holdfast.sources.tables import read_table
from holdfast.telecom.preparation import HOLDOUT, TELECOM_FEATURES, TRAIN
from holdfast.telecom.queries import prepare_splits


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each numeric customer feature from the stored model's training baseline."""
    model = load_stored_model(spark, data_dir, PRODUCT)
    return drift.drift_from_training(
        load_customer_features(spark, data_dir), NUMERIC_FEATURES, model.inputs
    )


def telecom_holdout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each numeric subscriber feature between the training and holdout sets."""
    splits = prepare_splits(spark, data_dir, TRAIN, HOLDOUT)
    return drift.drift(
        *(compute_moments(df, TELECOM_FEATURES.numeric) for df in splits)
    )


def batch_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking, classification and calibration metrics for each logged batch against observed churn."""
    return performance.quality(
        read_table(spark, data_dir, "prediction_logs"), BATCH_KEY_COLUMNS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision for each logged model version without sorting the log."""
    model_key_cols = ("model_source", "model_name", "model_version")
    return performance.estimate_ranking_metrics(
        read_table(spark, data_dir, "prediction_logs"), model_key_cols
    )
