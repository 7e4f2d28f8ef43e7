"""Predefined queries over a directory containing the telecom train and holdout splits as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.encoding import encode_long_format
from holdfast.models.profile import approximate_baseline, exact_baseline
from holdfast.session import run_concurrently, map_concurrently
from holdfast.sources.datasets import TELECOM_LOOKUP, Dataset
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_repartitioned, read_table
from holdfast.sources.warehouse import Warehouse
from holdfast.telecom import preparation
from holdfast.telecom.preparation import (
    HOLDOUT,
    ID_COLUMNS,
    TELECOM_FEATURES,
    TRAIN,
    Preparation,
)


def _read_raw_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    return preparation.with_dataset_split(
        read_repartitioned(spark, folder, f"telecom_{split}"), split
    )


def _read_all_raw_splits(spark: SparkSession, folder: str) -> DataFrame:
    return _read_raw_split(spark, folder, TRAIN).union(
        _read_raw_split(spark, folder, HOLDOUT)
    )


def read_typed_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Read and cast one split without repartitioning, for callers that need only a few columns."""
    return preparation.cast_subscriber_columns(
        preparation.with_dataset_split(
            read_table(spark, folder, f"telecom_{split}"), split
        )
    )


def fit_preparation(spark: SparkSession, folder: str) -> Preparation:
    return Preparation.fit(read_typed_split(spark, folder, TRAIN))


def prepare_splits(spark: SparkSession, folder: str, *splits: str) -> list[DataFrame]:
    """Return the given splits with all model features, using preprocessing fitted on the training split."""
    preprocessor, typed_dfs = run_concurrently(
        spark,
        lambda: fit_preparation(spark, folder),
        lambda: [
            preparation.cast_subscriber_columns(_read_raw_split(spark, folder, split))
            for split in splits
        ],
    )
    return [preprocessor.apply(df) for df in typed_dfs]


def prepare_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_splits(spark, folder, HOLDOUT)[0]


def read_holdout_with_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Read the holdout split with the features that do not depend on training statistics."""
    return preparation.with_usage_ratios(
        preparation.cast_subscriber_columns(_read_raw_split(spark, folder, HOLDOUT))
    )


def build_subscriber_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build one feature row per subscriber across both splits. Only rows the caller retains are preprocessed."""
    deduplicated_df = preparation.deduplicate_subscribers(
        _read_all_raw_splits(spark, folder)
    )
    return fit_preparation(spark, folder).apply(
        preparation.cast_subscriber_columns(deduplicated_df)
    )


def telecom_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return both splits with label and numeric columns cast and categorical values trimmed."""
    return preparation.cast_subscriber_columns(_read_all_raw_splits(spark, folder))


def telecom_prepare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return both splits with the subscriber model's 65 numeric and 26 categorical features."""
    return fit_preparation(spark, folder).apply(telecom_typed_rows(spark, folder))


def telecom_category_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscriber's categorical features, grouping values that are rare in training into one category."""
    top_categories = preparation.get_top_categories(
        read_typed_split(spark, folder, TRAIN)
    )
    grouped_df = preparation.with_category_groups(
        telecom_typed_rows(spark, folder), top_categories
    )
    return grouped_df.select(*ID_COLUMNS, *preparation.GROUP_COLUMNS)


def telecom_usage_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute margin, call totals, retention pressure and usage ratios for each subscriber."""
    ratios_df = preparation.with_usage_ratios(telecom_typed_rows(spark, folder))
    return ratios_df.select(*ID_COLUMNS, *preparation.TOTALS, *preparation.RATIOS)


def telecom_bands_and_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subscriber's tenure and device bands, plus flags based on the training quartiles."""
    quartiles = preparation.compute_usage_quartiles(
        read_typed_split(spark, folder, TRAIN)
    )
    ratios_df = preparation.with_usage_ratios(telecom_typed_rows(spark, folder))
    return preparation.with_bands_and_flags(ratios_df, quartiles).select(
        *ID_COLUMNS, *preparation.BAND_COLUMNS, *preparation.FLAG_COLUMNS
    )


def telecom_feature_lookup(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save a lookup table with one feature row per subscriber for scoring by ID, and return its main columns."""
    lookup_df = Dataset(warehouse or Warehouse.fresh(spark), TELECOM_LOOKUP).save(
        build_subscriber_lookup(spark, folder)
    )
    return lookup_df.select(
        "customer_id",
        "dataset_split",
        "row_id",
        "source_rows",
        "churn",
        "monthly_revenue",
        "monthly_minutes",
        "months_in_service",
        "service_area_grouped",
        "service_tenure_band",
    )


def telecom_model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the holdout split using training statistics, in long format with one row per subscriber and feature."""
    train_df, holdout_df = map_concurrently(
        spark, materialize, prepare_splits(spark, folder, TRAIN, HOLDOUT)
    )
    return encode_long_format(train_df, holdout_df, TELECOM_FEATURES)


def telecom_training_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact training distribution of each numeric feature, as stored with a trained model."""
    numeric_df = materialize(
        prepare_splits(spark, folder, TRAIN)[0].selectExpr(*TELECOM_FEATURES.numeric)
    )
    return exact_baseline(numeric_df, TELECOM_FEATURES.numeric)


def approx_telecom_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training distribution of each numeric feature, using sketches to approximate percentiles."""
    return approximate_baseline(
        prepare_splits(spark, folder, TRAIN)[0], TELECOM_FEATURES.numeric
    )
