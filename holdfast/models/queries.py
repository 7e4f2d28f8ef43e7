"""Predefined modelling queries over a folder of Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import flag, literal, aliased_columns, with_columns
from holdfast.models.churn_model import (
    ChurnModel,
    blended_importance,
    import_linear_models,
)
from holdfast.models.classifiers import Classifier
from holdfast.models.inputs import INTERCEPT, NUMERIC
from holdfast.models.profile import TrainingProfile, exact_baseline
from holdfast.models.registry import ModelRegistry, RunLedger
from holdfast.models.split import class_weight_expr, class_sizes, with_split
from holdfast.product.features import LABEL, NUMERIC_FEATURES, PRODUCT_FEATURES
from holdfast.product.queries import load_customer_accounts, load_customer_features
from holdfast.session import run_concurrently
from holdfast.settings import (
    DECISION_THRESHOLD,
    PRODUCT,
    TELECOM,
    FitSettings,
    SplitSettings,
)
from holdfast.sources.reports import FINE_DECIMALS, round_float_columns
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import (
    read_repartitioned,
    read_table,
    create_small_dataframe,
    union,
)
from holdfast.sources.warehouse import Warehouse
from holdfast.telecom.preparation import TELECOM_FEATURES, TRAIN
from holdfast.telecom.queries import prepare_splits

_WEIGHT_COLUMNS = ("w_logistic", "w_forest", "w_shallow", "w_deep")
_LOGISTIC_ONLY = {}
# No row limit is needed: a linear model's size is independent of the training set size.
_ALL_ROWS = FitSettings(max_rows=None)


def load_stored_model(spark: SparkSession, folder: str, source: str) -> ChurnModel:
    """Load the linear model for ``source`` from the folder's model_features table."""
    models = import_linear_models(read_table(spark, folder, "model_features"))
    if source not in models:
        raise ValueError(
            f"The model_features table in {folder} holds no model of the source {source!r}."
        )
    return models[source]


def import_into_registry(
    spark: SparkSession, folder: str, warehouse: Warehouse
) -> ModelRegistry:
    """Import the folder's models and training history into the warehouse's model registry and return it."""
    registry = ModelRegistry(warehouse)
    registry.adopt(
        read_table(spark, folder, "model_features"),
        read_table(spark, folder, "model_runs"),
    )
    return registry


def _split_customers(features: DataFrame) -> DataFrame:
    return materialize(with_split(features, "customer_id", LABEL))


def _save_classifier(classifier: Classifier, name: str, warehouse: Warehouse) -> None:
    with warehouse.publish("classifiers", name) as release:
        classifier.save(release, name)


def stratified_split_and_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to the test set or one of five folds, and add balanced class weights."""
    customers = _split_customers(
        load_customer_accounts(spark, folder).select("customer_id", LABEL)
    )
    class_counts = class_sizes(customers.filter("split = 'train'"), LABEL)
    return with_columns(
        customers, {"class_weight": class_weight_expr(class_counts, LABEL)}
    )


def training_baseline(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute baseline statistics for each numeric customer feature and publish them for monitoring."""
    baseline = exact_baseline(load_customer_features(spark, folder), NUMERIC_FEATURES)
    with (warehouse or Warehouse.fresh(spark)).publish(
        "reports", "training_baseline"
    ) as release:
        release.write("baseline", round_float_columns(baseline))
    return baseline


def input_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imputation default (median or mode) for each input of the product and telecom models."""
    profiles = run_concurrently(
        spark,
        lambda: TrainingProfile.of(
            load_customer_features(spark, folder), PRODUCT_FEATURES
        ),
        lambda: TrainingProfile.of(
            materialize(prepare_splits(spark, folder, TRAIN)[0]), TELECOM_FEATURES
        ),
    )
    defaults = [
        (
            source,
            model_input.feature,
            model_input.default_number,
            model_input.default_text,
        )
        for source, profile in zip((PRODUCT, TELECOM), profiles, strict=True)
        for model_input in profile.model_inputs(importance={})
    ]
    return create_small_dataframe(
        spark,
        defaults,
        "model_source string, feature string, default_number double, default_text string",
    )


def model_run_ledger(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add the training runs to the stored ledger, flagging each run's champion and the selected model per source."""
    ledger = RunLedger(warehouse or Warehouse.fresh(spark)).add(
        read_table(spark, folder, "model_runs")
    )
    return ledger.select(
        "id",
        "model_source",
        "model_version",
        "model_name",
        "average_precision",
        "roc_auc",
        "rank_in_run",
        "is_champion",
        "selected",
    )


def model_source_registry(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync the stored registry with the training runs and activate the most recently trained source."""
    return import_into_registry(
        spark, folder, warehouse or Warehouse.fresh(spark)
    ).table()
